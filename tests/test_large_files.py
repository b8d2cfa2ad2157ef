"""Tests for parallel reads and writes of a single JSON or CSV file, checked against Python's standard parsers.

All texts and deliberately malformed files are synthetic test data.
"""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from careerrank.jobs import publish
from careerrank.sources import json_files, records
from careerrank.sources.schemas import CAREER_PROFILES, SAVED_DESCRIPTIONS, Table
from tests.support import assert_same_rows, create_df
from tests.test_files import EDGE_CASE_TEXTS

NOTES = Table("notes", "id int, text string, more string")
SPECIAL_FRAGMENTS = [*'{}[]",:\\ \n\r\taé🏀', '",', '"},{"', '\\"', "\r\n", '""']


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate strings of JSON and CSV special characters, some long enough to span several blocks."""
    rng = random.Random(count)
    samples = (
        "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.choice([1, 2, 5, 20, 20, 600])))
        for _ in range(count)
    )
    return [
        *samples,
        "}" * 3000,
        "\n" * 3000,
        "x" * 3000,
        *(text[:50] for text in EDGE_CASE_TEXTS),
    ]


@pytest.fixture
def blocks(configure, monkeypatch) -> list[int]:
    """Force a small block size and record the number of blocks each file is split into."""

    def spy_scan(chunks_df, syntax):
        block_counts.append(chunks_df.select("block").distinct().count())
        return original_scan(chunks_df, syntax)

    block_counts = []
    original_scan = records._scanned_blocks
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1021",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    monkeypatch.setattr(records, "_scanned_blocks", spy_scan)
    return block_counts


LAYOUTS = [{"separators": (",", ":")}, {"indent": 2, "ensure_ascii": False}]


@pytest.mark.parametrize("layout", LAYOUTS, ids=["compact", "indented"])
def test_read_array_preserves_order_across_blocks(spark, tmp_path, blocks, layout):
    texts = generate_edge_case_texts(60)
    path = tmp_path / "notes.json"
    notes = [
        {"id": n, "text": text} | ({text: [{"a": {}}, [text]]} if n % 3 else {})
        for n, text in enumerate(texts)
    ]
    path.write_text(json.dumps([*notes, {}], **layout), encoding="utf-8-sig")
    expected = [(n + 1, n, text, None) for n, text in enumerate(texts)] + [
        (len(texts) + 1, None, None, None)
    ]
    assert_same_rows(
        json_files.read_array(spark, str(path), NOTES, "position"), expected
    )
    assert blocks[0] > 15


@pytest.mark.parametrize("layout", LAYOUTS, ids=["compact", "indented"])
def test_read_object_parses_entries_across_blocks(spark, tmp_path, blocks, layout):
    texts = dict(zip(generate_edge_case_texts(50), generate_edge_case_texts(51)))
    path = tmp_path / "texts.json"
    path.write_text(json.dumps({"first": None} | texts | {"last": None}, **layout))
    assert_same_rows(
        json_files.read_object(spark, str(path), SAVED_DESCRIPTIONS), texts.items()
    )
    assert blocks[0] > 15


@pytest.mark.parametrize(
    "content",
    [
        *(
            "",
            " ",
            "[",
            '[{"id": 1}',
            '[{"id": 1},]',
            '[{"id": 1}{"id": 2}]',
            '[{"id": 1}]}',
            '[{"id": 1}][]',
        ),
        *(
            '{"id": 1}\n',
            '[1, {"id": 1}]',
            '[{"id": "one"}]',
            '[{"id": 1,}]',
            '[{"text": "open}]',
            "[{'id': 1}]",
        ),
    ],
)
def test_read_array_rejects_malformed_json(spark, tmp_path, content):
    (tmp_path / "notes.json").write_text(content)
    with pytest.raises(Exception, match="MALFORMED"):
        json_files.read_array(spark, str(tmp_path / "notes.json"), NOTES).collect()


@pytest.mark.parametrize(
    "content",
    ['{"a": "b",', '{"a": "b"}",', '{"a": "b"}{}', '{"a": 1}', '{"a": "\\x"}'],
)
def test_read_object_rejects_malformed_json(spark, tmp_path, content):
    (tmp_path / "texts.json").write_text(content)
    with pytest.raises(Exception, match="MALFORMED"):
        json_files.read_object(
            spark, str(tmp_path / "texts.json"), SAVED_DESCRIPTIONS
        ).collect()


@pytest.mark.parametrize("mounted", [True, False], ids=["in place", "as a stream"])
def test_publish_writes_two_plain_json_files(
    spark, site, configure, monkeypatch, reports, mounted
):
    def publish_and_read(profiles: list[tuple], descriptions: dict[str, str]) -> list:
        input_dfs = create_df(spark, CAREER_PROFILES.schema, profiles), create_df(
            spark, SAVED_DESCRIPTIONS.schema, descriptions.items()
        )
        assert publish.publish_page_files(*input_dfs, site) == len(profiles)
        return [
            json.loads(Path(path).read_text("ascii"))
            for path in (site.career_file, site.description_file)
        ]

    if not mounted:
        monkeypatch.setattr(json_files, "_mounted", lambda *_: None)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [None, *generate_edge_case_texts(20)]
    profiles = [
        (f"{n:03}", name, "a", "b", n, 1e-13 * n - n // 3, 1 / 3, None, 0.0)
        for n, name in enumerate(names)
    ]
    descriptions = {
        f"{2 * n:03}": text
        for n, text in enumerate(["", *generate_edge_case_texts(21)])
    }
    assert publish_and_read([], {}) == [[], {}]
    assert publish_and_read(profiles[::-1], descriptions) == [
        [dict(zip(CAREER_PROFILES.columns, row)) for row in profiles],
        descriptions,
    ]
    assert_same_rows(
        site.read_page_files(),
        [(n, *row, descriptions.get(row[0])) for n, row in enumerate(profiles, 1)],
        0,
    )
    file_names = {
        path.name
        for path in Path(site.root).iterdir()
        if mounted or path.suffix != ".crc"
    }
    assert file_names == {"career_scores.json", "player_descriptions.json"}
    assert f"Published {len(profiles)} careers" in reports.text


def test_failed_publish_leaves_files_unchanged_and_only_descriptions_are_optional(
    spark, site
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        site.read_page_files()
    Path(site.root).mkdir()
    Path(site.career_file).write_text('[{"player_id": "1"}]')
    failing_df = create_df(spark, CAREER_PROFILES.schema, [("2",)]).where(
        "raise_error('made-up fault') IS NULL"
    )
    with pytest.raises(Exception, match="made-up fault"):
        publish.publish_page_files(
            failing_df,
            create_df(spark, SAVED_DESCRIPTIONS.schema, [("1", "New.")]),
            site,
        )
    assert_same_rows(site.read_page_files(), [(1, "1", *[None] * 9)])
    assert [path.name for path in Path(site.root).iterdir()] == ["career_scores.json"]
