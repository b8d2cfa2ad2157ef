"""Tests for lossless CSV and JSON round trips, strict parsing and export formats. All text is synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from careerrank.jobs import ingest, link, publish
from careerrank.models.staging import stage_crosswalk
from careerrank.plans.build import Build, read_crosswalk
from careerrank.sources import schemas
from careerrank.sources.site import load_descriptions_json, load_scores_json
from tests.support import assert_same_rows, create_df

EDGE_CASE_TEXTS = [
    *("\x00", "a\x00b", "\t", "\ufeffa", "a\x85\u2028b", '""', 'a""', '","'),
    *(
        "",
        " ",
        ' a, "b" ',
        '"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "null",
        "Šimić 🏀",
        "é" * 50_000,
    ),
]


def read_output_lines(folder: str) -> list[str]:
    return [
        line
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_text().split("\n")
        if line
    ]


@pytest.mark.parametrize(
    "line",
    [
        "a01,1,A,A,1996",
        "a01,one,A,A,1996,1997,0.5,False",
        "a01,1,A,A,year,1997,0.5,False",
        "a01,,A,A,1996,1997,0.5,False",
        "a01,1,A,A,1996,1997,0.5,False,extra",
    ],
)
def test_rejects_malformed_crosswalk_line(warehouse, line):
    path = Path(warehouse.path(schemas.CROSSWALK), "by_hand.csv")
    path.parent.mkdir(parents=True)
    path.write_text(
        f"{','.join(schemas.CROSSWALK.columns)}\nb01,2,B,B,1996,1997,0.5,True\n{line}\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        stage_crosswalk(read_crosswalk(warehouse)).collect()


def test_overwrites_sorted_crosswalk_and_lists_low_confidence_links(
    spark, messy_folder, warehouse
):
    def read_probabilities(table: schemas.Table) -> list[float]:
        part_files = sorted(Path(warehouse.path(table)).glob("part-*"))
        return [
            float(row["match_probability"])
            for path in part_files
            for row in csv.DictReader(path.open(newline=""))
        ]

    for _ in range(2):
        link.link_careers(Build.from_folder(spark, messy_folder), warehouse)
    probabilities = read_probabilities(schemas.CROSSWALK)
    assert (
        len(probabilities) == Build.from_folder(spark, messy_folder).crosswalk.count()
    )
    assert probabilities == sorted(probabilities, reverse=True)
    assert read_probabilities(schemas.DOUBTFUL_LINKS) == sorted(
        probability for probability in probabilities if probability < 0.8
    )


def test_career_export_is_valid_json_with_explicit_nulls(spark, site):
    profiles = [
        ("007", None, "a", "b", 1, 1.5, float("nan"), None, float("inf")),
        ("8", " é ", "a", "b", 2, 2.5, 0, 0, 0),
    ]
    for _ in range(2):
        publish.export_career_scores(
            create_df(spark, schemas.CAREER_PROFILES.schema, profiles), site
        )
    records = [
        json.loads(line) for line in read_output_lines(site.path(schemas.CAREER_EXPORT))
    ]
    assert [list(record) for record in records] == [schemas.CAREER_EXPORT.columns] * 2
    assert [tuple(record.values()) for record in records] == [
        profiles[1],
        (*profiles[0][:6], None, None, None),
    ]


def test_published_descriptions_round_trip(spark, site):
    descriptions = {text[:20]: text for text in EDGE_CASE_TEXTS}
    assert site.read_descriptions().isEmpty()
    published = site.publish_descriptions(
        create_df(spark, schemas.SAVED_DESCRIPTIONS.schema, descriptions.items())
    )
    assert_same_rows(published, descriptions.items())
    assert {
        key: text
        for line in read_output_lines(site.descriptions_path)
        for key, text in json.loads(line).items()
    } == descriptions


def test_reads_single_file_exports(spark, tmp_path):
    scores_path = tmp_path / "scores.json"
    descriptions_path = tmp_path / "texts.json"
    scores_path.write_text(
        json.dumps(
            [{"player_id": "1", "peak_z": 1.5}, {"player_id": "a", "peak_z": None}],
            indent=2,
        )
    )
    descriptions_path.write_text(json.dumps({"1": "One.", "a": ""}, indent=2))
    careers = load_scores_json(
        spark, str(scores_path), schemas.CAREER_EXPORT, whole_files=True
    )
    assert_same_rows(careers.select("player_id", "peak_z"), [("1", 1.5), ("a", None)])
    assert_same_rows(
        load_descriptions_json(spark, str(descriptions_path), whole_files=True),
        [("1", "One."), ("a", "")],
    )


def test_reads_indented_json_in_multiple_partitions(
    spark, tmp_path, configure, monkeypatch
):
    def read_and_record_partitions(reader, *args, **options):
        df = original_read_text(reader, *args, **options)
        partition_counts.append(df.rdd.getNumPartitions())
        return df

    partition_counts = []
    original_read_text = DataFrameReader.text
    path = tmp_path / "texts.json"
    monkeypatch.setattr(DataFrameReader, "text", read_and_record_partitions)
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    descriptions = {"twice": "first", "gone": "first"} | {
        text[:20]: text for text in EDGE_CASE_TEXTS
    }
    path.write_text(
        json.dumps(descriptions, indent=2)[:-2]
        + ',\r\n\n\t"twice": "last",\n  "gone": null\n}\n'
    )
    expected = [
        entry for entry in json.loads(path.read_text()).items() if entry[1] is not None
    ]
    assert_same_rows(
        load_descriptions_json(spark, str(path), whole_files=True), expected
    )
    assert min(partition_counts) > 1


@pytest.mark.parametrize(
    "content", ['{"1": "a", "2": "b"}', '{\n"1":\n"a",\n"2": "b"\n}']
)
def test_reads_json_with_alternative_formatting(spark, tmp_path, content):
    path = tmp_path / "texts.json"
    path.write_text(content)
    assert_same_rows(
        load_descriptions_json(spark, str(path), whole_files=True),
        [("1", "a"), ("2", "b")],
    )


# Synthetic, intentionally malformed JSON.
@pytest.mark.parametrize(
    "content",
    ['{\n"1": "a"\n', '{\n"1": "a",\n}', '{\n"1": "a"\n"2": "b"\n}', '"1": "a"\n}'],
)
def test_rejects_indented_json_with_invalid_braces_or_commas(spark, tmp_path, content):
    path = tmp_path / "texts.json"
    path.write_text(content)
    with pytest.raises(Exception, match="MALFORMED"):
        load_descriptions_json(spark, str(path), whole_files=True).collect()
