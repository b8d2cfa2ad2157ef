"""Tests for the stored n-gram index, checked against brute-force substring search. All names are synthetic."""

import random
from pathlib import Path

import pytest

from careerrank import cli
from careerrank.jobs import search
from careerrank.models import requests
from careerrank.operators import bitmaps, gram_index, joins
from careerrank.operators.gram_index import GramIndex
from careerrank.plans.build import Build
from careerrank.sources.schemas import CAREER_PROFILES, SITE_REQUESTS
from tests.support import assert_same_rows, create_df


def names(spark, texts: list[str]):
    return create_df(spark, "id int, name string", enumerate(texts))


@pytest.mark.parametrize("listed_keys", [2, 1000], ids=["by bucket", "by key"])
def test_index_matches_brute_force_search(spark, tmp_path, monkeypatch, listed_keys):
    monkeypatch.setattr(gram_index, "LISTED_KEYS", listed_keys)
    rng = random.Random(4)
    alphabet = [*"aab é🏀%_'\\\n\x00", "${x}"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 4, 12, 60])))
        for _ in range(80)
    ] + ["unknown"] * 40
    substrings = [
        text[rng.randrange(len(text)) :][: rng.randint(1, 40)] for text in texts if text
    ]
    terms = {
        "",
        "absent",
        "a" * 5000,
        *substrings,
        *(substring + "b" for substring in substrings),
    }
    index = GramIndex.write(
        names(spark, texts), "name", str(tmp_path / "index"), per_bucket=2000
    )
    expected = [
        (term, *row) for term in terms for row in enumerate(texts) if term in row[1]
    ]
    assert index.buckets > 1
    assert_same_rows(
        index.matches(create_df(spark, "term string", zip(terms))), expected
    )


def test_search_prunes_unrelated_posting_and_row_buckets(spark, tmp_path):
    texts = [f"player {n}" for n in range(300)]
    index = GramIndex.write(
        names(spark, texts), "name", str(tmp_path / "index"), per_bucket=2000
    )
    filters_by_table = {"postings": "gram = 'ayer 217'", "rows": "id = 217"}
    for table, condition in filters_by_table.items():
        (target_bucket,) = (
            spark.read.parquet(f"{index.folder}/{table}")
            .where(condition)
            .select("bucket")
            .first()
        )
        other_files = [
            file
            for file in Path(index.folder, table).rglob("*.parquet")
            if file.parent.name != f"bucket={target_bucket}"
        ]
        assert len(other_files) > 5
        for file in other_files:
            file.write_text("Broken on purpose, made up for the test.")
    assert_same_rows(
        index.matches(create_df(spark, "term string", [("player 217",)])),
        [("player 217", 217, "player 217")],
    )


@pytest.mark.parametrize(
    "few_rows", [1, bitmaps.FEW_ROWS], ids=["by bitmap", "by broadcast"]
)
def test_batch_search_shuffles_only_relevant_postings(
    spark, tmp_path, monkeypatch, few_rows
):
    def spy_lookup(keys_df, stored_df, *args):
        row_counts[tuple(stored_df.columns)] = stored_df.count()
        return joins.lookup(keys_df, stored_df, *args)

    row_counts = {}
    texts = [f"player {n}" for n in range(300)]
    index = GramIndex.write(names(spark, texts), "name", str(tmp_path / "index"))
    monkeypatch.setattr(gram_index, "LISTED_KEYS", 2)
    monkeypatch.setattr(gram_index, "lookup", spy_lookup)
    monkeypatch.setattr(bitmaps, "FEW_ROWS", few_rows)
    matches_df = index.matches(create_df(spark, "term string", zip(texts[200:220])))
    assert_same_rows(matches_df, [(texts[n], n, texts[n]) for n in range(200, 220)])
    assert (
        row_counts["gram", "text_id"]
        < spark.read.parquet(f"{index.folder}/postings").count() / 5
    )


def test_indexed_opponent_search_matches_sql_reference(
    spark, sql_tables, messy_folder, warehouse
):
    build = Build.from_folder(spark, messy_folder)
    matches_df = requests.opponent_search(
        build.inputs.read(SITE_REQUESTS), search.index_names(build.profiles, warehouse)
    )
    sql_tables(messy_folder).assert_matches(matches_df, "FROM opponent_search")


def test_index_is_replaced_atomically_and_searchable_from_cli(spark, warehouse, capsys):
    def run_find() -> str:
        cli.main(["find", "--warehouse", warehouse.root, " ŠIM ", "lee"])
        return capsys.readouterr().out

    with pytest.raises(FileNotFoundError):
        run_find()
    for careers in ([], [("1", "Ana Šimić"), ("2", "Bo Simon"), ("3", None)]):
        profiles_df = warehouse.replace(
            CAREER_PROFILES, create_df(spark, CAREER_PROFILES.schema, careers)
        )
        cli.main(["index-names", "--warehouse", warehouse.root])
        assert ("Ana Šimić" in run_find()) == bool(careers)
    with pytest.raises(Exception, match="made-up fault"):
        search.index_names(
            profiles_df.where("raise_error('made-up fault') IS NULL"), warehouse
        )
    assert "Ana Šimić" in (output := run_find()) and "Simon" not in output
