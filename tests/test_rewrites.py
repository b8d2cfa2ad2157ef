"""Tests that updating a large table rewrites only the affected files. All test data is synthetic."""

import random
from pathlib import Path
from urllib.parse import unquote

import pytest

from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.schemas import DESCRIPTION_ATTEMPTS, SAVED_DESCRIPTIONS, Table
from careerrank.sources.warehouse import Warehouse
from tests.support import assert_same_rows, create_df

NOTES = Table(
    "notes", "id int, season string, pull int", key=("id", "season"), partition="season"
)
SEASONS = ["a", "50% 'b'/c=é", None]
INITIAL_ROWS = [(key, season, 1) for key in (None, *range(39)) for season in SEASONS]
ROWS_PER_FILE = 5


@pytest.fixture
def large(spark, tmp_path, configure) -> Warehouse:
    """Return a warehouse whose notes table has eight files per season partition."""
    configure({"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)})
    warehouse = Warehouse(spark, str(tmp_path / "_data" / "a warehouse"))
    warehouse.replace(NOTES, create_df(spark, NOTES.schema, INITIAL_ROWS))
    return warehouse


def upsert(warehouse: Warehouse, rows: list[tuple]) -> None:
    warehouse.upsert(
        NOTES,
        create_df(warehouse.spark, NOTES.schema, rows),
        list({row[1] for row in rows}),
        "pull",
    )


def count_last_written_rows(warehouse: Warehouse, table: Table) -> int:
    version_log = warehouse.versions(table)
    latest = version_log.latest()
    added_folders = set(latest.folders) - set(version_log.at(latest.number - 1).folders)
    return warehouse.read(table, latest.keeping(sorted(added_folders))).count()


def test_upsert_rewrites_one_file_per_key_and_reads_skip_retired_files(large):
    initial_version = large.versions(NOTES).latest()
    corrections = [(None, season, 2) for season in SEASONS]
    upsert(large, corrections)
    assert count_last_written_rows(large, NOTES) == len(SEASONS) * ROWS_PER_FILE
    assert_same_rows(large.read(NOTES, initial_version), INITIAL_ROWS)
    for path in large.versions(NOTES).latest().retired:
        with Path(large.versions(NOTES).data, unquote(path)).open(
            "r+b"
        ) as retired_file:
            retired_file.truncate(10)
    assert_same_rows(large.read(NOTES), INITIAL_ROWS[len(SEASONS) :] + corrections)


def test_inserts_retire_no_files_and_small_writes_are_compacted(large):
    for key in (100, 101, 102):
        upsert(large, [(key, "a", 1)])
    latest = large.versions(NOTES).latest()
    assert (
        latest.retired,
        len(latest.writes),
        count_last_written_rows(large, NOTES),
    ) == ([], 2, 3)


def test_random_upserts_match_reference_dict_and_drop_half_retired_folders(large):
    rng, expected = random.Random(1), {row[:2]: row[2] for row in INITIAL_ROWS}
    initial_version = large.versions(NOTES).latest()
    for batch_size in (1, 2, 4, 40, 3):
        keys = rng.sample(
            [(key, season) for key in (None, *range(50)) for season in SEASONS],
            batch_size,
        )
        updates = [(*key, rng.randrange(4)) for key in keys]
        upsert(large, updates)
        expected |= {row[:2]: max(row[2], expected.get(row[:2], 0)) for row in updates}
        assert_same_rows(
            large.read(NOTES), [(*key, pull) for key, pull in expected.items()]
        )
    latest = large.versions(NOTES).latest()
    assert set(initial_version.folders) - set(latest.folders)
    assert {unquote(path).rpartition("/")[0] for path in latest.retired} <= set(
        latest.folders
    )


def test_files_stay_retired_across_writes_and_failed_rewrite_retires_none(spark, large):
    def failing_transform(df):
        return df.where("raise_error('made-up fault') IS NULL")

    upsert(large, [(None, "a", 2)])
    with pytest.raises(Exception, match="made-up fault"):
        large.rewrite(NOTES, create_df(spark, "id int", [(7,)]), failing_transform)
    large.append(NOTES, create_df(spark, NOTES.schema, [(1, "d", 1)]))
    large.replace_partitions(NOTES, create_df(spark, NOTES.schema, []), [None])
    unchanged_rows = [row for row in INITIAL_ROWS[1:] if row[1] is not None]
    assert_same_rows(large.read(NOTES), [*unchanged_rows, (None, "a", 2), (1, "d", 1)])


def test_revising_description_rewrites_one_file(spark, large):
    store = DescriptionStore(large)
    descriptions = {str(player_id): "Old." for player_id in range(40)}
    store.adopt(
        create_df(spark, SAVED_DESCRIPTIONS.schema, descriptions.items()).coalesce(1)
    )
    revised_df = create_df(
        spark,
        "player_id string, description string, revision int, run int",
        [("7", "New.", 1, 1)],
    )
    store.put(store.fold_journal(), revised_df)
    assert count_last_written_rows(large, DESCRIPTION_ATTEMPTS) == ROWS_PER_FILE
    assert_same_rows(
        store.texts().drop("added_in_run"), (descriptions | {"7": "New."}).items()
    )
