"""Tests that warehouse writes are atomic, using a synthetic notes table and injected failures."""

import threading
from pathlib import Path

import pytest

from careerrank import cli
from careerrank.session import run_concurrently
from careerrank.sources import files, versions
from careerrank.sources import warehouse as warehouses
from careerrank.sources.schemas import Table
from careerrank.sources.versions import (
    RETAINED_VERSIONS,
    ConcurrentWriteError,
    VersionLog,
)
from careerrank.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    executed_plan,
    create_df,
)

NOTES = Table(
    "notes",
    "id int, season string, text string",
    key=("id", "season"),
    partition="season",
)
OLD_ROWS = [(1, "a", "kept"), (2, "a", "old"), (3, "b", "elsewhere")]
NEW_ROWS = [(2, "a", "new"), (4, "c", "added")]

# Each write operation and its expected result when NEW_ROWS is written to a table containing OLD_ROWS.
WRITE_CASES = {
    "replace": (lambda warehouse, df: warehouse.replace(NOTES, df), NEW_ROWS),
    "append": (lambda warehouse, df: warehouse.append(NOTES, df), OLD_ROWS + NEW_ROWS),
    "partitions": (
        lambda warehouse, df: warehouse.replace_partitions(NOTES, df, ["a", "c"]),
        OLD_ROWS[2:] + NEW_ROWS,
    ),
    "upsert": (
        lambda warehouse, df: warehouse.upsert(NOTES, df, ["a", "c"]),
        OLD_ROWS[::2] + NEW_ROWS,
    ),
}


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException to bypass the exception handlers that clean up."""


@pytest.fixture
def notes(spark):
    return lambda rows: create_df(spark, NOTES.schema, rows)


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_failure_at_any_stage_leaves_table_unchanged(
    warehouse, notes, monkeypatch, kind
):
    def crash_during_write(self, table, df, folder):
        original_write(self, table, df.limit(1), folder)
        raise SimulatedCrash

    def crash_during_commit(spark, path, text):
        Path(f"{path}.draft").write_text(text[:20])
        raise SimulatedCrash

    (apply_write, expected), original_write = WRITE_CASES[kind], Warehouse._write
    warehouse.replace(NOTES, notes(OLD_ROWS))
    with pytest.raises(Exception, match="made-up fault"):
        apply_write(
            warehouse,
            notes(NEW_ROWS)
            .repartition(2)
            .where("assert_true(id + rand() < 4, 'made-up fault') IS NULL"),
        )
    assert_same_rows(warehouse.read(NOTES), OLD_ROWS)
    assert warehouse.unused_folders() == []
    for crash_point in (
        (Warehouse, "_write", crash_during_write),
        (files, "create_text", crash_during_commit),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point)
            apply_write(warehouse, notes(NEW_ROWS))
        assert_same_rows(warehouse.read(NOTES), OLD_ROWS)
    apply_write(warehouse, notes(NEW_ROWS))
    assert_same_rows(warehouse.read(NOTES), expected)
    assert len(warehouse.unused_folders()) == 2


def test_failed_first_write_does_not_create_table(warehouse, notes):
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace(
            NOTES, notes(NEW_ROWS).where("raise_error('made-up fault') IS NULL")
        )
    assert not warehouse.exists(NOTES) and warehouse.read_or_empty(NOTES).isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read(NOTES)
    assert warehouse.replace(NOTES, notes([])).isEmpty() and warehouse.exists(NOTES)


def test_readers_see_consistent_snapshot_during_replace(spark, warehouse, notes):
    def write() -> None:
        try:
            for rows in (NEW_ROWS, OLD_ROWS + NEW_ROWS):
                warehouse.replace(NOTES, notes(rows))
        finally:
            writer_done.set()

    def read() -> None:
        while not writer_done.is_set():
            assert sorted(warehouse.read(NOTES).collect()) in (
                OLD_ROWS,
                NEW_ROWS,
                sorted(OLD_ROWS + NEW_ROWS),
            )

    writer_done = threading.Event()
    initial_snapshot_df = warehouse.replace(NOTES, notes(OLD_ROWS))
    run_concurrently(spark, write, read)
    assert_same_rows(initial_snapshot_df, OLD_ROWS)


def test_write_from_stale_base_version_is_rejected(warehouse, notes):
    warehouse.replace(NOTES, notes(OLD_ROWS))
    base_version = warehouse.versions(NOTES).latest()
    warehouse.append(NOTES, notes(NEW_ROWS), base_version)
    with pytest.raises(ConcurrentWriteError):
        warehouse.replace(NOTES, notes(NEW_ROWS), base_version)
    assert_same_rows(warehouse.read(NOTES), OLD_ROWS + NEW_ROWS)
    assert_same_rows(warehouse.read(NOTES, base_version), OLD_ROWS)


def test_cleanup_removes_only_superseded_writes_from_current_run(
    warehouse, notes, capsys
):
    warehouse.replace(NOTES, notes(OLD_ROWS))
    previous_run_files = get_data_file_mtimes(warehouse.root)
    versions._own_writes.clear()
    for _ in range(RETAINED_VERSIONS + 2):
        warehouse.replace(NOTES, notes(NEW_ROWS[:1]))
    assert previous_run_files.items() < get_data_file_mtimes(warehouse.root).items()
    assert (
        len(get_data_file_mtimes(warehouse.root))
        == len(previous_run_files) + RETAINED_VERSIONS
    )
    cli.main(["unused-folders", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.split() == [
        str(Path(warehouse.root, min(previous_run_files)).parents[1])
    ]


def test_many_appends_are_compacted(warehouse, notes, monkeypatch):
    monkeypatch.setattr(warehouses, "WRITES_BEFORE_COMPACTION", 2)
    for rows in (OLD_ROWS, [], NEW_ROWS, NEW_ROWS):
        warehouse.append(NOTES, notes(rows))
    assert len(warehouse.versions(NOTES).latest().writes) == 1
    assert_same_rows(warehouse.read(NOTES), OLD_ROWS + NEW_ROWS + NEW_ROWS)


def test_partitioning_supports_special_values_empty_partitions_and_pruning(
    warehouse, notes, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    special_values = ["a/b=c", "50% *", None]
    warehouse.replace(
        NOTES,
        notes(
            [
                *OLD_ROWS,
                *((n, season, "odd") for n in (1, 2) for season in special_values),
            ]
        ),
    )
    warehouse.upsert(
        NOTES, notes([(2, season, "new") for season in special_values]), special_values
    )
    warehouse.replace_partitions(NOTES, notes([(4, "d", "w")]), ["a", "d", "e"])
    merged_rows = [
        (n, season, text)
        for n, text in ((1, "odd"), (2, "new"))
        for season in special_values
    ]
    assert_same_rows(warehouse.read(NOTES), [(4, "d", "w"), OLD_ROWS[2], *merged_rows])
    assert (
        "= b)]"
        in executed_plan(warehouse.read(NOTES).where("season = 'b'")).partition(
            "PartitionFilters"
        )[2]
    )


def test_upsert_rejects_rows_outside_listed_partitions(warehouse, notes):
    warehouse.replace(NOTES, notes(OLD_ROWS))
    with pytest.raises(ValueError, match=r"not listed: \['a'\]"):
        warehouse.upsert(NOTES, notes(NEW_ROWS), ["c"])
    assert_same_rows(warehouse.read(NOTES), OLD_ROWS)


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_unversioned_parquet_table_is_migrated_on_write(warehouse, notes, kind):
    notes(OLD_ROWS).write.parquet(warehouse.path(NOTES), partitionBy="season")
    apply_write, expected = WRITE_CASES[kind]
    assert_same_rows(warehouse.read(NOTES), OLD_ROWS)
    apply_write(warehouse, notes(NEW_ROWS))
    assert_same_rows(warehouse.read(NOTES), expected)


def test_version_log_returns_latest_version_after_each_commit(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for number in range(10):
        assert version_log.latest().number == number
        assert (
            version_log.commit(version_log.latest(), lambda _: {"after": number})
            == version_log.latest()
        )
