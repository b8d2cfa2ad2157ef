"""Tests for loading, restoring and upserting stored tables: overwrite scope, idempotency and failure recovery."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from careerrank import cli
from careerrank.config import DEFAULTS
from careerrank.jobs import ingest
from careerrank.models.conform import (
    ADVANCED_STATS,
    LEGACY_STANDINGS,
    LEGACY_TOTALS,
    MODERN_STANDINGS,
    MODERN_TOTALS,
)
from careerrank.queries.ingestion import merge_late_pulls
from careerrank.sources.inputs import Inputs
from careerrank.sources.landing import Landing
from tests.support import assert_same_rows, get_data_file_mtimes

CALENDAR = DEFAULTS.calendar


def test_ingest_is_idempotent_and_warns_on_missing_extracts(
    messy, warehouse, tmp_path, caplog
):
    landing = Landing(messy.spark, str(tmp_path / "landing"))
    loads = [LEGACY_STANDINGS, MODERN_STANDINGS]
    reports = []
    Path(landing.path(LEGACY_STANDINGS.feed), "season=1981-82").mkdir(parents=True)
    for _ in range(2):
        ingest.land_feeds(messy, landing, [LEGACY_STANDINGS])
        with caplog.at_level(logging.WARNING):
            reports.append(
                ingest.ingest_raw_tables(landing, warehouse, CALENDAR, loads).collect()
            )
    assert reports[0] == reports[1]
    row_counts = {row.season: row.row_count for row in reports[1] if not row.missing}
    assert row_counts == {"1990-91": 3, "1992-93": 3, "1994-95": 3, "1995-96": 3}
    assert "1981-82" in caplog.text and MODERN_STANDINGS.feed.name in caplog.text
    assert warehouse.read(MODERN_STANDINGS.table).isEmpty()


def test_restore_rewrites_only_legacy_tables(messy, warehouse, sql_tables):
    ingest.reload_table(messy, warehouse, MODERN_TOTALS, CALENDAR)
    wrong_seasons_df = messy.read(LEGACY_TOTALS.feed).where("season < '1973'")
    warehouse.replace(LEGACY_TOTALS.table, LEGACY_TOTALS.conform(wrong_seasons_df))
    mtimes_before = get_data_file_mtimes(warehouse.path(MODERN_TOTALS.table))
    for _ in range(2):
        report = ingest.restore_tables(messy, warehouse, CALENDAR).collect()
        sql_tables(messy.folder).assert_matches(
            warehouse.read(LEGACY_TOTALS.table), "FROM ingest_legacy_totals"
        )
        sql_tables(messy.folder).assert_matches(
            warehouse.read(LEGACY_STANDINGS.table), "FROM ingest_legacy_standings"
        )
    assert all(row.rows_before == row.rows_after for row in report)
    assert get_data_file_mtimes(warehouse.path(MODERN_TOTALS.table)) == mtimes_before


def test_incremental_merge_matches_full_load(
    spark, sql_tables, messy_folder, first_load_folder
):
    initial_rows = {
        (row[0], row[2]): row
        for row in sql_tables(first_load_folder).rows("FROM ingest_modern_totals")
    }
    expected = []
    for row in sql_tables(messy_folder).rows("FROM ingest_modern_totals"):
        old_row = initial_rows.get((row[0], row[2]))
        expected.append(
            (
                *row,
                (
                    "inserted"
                    if old_row is None
                    else "unchanged" if old_row == row else "updated"
                ),
            )
        )
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(merge_late_pulls(spark, messy_folder), expected)


def test_stale_pulls_change_no_rows_and_rewrite_only_their_partition(messy, warehouse):
    rows_before = ingest.reload_table(
        messy, warehouse, MODERN_TOTALS, CALENDAR
    ).collect()
    files_before = set(warehouse.read(MODERN_TOTALS.table).inputFiles())
    pulls_df = messy.read(MODERN_TOTALS.feed).where("season = '1999-00'")
    ingest.merge_modern_pulls(
        pulls_df.where(pulls_df.pulled_at < DEFAULTS.first_load_end),
        warehouse,
        CALENDAR,
    )
    assert_same_rows(warehouse.read(MODERN_TOTALS.table), rows_before)
    changed_files = files_before ^ set(warehouse.read(MODERN_TOTALS.table).inputFiles())
    assert {Path(path).parent.name for path in changed_files} == {"season=1999-00"}


def test_failed_reload_is_atomic_per_table(spark, messy, first_load_folder, warehouse):
    def get_control_totals() -> dict[str, set]:
        rows = ingest.compute_control_totals(warehouse).collect()
        return {
            name: {row for row in rows if row.table_name == name}
            for name in table_names
        }

    def conform_with_failure(pulls_df):
        return ADVANCED_STATS.conform(pulls_df).where(
            "assert_true(season < '1999', 'made-up fault') IS NULL"
        )

    table_names = [load.table.name for load in ingest.RELOAD_ORDER]
    faulty_loads = [
        replace(load, conform=conform_with_failure) if load is ADVANCED_STATS else load
        for load in ingest.RELOAD_ORDER
    ]
    ingest.ingest_raw_tables(Inputs(spark, first_load_folder), warehouse, CALENDAR)
    old_totals = get_control_totals()
    with pytest.raises(
        ingest.ReloadFailed, match="failed at raw_player_advanced_stats"
    ) as exc_info:
        ingest.reload_in_order(messy, warehouse, CALENDAR, faulty_loads)
    totals_after_failure = get_control_totals()
    cli.main(["reload", "--inputs", messy.folder, "--warehouse", warehouse.root])
    new_totals = get_control_totals()
    assert exc_info.value.replaced == table_names[:2] and all(
        old_totals[name] != new_totals[name] for name in table_names[0:4:2]
    )
    assert totals_after_failure == old_totals | {
        name: new_totals[name] for name in table_names[:2]
    }
