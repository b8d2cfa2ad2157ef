"""Ingest, restore and upsert the raw tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from careerrank.config import Calendar
from careerrank.functions.literals import literal
from careerrank.functions.seasons import in_seasons
from careerrank.models.conform import (
    ADVANCED_STATS,
    LEGACY_LOADS,
    LEGACY_TOTALS,
    LOADS,
    MODERN_STANDINGS,
    MODERN_TOTALS,
    LoadSpec,
    filter_expected_seasons,
    rollup_stints,
)
from careerrank.operators.joins import aggregate, union_all
from careerrank.session import run_concurrently
from careerrank.sources import schemas
from careerrank.sources.csv_files import parse_lines
from careerrank.sources.in_memory import create_small_df
from careerrank.sources.inputs import Inputs
from careerrank.sources.landing import Landing
from careerrank.sources.scratch import materialize
from careerrank.sources.warehouse import Warehouse, collect_partition_values

log = logging.getLogger(__name__)

RELOAD_ORDER = (MODERN_TOTALS, MODERN_STANDINGS, ADVANCED_STATS, *LEGACY_LOADS)


class ReloadFailed(RuntimeError):
    """A reload failed at ``table``. Tables in ``replaced`` are fully reloaded; the rest are unchanged."""

    def __init__(self, table: str, replaced: Sequence[str]):
        super().__init__(
            f"The reload failed at {table}, after replacing {', '.join(replaced) or 'no table'}."
        )
        self.table, self.replaced = table, list(replaced)


def land_feeds(
    inputs: Inputs, landing: Landing, loads: Sequence[LoadSpec] = LOADS
) -> None:
    """Write the feeds to the landing zone, partitioned by feed and season."""
    run_concurrently(
        inputs.spark,
        *(partial(landing.land, load.feed, inputs.read(load.feed)) for load in loads),
    )


def reload_table(
    feeds: Inputs | Landing, warehouse: Warehouse, load: LoadSpec, calendar: Calendar
) -> DataFrame:
    """Overwrite one raw table from its feed and return the stored table."""
    table_dfs = load.contents(feeds.read(load.feed), calendar)
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.replace, *entry, placed=True)
            for entry in table_dfs.items()
        ),
    )
    return warehouse.read(load.table)


def reload_in_order(
    feeds: Inputs | Landing,
    warehouse: Warehouse,
    calendar: Calendar,
    loads: Sequence[LoadSpec] = RELOAD_ORDER,
) -> None:
    """Overwrite raw tables sequentially, stopping at the first failure. Rerunning is enough to recover."""
    replaced = []
    for load in loads:
        try:
            reload_table(feeds, warehouse, load, calendar)
        except Exception as error:
            raise ReloadFailed(load.table.name, replaced) from error
        replaced.append(load.table.name)
        log.info("Replaced %s", load.table.name)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and total games or wins per raw table and season, to identify which load a reader sees."""

    def select_measure(table: schemas.Table) -> DataFrame:
        measure = next(
            column
            for column in ("gp", "games_played", "wins")
            if column in table.columns
        )
        df = warehouse.read_or_empty(table)
        return df.selectExpr(
            f"{literal(table.name)} AS table_name",
            "season",
            f"bigint({measure}) AS measure",
        )

    measures = union_all(select_measure(load.table) for load in LOADS)
    return aggregate(
        measures,
        ["table_name", "season"],
        row_count="count(*)",
        control_total="coalesce(sum(measure), 0)",
    )


def reload_season(
    inputs: Inputs, warehouse: Warehouse, season: str, calendar: Calendar
) -> None:
    """Overwrite one season in all raw tables. Only the small, unpartitioned tables are fully rewritten."""
    season_filter = in_seasons([season])

    def overwrite_season(table: schemas.Table, df: DataFrame) -> None:
        if table.partition:
            warehouse.replace_partitions(table, df, [season], placed=True)
        else:
            warehouse.replace(
                table,
                warehouse.read_or_empty(table).where(f"NOT {season_filter}").union(df),
            )

    loads = (load for load in LOADS if season in calendar.seasons(load.feed.era))
    contents = (
        load.contents(inputs.read(load.feed).where(season_filter), calendar)
        for load in loads
    )
    run_concurrently(
        inputs.spark,
        *(
            partial(overwrite_season, *entry)
            for tables in contents
            for entry in tables.items()
        ),
    )


def ingest_raw_tables(
    feeds: Inputs | Landing,
    warehouse: Warehouse,
    calendar: Calendar,
    loads: Sequence[LoadSpec] = LOADS,
) -> DataFrame:
    """Overwrite raw tables concurrently and report the stored row count for each expected season.

    An empty season logs a warning instead of failing, so the other seasons are still loaded.
    """

    def ingest_table(load: LoadSpec) -> list[tuple[str, str, int]]:
        seasons = calendar.seasons(load.feed.era)
        counts = dict(
            reload_table(feeds, warehouse, load, calendar)
            .groupBy("season")
            .count()
            .collect()
        )
        log.info("Loaded %d rows into %s", sum(counts.values()), load.table.name)
        if missing := [season for season in seasons if season not in counts]:
            log.warning(
                "Skipped empty or absent extracts of %s: %s",
                load.feed.name,
                ", ".join(missing),
            )
        return [(load.table.name, season, counts.get(season, 0)) for season in seasons]

    reports = run_concurrently(
        warehouse.spark, *(partial(ingest_table, load) for load in loads)
    )
    tables, seasons, counts = zip(*(row for report in reports for row in report))
    report = create_small_df(
        warehouse.spark, table_name=tables, season=seasons, row_count=counts
    )
    return report.selectExpr("*", "row_count = 0 AS missing")


def restore_tables(
    inputs: Inputs,
    warehouse: Warehouse,
    calendar: Calendar,
    to_restore: Sequence[LoadSpec] = LEGACY_LOADS,
) -> DataFrame:
    """Reload only the raw tables in ``to_restore``, and report before and after row counts for all five."""

    def restore(load: LoadSpec) -> tuple[str, int, int, bool]:
        rows_before = warehouse.read_or_empty(load.table).count()
        if load in to_restore:
            reload_table(inputs, warehouse, load, calendar)
        return (
            load.table.name,
            rows_before,
            warehouse.read_or_empty(load.table).count(),
            load in to_restore,
        )

    tables, before, after, restored = zip(
        *run_concurrently(inputs.spark, *(partial(restore, load) for load in LOADS))
    )
    return create_small_df(
        inputs.spark,
        table_name=tables,
        rows_before=before,
        rows_after=after,
        restored=restored,
    )


def merge_modern_pulls(
    pulls: DataFrame, warehouse: Warehouse, calendar: Calendar
) -> None:
    """Upsert pulls into the modern totals, keeping the latest ``pulled_at`` so replays and stale rows are no-ops."""
    seasons = collect_partition_values(
        filter_expected_seasons(pulls, MODERN_TOTALS.feed, calendar), "season"
    )
    warehouse.upsert(
        MODERN_TOTALS.table,
        MODERN_TOTALS.rows(pulls, calendar),
        seasons,
        version="pulled_at",
    )


def merge_legacy_pulls(
    pulls: DataFrame, warehouse: Warehouse, calendar: Calendar
) -> None:
    """Upsert stints and recompute totals for the affected player seasons. ``pulls`` is read several times.

    Totals are aggregated from all current stints, whether written by a full load or an earlier merge.
    """
    feed = LEGACY_TOTALS.feed
    totals = LEGACY_TOTALS.table
    stints = LEGACY_TOTALS.parts
    if warehouse.exists(totals) and not warehouse.exists(stints):
        raise FileNotFoundError(
            f"{totals.name} was stored without its stints; restore the legacy tables first."
        )
    pulls = filter_expected_seasons(pulls, feed, calendar)
    seasons = collect_partition_values(pulls, "season")
    warehouse.upsert(stints, pulls, seasons, version="pulled_at")
    current_stints = warehouse.read_or_empty(stints).where(in_seasons(seasons))
    affected_stints = current_stints.join(
        pulls.select(*totals.key).distinct(), list(totals.key), "left_semi"
    )
    warehouse.upsert(totals, rollup_stints(affected_stints), seasons)


def with_change_type(
    after: DataFrame, before: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Mark each row of a table's new version as inserted, updated or unchanged."""
    value_struct = f"struct({', '.join(column for column in after.columns if column not in key_columns)})"
    return after.join(
        before.selectExpr(*key_columns, f"{value_struct} AS _before"),
        list(key_columns),
        "left",
    ).selectExpr(
        *after.columns,
        f"""CASE WHEN _before IS NULL THEN 'inserted' WHEN _before <=> {value_struct} THEN 'unchanged'
                 ELSE 'updated' END AS change""",
    )


def load_fallback_csv(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fallback totals with the valid ``lines`` and the quarantine table with the malformed ones."""
    parsed = materialize(parse_lines(lines, schemas.FALLBACK_RECORD))
    loaded, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            schemas.FALLBACK_TOTALS, parsed.where("problem IS NULL")
        ),
        lambda: warehouse.replace(
            schemas.FALLBACK_QUARANTINE, parsed.where("problem IS NOT NULL")
        ).count(),
    )
    if rejected_count:
        log.warning(
            "Set %d malformed lines aside in %s",
            rejected_count,
            warehouse.path(schemas.FALLBACK_QUARANTINE),
        )
    return loaded
