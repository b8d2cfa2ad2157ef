"""Streaming jobs that incrementally update tables from the provider feeds.

Stream state is stored in a table with one row per key, partitioned by season or day. Each micro-batch reads
only the affected partitions, and a merge rewrites only the files containing its keys, so the cost of a batch
does not grow with the number of previous batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from careerrank.config import Calendar, Settings
from careerrank.functions.seasons import in_seasons
from careerrank.jobs.ingest import merge_legacy_pulls, merge_modern_pulls
from careerrank.models import conform, enrichment, feed_audits, scoring, staging
from careerrank.operators.joins import aggregate
from careerrank.sources import schemas
from careerrank.sources.in_memory import create_empty_df
from careerrank.sources.scratch import briefly_materialized, materialize
from careerrank.sources.warehouse import Warehouse, collect_partition_values
from careerrank.streaming.runner import StreamCheckpoint


def maintain_modern_totals(
    pulls: DataFrame, warehouse: Warehouse, calendar: Calendar
) -> DataStreamWriter:
    """Upsert the latest pull for each player and season into the raw modern totals."""
    checkpoint = StreamCheckpoint(warehouse, schemas.RAW_MODERN_TOTALS)
    return checkpoint.for_each_batch(
        pulls, lambda batch_df, _: merge_modern_pulls(batch_df, warehouse, calendar)
    )


def maintain_legacy_totals(
    stints: DataFrame, warehouse: Warehouse, calendar: Calendar
) -> DataStreamWriter:
    """Incrementally update the legacy rollups, starting from any data already loaded into the warehouse."""
    checkpoint = StreamCheckpoint(warehouse, schemas.RAW_LEGACY_TOTALS)
    return checkpoint.for_each_batch(
        stints, lambda batch_df, _: merge_legacy_pulls(batch_df, warehouse, calendar)
    )


def maintain_peak_scores(
    stat_lines: DataFrame, totals: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataStreamWriter:
    """Update peak scores for static unified ``totals``. One stat line shifts the mean, so its season is rescored.

    The state table stores only the columns used to select a stat line and the rate being scored.
    """
    checkpoint = StreamCheckpoint(warehouse, schemas.PEAK_SCORES)
    minutes_floor = settings.minutes_floor
    players = totals.where(scoring.meets_minutes_floor(minutes_floor)).selectExpr(
        *scoring.SEASON_IDENTITY, "player_name_key", "games_played", "min_per_game"
    )
    players = materialize(players.sortWithinPartitions("season"))
    empty_feed = create_empty_df(warehouse.spark, schemas.ADVANCED_FEED)

    def rescore_seasons(batch_df: DataFrame, batch_id: int) -> None:
        if seasons := collect_partition_values(batch_df, "season"):
            season_filter = in_seasons(seasons)
            warehouse.upsert(
                schemas.STREAMED_LINES,
                batch_df,
                seasons,
                version="pulled_at",
                placed=True,
            )
            stored_lines = warehouse.read(schemas.STREAMED_LINES).where(season_filter)
            full_schema_lines = empty_feed.unionByName(
                stored_lines, allowMissingColumns=True
            )
            advanced = staging.stage_advanced(conform.advanced_stats(full_schema_lines))
            rates = enrichment.attach_advanced(
                players.where(season_filter), advanced, settings.calendar, ["ws_per_48"]
            )
            with briefly_materialized(rates.drop("player_name_key")) as rates:
                scores = scoring.peak_scores(
                    rates, scoring.peak_scale(rates, minutes_floor), minutes_floor
                )
                warehouse.replace_partitions(schemas.PEAK_SCORES, scores, seasons)

    return checkpoint.for_each_batch(
        conform.filter_expected_seasons(
            stat_lines, schemas.ADVANCED_FEED, settings.calendar
        ),
        rescore_seasons,
    )


def count_arrivals(stat_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact counts of advanced stat lines per pull day and season, recounting the days in each batch."""
    checkpoint = StreamCheckpoint(warehouse, schemas.FEED_ARRIVALS)
    table = schemas.LINE_DELIVERIES

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = feed_audits.count_line_deliveries(
            batch_df, schemas.ADVANCED_FEED
        )
        days = collect_partition_values(batch_counts, "pull_day")
        day_filter = col("pull_day").isin(days)
        combined = (
            warehouse.read_or_empty(table)
            .where(day_filter)
            .unionByName(batch_counts, allowMissingColumns=True)
        )
        # Keep retries idempotent: a row already tagged with this batch id was counted before the restart.
        delivered_expr = f"coalesce(max(delivered) FILTER (WHERE last_batch = {batch_id:d}), sum(delivered))"
        merged = aggregate(
            combined,
            [*table.key, "pull_day"],
            delivered=delivered_expr,
            last_batch=f"{batch_id:d}L",
        )
        warehouse.upsert(table, merged, days)
        daily_counts = feed_audits.daily_arrivals(
            warehouse.read_or_empty(table).where(day_filter)
        )
        counts_with_month = daily_counts.selectExpr(
            "*", "left(string(pull_day), 7) AS pull_month"
        )
        warehouse.upsert(
            schemas.FEED_ARRIVALS,
            counts_with_month,
            sorted({day.isoformat()[:7] for day in days}),
        )

    return checkpoint.for_each_batch(stat_lines, update_counts)
