"""Queries that load the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.functions.seasons import pulled_before
from careerrank.jobs import ingest
from careerrank.models import conform
from careerrank.sources import schemas, scratch
from careerrank.sources.inputs import Inputs
from careerrank.sources.landing import Landing
from careerrank.sources.warehouse import Warehouse


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land all five feeds, load the raw tables and report row counts for each expected season."""
    landing = Landing.temporary(spark)
    ingest.land_feeds(Inputs(spark, folder), landing)
    return ingest.ingest_raw_tables(
        landing, Warehouse.temporary(spark), DEFAULTS.calendar
    )


def ingest_modern_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table of modern per-game stats, keeping the latest pull of each player season."""
    return _load_raw_table(spark, folder, conform.MODERN_TOTALS).drop("pulled_at")


def ingest_modern_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table of modern team standings."""
    return _load_raw_table(spark, folder, conform.MODERN_STANDINGS)


def ingest_legacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table of legacy per-game stats, aggregating each traded player's stints."""
    return _load_raw_table(spark, folder, conform.LEGACY_TOTALS)


def ingest_legacy_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table of legacy team standings."""
    return _load_raw_table(spark, folder, conform.LEGACY_STANDINGS)


def ingest_advanced_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table of advanced metrics, with one row per name and season."""
    return _load_raw_table(spark, folder, conform.ADVANCED_STATS)


def merge_late_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of modern totals, upsert late-arriving pulls and label each row with its change type."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    load = conform.MODERN_TOTALS
    is_on_time = pulled_before(DEFAULTS.first_load_end)
    initial_load = ingest.reload_table(
        inputs.where(is_on_time), warehouse, load, DEFAULTS.calendar
    )
    snapshot = scratch.materialize(initial_load.drop("pulled_at"))
    ingest.merge_modern_pulls(
        inputs.read(load.feed).where(f"NOT {is_on_time}"), warehouse, DEFAULTS.calendar
    )
    return ingest.with_change_type(
        warehouse.read(load.table).drop("pulled_at"), snapshot, load.table.key
    )


def load_fallback_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load well-formed rows from the manually maintained CSV files into a typed table."""
    return ingest.load_fallback_csv(
        Inputs(spark, folder).read(schemas.FALLBACK_CSV_LINES),
        Warehouse.temporary(spark),
    )


def _load_raw_table(
    spark: SparkSession, folder: str, load: conform.LoadSpec
) -> DataFrame:
    return ingest.reload_table(
        Inputs(spark, folder), Warehouse.temporary(spark), load, DEFAULTS.calendar
    )
