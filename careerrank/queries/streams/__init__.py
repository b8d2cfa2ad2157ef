"""Queries that replay an input table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.plans.build import Build
from careerrank.sources import schemas
from careerrank.sources.inputs import Inputs
from careerrank.sources.warehouse import Warehouse
from careerrank.streaming import feeds, requests
from careerrank.streaming.runner import run_available_now, replay_as_stream


def stream_modern_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the raw modern totals as pulls and corrections arrive."""
    pulls = replay_as_stream(
        Inputs(spark, folder), schemas.MODERN_PLAYER_FEED, "pulled_at"
    )
    warehouse = Warehouse.temporary(spark)
    run_available_now(feeds.maintain_modern_totals(pulls, warehouse, DEFAULTS.calendar))
    return warehouse.read_or_empty(schemas.RAW_MODERN_TOTALS)


def stream_legacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the legacy season aggregates as stints and corrections arrive."""
    stints = replay_as_stream(
        Inputs(spark, folder), schemas.LEGACY_STINT_FEED, "pulled_at"
    )
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        feeds.maintain_legacy_totals(stints, warehouse, DEFAULTS.calendar)
    )
    return warehouse.read_or_empty(schemas.RAW_LEGACY_TOTALS)


def stream_peak_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute a season's peak scores whenever its advanced metrics arrive or change."""
    build = Build.from_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    advanced_stats = replay_as_stream(build.inputs, schemas.ADVANCED_FEED, "pulled_at")
    run_available_now(
        feeds.maintain_peak_scores(
            advanced_stats, build.totals, warehouse, build.settings
        )
    )
    return warehouse.read_or_empty(schemas.PEAK_SCORES)


def stream_feed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming advanced stats rows by pull date and season."""
    advanced_stats = replay_as_stream(
        Inputs(spark, folder), schemas.ADVANCED_FEED, "pulled_at"
    )
    warehouse = Warehouse.temporary(spark)
    run_available_now(feeds.count_arrivals(advanced_stats, warehouse))
    return warehouse.read_or_empty(schemas.FEED_ARRIVALS).drop("pull_month")


def stream_career_details(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one response per detail request as requests arrive."""
    build = Build.from_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    site_requests = replay_as_stream(
        build.inputs, schemas.SITE_REQUESTS, "requested_at"
    )
    descriptions = build.inputs.read(schemas.SAVED_DESCRIPTIONS)
    run_available_now(
        requests.answer_detail_requests(
            site_requests,
            build.profiles,
            descriptions,
            build.weight_mixes,
            warehouse,
            DEFAULTS.weights,
        )
    )
    return warehouse.read_or_empty(schemas.DETAIL_ANSWERS)
