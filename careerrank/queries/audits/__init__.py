"""Data quality queries for the feeds and scores."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.functions.seasons import before_season
from careerrank.models import (
    careers,
    conform,
    enrichment,
    feed_audits,
    link_audits,
    score_audits,
)
from careerrank.operators.joins import union_all
from careerrank.plans.build import Build
from careerrank.session import run_concurrently
from careerrank.sources import schemas
from careerrank.sources.inputs import Inputs


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, superseded versions, late keys, missing teams and unexpected seasons per feed and season."""
    inputs = Inputs(spark, folder)
    calendar = DEFAULTS.calendar
    cutoff = DEFAULTS.first_load_end
    return union_all(
        feed_audits.feed_quality(inputs.read(feed), feed, calendar, cutoff)
        for feed in schemas.FEEDS
    )


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ID and name counts per player feed and season to detect incomplete extracts."""
    inputs = Inputs(spark, folder)
    feed_columns = {
        schemas.MODERN_PLAYER_FEED: ("player_id", "player_name"),
        schemas.LEGACY_STINT_FEED: ("slug", "name"),
        schemas.ADVANCED_FEED: ("slug", "name"),
    }
    return union_all(
        feed_audits.distinct_players(inputs.read(feed), feed, *columns)
        for feed, columns in feed_columns.items()
    )


def combined_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each traded player has a combined advanced stats row that reconciles with the per-team rows."""
    return feed_audits.combined_line_reconciliation(_current_lines(spark, folder))


def lost_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Find players whose advanced metrics are dropped because another player has the same name that season."""
    return feed_audits.lost_namesakes(_current_lines(spark, folder))


def coverage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, how many player seasons found advanced metrics, and the names of those that did not."""
    return score_audits.coverage_by_season(
        Build.from_folder(spark, folder).enriched_seasons, "per"
    )


def unmatched_name_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's coverage and sorted unmatched names in numbered chunks of bounded size."""
    return score_audits.unmatched_name_chunks(
        Build.from_folder(spark, folder).enriched_seasons, "per"
    )


def legacy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the legacy era's match rate to advanced metrics, per season and overall."""
    return score_audits.match_rates(_legacy_seasons(spark, folder), "bpm")


def legacy_unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return legacy player seasons with no advanced metrics."""
    return score_audits.unmatched_rows(_legacy_seasons(spark, folder), "bpm")


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each step from player seasons to careers, to see where rows drop out or multiply."""
    build = Build.from_folder(spark, folder)
    prime_seasons, boundary_records = run_concurrently(
        spark,
        lambda: build.peak_scores.where(
            careers.is_prime(build.settings.prime_threshold)
        ),
        lambda: build.boundary_records,
    )
    return link_audits.count_rows_per_step(
        build.seasons, prime_seasons, boundary_records, build.reviews
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upper quantiles of season scores to show how selective the prime and tier thresholds are."""
    return score_audits.score_quantiles(Build.from_folder(spark, folder).season_scores)


def watched_season_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all seasons for players on the watchlist, with scores and IDs."""
    build = Build.from_folder(spark, folder)
    names = build.inputs.read(schemas.WATCH_NAMES)
    seasons = build.by_career(
        lambda: score_audits.filter_watched_names(build.season_scores, names)
    )
    return score_audits.season_history(
        careers.season_fact(seasons, build.longevity_scores)
    )


def watched_best_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each watchlist player's scored seasons from best to worst."""
    build = Build.from_folder(spark, folder)
    names = build.inputs.read(schemas.WATCH_NAMES)
    return score_audits.best_seasons(
        build.by_career(
            lambda: score_audits.filter_watched_names(build.peak_scores, names)
        )
    )


def top_longevity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten player names by longevity."""
    build = Build.from_folder(spark, folder)
    return score_audits.top_longevity(
        longevity=build.longevity_by_id, seasons=build.seasons
    )


def provider_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find seasons whose advanced stats row differs in games or minutes, suggesting a wrong match or partial data."""
    build = Build.from_folder(spark, folder)
    return enrichment.provider_disagreements(
        build.totals, build.advanced_stats, build.settings.calendar
    )


def score_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare career scores pairwise, as the composite assumes they are independent and on the same scale."""
    return score_audits.score_correlations(Build.from_folder(spark, folder).profiles)


def _current_lines(spark: SparkSession, folder: str) -> DataFrame:
    feed = schemas.ADVANCED_FEED
    return conform.current_rows(
        conform.filter_expected_seasons(
            Inputs(spark, folder).read(feed), feed, DEFAULTS.calendar
        ),
        feed,
    )


def _legacy_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return Build(
        Inputs(spark, folder).where(
            before_season(DEFAULTS.calendar.first_modern_season)
        )
    ).enriched_seasons
