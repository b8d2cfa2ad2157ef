"""Queries that score individual seasons."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.learning import seasons
from careerrank.models import history, scoring, sweeps
from careerrank.plans.build import Build
from careerrank.sources.schemas import ADVANCED_FEED


def peak_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each qualified season's per-minute performance relative to other players that season."""
    return Build.from_folder(spark, folder).peak_scores


def team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team season's win shares and winning percentage, which winning scores allocate among players."""
    return Build.from_folder(spark, folder).team_totals


def winning_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each player's contribution to team wins relative to other players that season."""
    return Build.from_folder(spark, folder).winning_scores


def era_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each qualified season's impact and shooting efficiency against the all-time baseline."""
    return Build.from_folder(spark, folder).era_scores


def era_baseline_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moments of the baseline population used to score seasons outside the covered years."""
    return scoring.baseline_moments(Build.from_folder(spark, folder).era_baseline)


def score_early_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute era scores for seasons before the covered years to stress-test the baseline."""
    build = Build.from_folder(spark, folder)
    early_seasons = scoring.early_seasons(
        build.inputs.read(ADVANCED_FEED), build.settings.calendar
    )
    return scoring.score_against_baseline(early_seasons, build.era_baseline)


def exposure_floor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how different minimum-minutes thresholds affect each season's population, spread and prime seasons."""
    build = Build.from_folder(spark, folder)
    return sweeps.exposure_floor_sweep(build.seasons, build.settings.prime_threshold)


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players per season."""
    build = Build.from_folder(spark, folder)
    return history.season_leaders(build.season_scores, build.settings.weights)


def estimate_missing_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate win rates from box scores to prioritize which unmatched seasons to fix."""
    build = Build.from_folder(spark, folder)
    return seasons.estimate_win_rates(
        build.enriched_seasons, build.settings.minutes_floor
    )


def forecast_next_prime(spark: SparkSession, folder: str) -> DataFrame:
    """For each scored modern season, predict the probability that the player's next season is prime."""
    build = Build.from_folder(spark, folder)
    return seasons.forecast_next_prime(build.peak_scores, build.settings)
