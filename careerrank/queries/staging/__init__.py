"""Queries that conform both eras to a common schema and join the advanced metrics."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.functions.seasons import from_season
from careerrank.models import enrichment, staging
from careerrank.plans.build import Build
from careerrank.sources import schemas
from careerrank.sources.inputs import Inputs


def name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each name spelling in the player feeds to its cross-provider join key."""
    inputs = Inputs(spark, folder)
    return staging.name_keys(
        inputs.read(schemas.MODERN_PLAYER_FEED).selectExpr("player_name"),
        inputs.read(schemas.LEGACY_STINT_FEED).selectExpr("name"),
        inputs.read(schemas.ADVANCED_FEED).selectExpr("name"),
    )


def stage_modern_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Modern player seasons with corrected names, name keys and fixed decimals."""
    return Build.from_folder(spark, folder).modern_totals


def stage_legacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy player seasons in the shape of the modern ones."""
    return Build.from_folder(spark, folder).legacy_totals


def stage_advanced_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stage advanced metrics with short names, name keys and fixed-precision decimals."""
    return Build.from_folder(spark, folder).advanced_stats


def unify_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The player seasons of both eras with text player and team keys."""
    return Build.from_folder(spark, folder).totals


def unify_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Union team standings from both eras, with the team key as a string."""
    return Build.from_folder(spark, folder).standings


def enrich_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each player season with advanced metrics, joined on name key or slug."""
    return Build.from_folder(spark, folder).enriched_seasons


def name_join_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find name key collisions that could join a player to another player's metrics."""
    build = _build_modern_era(spark, folder)
    return enrichment.name_join_collisions(
        build.modern_totals, build.advanced_stats, build.settings.calendar
    )


def near_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely typos by pairing unmatched rows across providers whose keys are within edit distance 2."""
    build = _build_modern_era(spark, folder)
    return enrichment.near_name_matches(build.modern_totals, build.advanced_stats)


def propose_name_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return unambiguous fuzzy matches as rows to add to the name fixes table."""
    fixes = Inputs(spark, folder).read(schemas.NAME_FIXES)
    return enrichment.propose_name_fixes(near_name_matches(spark, folder), fixes)


def _build_modern_era(spark: SparkSession, folder: str) -> Build:
    """Create a build limited to modern seasons. Earlier seasons are not joined by name, so need not be read."""
    return Build(
        Inputs(spark, folder).where(from_season(DEFAULTS.calendar.first_modern_season))
    )
