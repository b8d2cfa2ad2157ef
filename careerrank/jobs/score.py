"""Compute and store scores, as a full rebuild or incrementally for one season."""

import logging

from pyspark.sql import DataFrame

from careerrank.config import Settings
from careerrank.functions.seasons import in_seasons
from careerrank.jobs import ingest, link, search
from careerrank.plans.build import Build, ScoredBuild, StoredBuild
from careerrank.session import run_concurrently
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import CAREER_PROFILES, OWN_SEASON_SCORES, SEASON_FACT
from careerrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_season_fact(build: Build, warehouse: Warehouse) -> DataFrame:
    """Replace the fact table of all player seasons and return it as stored."""
    season_fact = warehouse.replace(SEASON_FACT, build.season_fact)
    log.info("Stored %d player seasons in %s", season_fact.count(), SEASON_FACT.name)
    return season_fact


def store_scores(inputs: Inputs, warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Score all seasons once from the raw tables, overwrite the fact table and profiles, and return the profiles."""
    raw_build = StoredBuild(inputs, warehouse, settings)
    scored_build = ScoredBuild(inputs, warehouse, settings)
    run_concurrently(
        inputs.spark,
        lambda: warehouse.replace(
            OWN_SEASON_SCORES, raw_build.own_season_scores, placed=True
        ),
        lambda: scored_build.identity,
    )
    return _store_history(scored_build)


def add_season(
    inputs: Inputs, warehouse: Warehouse, season: str, settings: Settings
) -> DataFrame:
    """Add one season to a scored warehouse, with the same result as a full rebuild. Return the updated profiles.

    Peak and winning scores compare players within a season, so their stored values are reused. Era
    and longevity scores depend on the full history and are recomputed from the stored seasons.
    Record linkage is rerun only if the season is early enough to affect it.
    """
    if season not in settings.calendar.seasons():
        raise ValueError(
            f"{season} is not in the calendar, which ends with {settings.calendar.last_season}."
        )
    season_build = Build(inputs.where(in_seasons([season])), settings)
    run_concurrently(
        inputs.spark,
        lambda: ingest.reload_season(inputs, warehouse, season, settings.calendar),
        lambda: warehouse.replace_partitions(
            OWN_SEASON_SCORES, season_build.own_season_scores, [season]
        ),
    )
    if season <= settings.linking.first_seen_until:
        link.link_careers(StoredBuild(inputs, warehouse, settings), warehouse)
    return _store_history(ScoredBuild(inputs, warehouse, settings))


def _store_history(build: ScoredBuild) -> DataFrame:
    profiles, _ = run_concurrently(
        build.spark,
        lambda: build.warehouse.replace(CAREER_PROFILES, build.profiles),
        lambda: store_season_fact(build, build.warehouse),
    )
    if search.has_name_index(build.warehouse):
        search.index_names(profiles, build.warehouse)
    return profiles
