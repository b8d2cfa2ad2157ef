"""Expose models to SQL users as temporary views or through a persistent catalog."""

import re
from collections.abc import Callable, Iterable
from dataclasses import asdict
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS, Calendar, Settings
from careerrank.jobs.score import store_season_fact
from careerrank.models import conform, staging
from careerrank.plans.build import SnapshotBuild, StoredBuild
from careerrank.session import run_concurrently
from careerrank.sources.in_memory import create_small_df
from careerrank.sources.schemas import NAME_FIXES, SEASON_FACT
from careerrank.sources.versions import VersionLog
from careerrank.sources.warehouse import Warehouse

FACT_TABLE = "fct_player_scores"

# The published names of the staging models, the intermediate models and the fact table.
MODELS: dict[str, Callable[[StoredBuild], DataFrame]] = {
    "stg_player_season_totals": attrgetter("modern_totals"),
    "stg_player_basic_totals_old": attrgetter("legacy_totals"),
    "stg_player_advanced_stats": attrgetter("advanced_stats"),
    "stg_team_season_records": lambda build: staging.stage_standings(
        build.raw(conform.MODERN_STANDINGS)
    ),
    "stg_team_standings_old": lambda build: staging.stage_standings(
        build.raw(conform.LEGACY_STANDINGS)
    ),
    "stg_player_career_crosswalk": lambda build: staging.stage_crosswalk(
        build.crosswalk
    ),
    "int_player_basic_unified": attrgetter("totals"),
    "int_player_advanced_join": attrgetter("enriched_seasons"),
    "int_team_standings_unified": attrgetter("standings"),
    "int_player_identity_map": attrgetter("identity_map"),
    "int_player_peak_score": attrgetter("peak_scores"),
    "int_player_winning_impact": attrgetter("winning_scores"),
    "int_player_era_score": attrgetter("era_scores"),
    "int_player_career_scores": attrgetter("career_scores"),
    "int_player_longevity_score": attrgetter("longevity_summary"),
    FACT_TABLE: lambda build: build.stored(SEASON_FACT),
}

# Aliases for querying models by the names they have in a build.
SHORT_NAMES = {SEASON_FACT.name: MODELS[FACT_TABLE]} | {
    name: attrgetter(name)
    for name in (
        *(
            "modern_totals",
            "legacy_totals",
            "advanced_stats",
            "totals",
            "standings",
            "crosswalk",
            "enriched_seasons",
        ),
        *("team_totals", "peak_scores", "winning_scores", "era_scores"),
        *("identity_map", "prime_seasons", "career_scores", "longevity_scores"),
    )
}


def publish_models(build: StoredBuild, names: Iterable[str] = MODELS) -> None:
    """Register models as temporary views. All are derived except the fact table, which must already be stored."""

    def register_view(name: str) -> None:
        (MODELS | SHORT_NAMES)[name](build).createOrReplaceTempView(name)

    run_concurrently(build.spark, *(partial(register_view, name) for name in names))


def describe_models(spark: SparkSession) -> DataFrame:
    """Return row and NULL counts for every column of every published model, scanning each model once."""

    def profile_model(name: str) -> list[tuple]:
        model_df = spark.table(name)
        kind = "table" if name == FACT_TABLE else "view"
        row_count, *non_null_counts = model_df.selectExpr(
            "count(*)", *(f"count({column})" for column in model_df.columns)
        ).first()
        return [
            (name, column, kind, row_count, row_count - non_null_count)
            for column, non_null_count in zip(model_df.columns, non_null_counts)
        ]

    rows = (
        row
        for model_stats in run_concurrently(
            spark, *(partial(profile_model, name) for name in MODELS)
        )
        for row in model_stats
    )
    return create_small_df(
        spark,
        **dict(
            zip(("model", "column_name", "kind", "row_count", "null_count"), zip(*rows))
        ),
    )


def find_referenced_models(statement: str) -> set[str]:
    return set(re.findall(r"\w+", statement.lower())) & {*MODELS, *SHORT_NAMES}


def publish_catalog(
    warehouse: Warehouse, name_fixes_df: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Build the fact table from the stored raw tables and crosswalk, and persist model metadata for later sessions.

    The metadata holds each model's name and schema, plus the build settings. The name fixes are the only
    view input that no other job persists, so they are written here to make the warehouse self-contained.
    """
    warehouse.replace(NAME_FIXES, name_fixes_df)
    build = SnapshotBuild(warehouse, settings)
    fact_df = store_season_fact(build, warehouse)
    metadata = {
        "models": {
            name: _format_schema(fact_df if name == FACT_TABLE else model_fn(build))
            for name, model_fn in MODELS.items()
        },
        "calendar": asdict(settings.calendar),
        "scoring": {
            "minutes_floor": settings.minutes_floor,
            "prime_threshold": settings.prime_threshold,
        },
    }
    version_log = _catalog_versions(warehouse)
    version_log.commit(version_log.latest(), lambda _: metadata)


class Catalog:
    """A warehouse's published models, accessible from any session given only the warehouse path.

    The fact table reflects its last build. The views are derived from the current raw tables, crosswalk
    and name fixes. ``register`` and ``sql`` first check whether any of these has changed and, if so,
    rebuild the views so that the models in a statement are consistent with each other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._warehouse = Warehouse(spark, root)
        if not (metadata := _catalog_versions(self._warehouse).latest().notes):
            raise FileNotFoundError(f"No models were published in {root}.")
        self.models: dict[str, str] = metadata["models"]
        self._build = SnapshotBuild(
            self._warehouse,
            Settings(Calendar(**metadata["calendar"]), **metadata["scoring"]),
        )
        self._registered: set[str] = set()

    def register(self, names: Iterable[str] = MODELS) -> None:
        """Register models as temporary views and refresh any previously registered views."""
        if not self._build.is_current():
            self._build = SnapshotBuild(self._warehouse, self._build.settings)
        self._registered.update(names)
        publish_models(self._build, self._registered)
        for name in self._registered & self.models.keys():
            if _format_schema(self._build.spark.table(name)) != self.models[name]:
                raise ValueError(
                    f"{name} was published with other columns than it has now; publish the models again."
                )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement on the current models. Each model is registered lazily on first reference."""
        self.register(find_referenced_models(statement))
        return self._build.spark.sql(statement)


def compute_fact_drift(spark: SparkSession) -> DataFrame:
    """Compare the stored fact table with the registered views to show what a rebuild would change."""
    return spark.sql(f"""
        SELECT player_id, season, canonical_player_id,
               stored.found IS NOT NULL AS in_table, derived.found IS NOT NULL AS in_views,
               stored.peak_z AS table_peak_z, derived.peak_z AS view_peak_z,
               stored.longevity_z AS table_longevity_z, derived.longevity_z AS view_longevity_z
        FROM (SELECT *, true AS found FROM {FACT_TABLE}) stored
        FULL JOIN (
            SELECT player_id, season, canonical_player_id, peak_z, longevity_z, true AS found
            FROM int_player_basic_unified
            LEFT JOIN int_player_peak_score USING (player_id, season)
            JOIN (
                SELECT player_id, canonical_player_id, longevity_z
                FROM int_player_identity_map LEFT JOIN int_player_longevity_score USING (canonical_player_id)
            ) USING (player_id)
        ) derived USING (player_id, season, canonical_player_id)""")


def _format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def _catalog_versions(warehouse: Warehouse) -> VersionLog:
    return VersionLog(warehouse.spark, f"{warehouse.root}/model_catalog")
