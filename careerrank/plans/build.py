"""A single build of the ranking, exposing each model as a lazily computed property."""

import threading
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS, SEASON_SCORES, Settings
from careerrank.models import (
    careers,
    conform,
    enrichment,
    linkage,
    mixes,
    scoring,
    staging,
)
from careerrank.operators.joins import hint_hash_join_if_small
from careerrank.operators.standardize import Scale
from careerrank.session import run_concurrently
from careerrank.sources import files, schemas
from careerrank.sources.csv_files import load_seed
from careerrank.sources.inputs import Inputs
from careerrank.sources.scratch import materialize
from careerrank.sources.versions import Version
from careerrank.sources.warehouse import Warehouse


def model(derive: Callable[["Build"], Any]) -> property:
    """Wrap ``derive`` in a thread-safe cached property that is computed once per build."""

    @wraps(derive)
    def get_or_compute(build: "Build") -> Any:
        with build._locks.setdefault(derive, threading.Lock()):
            if derive not in build._derived:
                build._derived[derive] = derive(build)
            return build._derived[derive]

    return property(get_or_compute)


class Build:
    """Models computed directly from the source feeds.

    Scores are nested and each reads its input twice, so without truncating the lineage ingestion would run many times.
    A few narrow results are therefore materialized: ``seasons``, ``team_shares``, ``boundary_records``,
    ``identity`` and ``career_scores``. They are scoped to this instance; a new build rereads its inputs.
    """

    def __init__(self, inputs: Inputs, settings: Settings = DEFAULTS):
        self.inputs = inputs
        self.settings = settings
        self.spark = inputs.spark
        self._derived: dict[Callable, Any] = {}
        self._locks: dict[Callable, threading.Lock] = {}

    @staticmethod
    def from_folder(spark: SparkSession, input_dir: str) -> "Build":
        """Create a build from ``input_dir`` with the default settings."""
        return Build(Inputs(spark, input_dir))

    def raw(self, load_spec: conform.LoadSpec) -> DataFrame:
        """Return the rows of a raw table."""
        return load_spec.rows(self.inputs.read(load_spec.feed), self.settings.calendar)

    def raw_size(self, load_spec: conform.LoadSpec) -> int:
        """Return an upper bound on a raw table's row count, without computing the table."""
        return self.inputs.read(load_spec.feed).count()

    @model
    def name_fixes(self) -> DataFrame:
        return self.inputs.read(schemas.NAME_FIXES)

    @model
    def modern_totals(self) -> DataFrame:
        return staging.stage_modern_totals(
            self.raw(conform.MODERN_TOTALS), self.name_fixes
        )

    @model
    def legacy_totals(self) -> DataFrame:
        return staging.stage_legacy_totals(self.raw(conform.LEGACY_TOTALS))

    @model
    def advanced_stats(self) -> DataFrame:
        return staging.stage_advanced(self.raw(conform.ADVANCED_STATS))

    @model
    def totals(self) -> DataFrame:
        """Box score totals from both eras, one row per player and season."""
        return staging.union_totals(self.modern_totals, self.legacy_totals)

    @model
    def standings(self) -> DataFrame:
        return staging.union_standings(
            self.raw(conform.MODERN_STANDINGS), self.raw(conform.LEGACY_STANDINGS)
        )

    @model
    def enriched_seasons(self) -> DataFrame:
        return enrichment.enrich_seasons(
            self.totals, self.advanced_stats, self.settings.calendar
        )

    @model
    def seasons(self) -> DataFrame:
        """Player seasons with only the columns needed for scoring."""
        load_specs = (
            conform.MODERN_TOTALS,
            conform.LEGACY_TOTALS,
            conform.ADVANCED_STATS,
        )
        totals, advanced, max_rows = run_concurrently(
            self.spark,
            lambda: self.totals,
            lambda: self.advanced_stats,
            lambda: sum(map(self.raw_size, load_specs)),
        )
        totals = totals.drop(
            *(rate for rate in staging.RATES if rate != "min_per_game")
        )
        enriched_df = enrichment.attach_advanced(
            totals, advanced, self.settings.calendar, scoring.SCORED_METRICS, max_rows
        )
        return materialize(enriched_df.drop("player_name_key"))

    @model
    def team_shares(self) -> DataFrame:
        """Team totals, with the dispersion of win shares within each team."""
        return materialize(
            scoring.team_totals(standings=self.standings, seasons=self.seasons)
        )

    @model
    def team_totals(self) -> DataFrame:
        return self.team_shares.drop("shares")

    @model
    def peak_scale(self) -> Scale:
        return scoring.peak_scale(self.seasons, self.settings.minutes_floor)

    @model
    def winning_scale(self) -> Scale:
        return scoring.pooled_winning_scale(self.team_shares)

    @model
    def era_scale(self) -> Scale:
        return scoring.era_scale(self.seasons, self.settings.minutes_floor)

    @model
    def peak_scores(self) -> DataFrame:
        return scoring.peak_scores(
            self.seasons, self.peak_scale, self.settings.minutes_floor
        )

    @model
    def winning_scores(self) -> DataFrame:
        return scoring.winning_scores(
            self.seasons, self.team_totals, self.winning_scale
        )

    @model
    def era_scores(self) -> DataFrame:
        return scoring.era_scores(
            self.seasons, self.era_scale, self.settings.minutes_floor
        )

    @model
    def era_baseline(self) -> DataFrame:
        return scoring.baseline(self.enriched_seasons, self.settings.baseline_games)

    @model
    def own_season_scores(self) -> DataFrame:
        """All player seasons with ``peak_z`` and ``winning_z``."""
        peak_scale, winning_scale = run_concurrently(
            self.spark, lambda: self.peak_scale, lambda: self.winning_scale
        )
        return scoring.with_peak_and_winning_scores(
            self.seasons,
            hint_hash_join_if_small(self.team_totals),
            peak_scale,
            winning_scale,
        )

    @model
    def season_scores(self) -> DataFrame:
        """All player seasons with all three season scores."""
        return scoring.with_era_score(
            *run_concurrently(
                self.spark, lambda: self.own_season_scores, lambda: self.era_scale
            )
        )

    @model
    def boundary_records(self) -> DataFrame:
        return materialize(linkage.boundary_records(self.totals, self.settings))

    @model
    def candidate_pairs(self) -> DataFrame:
        return linkage.score_pairs(
            linkage.candidate_pairs(self.boundary_records), self.settings.linking
        )

    @model
    def reviews(self) -> DataFrame:
        return self.inputs.read(schemas.LINK_REVIEWS)

    @model
    def reviewed_pairs(self) -> DataFrame:
        return linkage.apply_reviews(self.candidate_pairs, self.reviews)

    @model
    def crosswalk(self) -> DataFrame:
        """The ID pairs used to build careers. Computed here; a stored build reads the published pairs instead."""
        return self.reviewed_pairs

    @model
    def identity(self) -> careers.Identity:
        return careers.Identity(
            *linkage.build_name_pools(self.boundary_records, self.reviews)
        )

    @model
    def identity_map(self) -> DataFrame:
        return self.identity.attach(self.totals.selectExpr("player_id").distinct())

    @model
    def prime_seasons(self) -> DataFrame:
        prime_df = self.by_career(
            lambda: self.season_scores.where(
                careers.is_prime(self.settings.prime_threshold)
            )
        )
        return prime_df.selectExpr(
            "canonical_player_id", *scoring.SEASON_IDENTITY, *SEASON_SCORES
        )

    @model
    def prime_peaks(self) -> DataFrame:
        """Prime seasons with only the peak score, for queries that do not need the other scores."""
        return self.by_career(
            lambda: self.peak_scores.where(
                careers.is_prime(self.settings.prime_threshold)
            )
        )

    @model
    def career_names(self) -> DataFrame:
        return careers.canonical_names(self.seasons)

    @model
    def career_scores(self) -> DataFrame:
        prime_df = materialize(self.prime_seasons.drop("player_id", "player_name"))
        return materialize(
            careers.career_rollup(
                prime_df, careers.canonical_names(self.seasons, wanted=prime_df)
            )
        )

    @model
    def longevity_scores(self) -> DataFrame:
        return careers.with_longevity(self.career_scores)

    @model
    def longevity_summary(self) -> DataFrame:
        return self.longevity_scores.select(
            "canonical_player_id", "player_name", "prime_season_count", "longevity_z"
        )

    @model
    def profiles(self) -> DataFrame:
        """One row per career with the four scores needed to rank and describe it."""
        return careers.career_profiles(self.longevity_scores)

    @model
    def season_fact(self) -> DataFrame:
        seasons, identity = run_concurrently(
            self.spark, lambda: self.season_scores, lambda: self.identity
        )
        return careers.build_season_fact(seasons, identity, self.longevity_scores)

    @model
    def longevity_by_id(self) -> DataFrame:
        """Distinct career longevity scores per ``player_id``, without fanning out to one row per link."""
        scores = self.longevity_scores.selectExpr(
            "canonical_player_id AS player_id", "longevity_z"
        )
        return scores.union(
            linkage.partner_values(
                scores, "longevity_z", self.boundary_records, self.reviews
            )
        )

    @model
    def weight_mixes(self) -> DataFrame:
        return mixes.parse_weight_mixes(
            self.inputs.read(schemas.WEIGHT_MIXES), self.settings.weights
        )

    def by_career(self, derive: Callable[[], DataFrame]) -> DataFrame:
        """The player rows that ``derive`` returns, once for each ``canonical_player_id`` of theirs."""
        df, identity = run_concurrently(self.spark, derive, lambda: self.identity)
        return identity.attach(df)


class StoredBuild(Build):
    """Models computed from the raw tables and crosswalk that upstream jobs wrote to the warehouse."""

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, settings: Settings = DEFAULTS
    ):
        super().__init__(inputs, settings)
        self.warehouse = warehouse

    def raw(self, load_spec: conform.LoadSpec) -> DataFrame:
        return self.stored(load_spec.table)

    def raw_size(self, load_spec: conform.LoadSpec) -> int:
        return self.raw(load_spec).count()

    def stored(self, table: schemas.Table) -> DataFrame:
        return self.warehouse.read(table)

    @model
    def crosswalk(self) -> DataFrame:
        return read_crosswalk(self.warehouse)

    @model
    def identity(self) -> careers.Identity:
        """Identities from the published crosswalk, which is the source of truth and may contain manual edits."""
        return careers.Identity.of_links(careers.canonical_links(self.crosswalk))


class ScoredBuild(StoredBuild):
    """Models that compare seasons across the full history, computed from the stored peak and winning scores."""

    @model
    def seasons(self) -> DataFrame:
        return self.warehouse.read(schemas.OWN_SEASON_SCORES)

    @model
    def own_season_scores(self) -> DataFrame:
        return self.seasons


class SnapshotBuild(StoredBuild):
    """Models computed only from the warehouse, with table versions pinned at construction to ignore later commits."""

    TABLES = (
        *(load_spec.table for load_spec in conform.LOADS),
        schemas.NAME_FIXES,
        schemas.SEASON_FACT,
    )

    def __init__(self, warehouse: Warehouse, settings: Settings):
        super().__init__(Inputs(warehouse.spark, warehouse.root), warehouse, settings)
        self._versions, self._crosswalk_files = self._stored_state()

    def is_current(self) -> bool:
        return (self._versions, self._crosswalk_files) == self._stored_state()

    def stored(self, table: schemas.Table) -> DataFrame:
        return self.warehouse.read(table, self._versions[table])

    @model
    def name_fixes(self) -> DataFrame:
        return self.stored(schemas.NAME_FIXES)

    def _stored_state(self) -> tuple[dict[schemas.Table, Version], list[files.Entry]]:
        versions = {
            table: self.warehouse.versions(table).latest() for table in self.TABLES
        }
        return versions, files.list_files(
            self.spark, self.warehouse.path(schemas.CROSSWALK)
        )


def read_crosswalk(warehouse: Warehouse) -> DataFrame:
    """Read the published crosswalk. A missing value fails the job, but names and ``old_player_id`` may be empty."""
    links = load_seed(
        warehouse.spark, warehouse.path(schemas.CROSSWALK), schemas.CROSSWALK
    )
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in links.columns
    )
    filled_links = links.fillna("", subset=["old_player_id", "name_old", "name_modern"])
    return filled_links.where(
        f"assert_true({not_null_condition}, 'MALFORMED crosswalk line: a value is missing') IS NULL"
    )
