"""End-to-end refresh pipeline, from the provider feeds to the site folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from careerrank.config import DEFAULTS, Settings
from careerrank.jobs import describe, ingest, link, publish, score
from careerrank.jobs.pacing import Pacing
from careerrank.jobs.writers import TemplateWriter, Writer
from careerrank.models.ranking import rank_all
from careerrank.plans.build import StoredBuild
from careerrank.session import run_concurrently
from careerrank.sources import files, schemas
from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.inputs import Inputs
from careerrank.sources.landing import Landing
from careerrank.sources.site import Site
from careerrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOBS = ("ingest", "link", "score", "describe", "publish")


@dataclass(frozen=True)
class Refresh:
    """Five jobs that share only persisted data, so each can be run or rerun independently."""

    inputs: Inputs
    warehouse: Warehouse
    site: Site
    settings: Settings = DEFAULTS
    writer: Writer = TemplateWriter()
    landing: Landing | None = None
    pacing: Pacing = Pacing()
    stale_beyond: float | None = None

    def ingest(self) -> None:
        """Overwrite the five raw tables, from the landing zone if configured, and any existing name fixes table."""
        ingest.ingest_raw_tables(
            self.landing or self.inputs, self.warehouse, self.settings.calendar
        )
        if self.warehouse.exists(schemas.NAME_FIXES):
            self.warehouse.replace(
                schemas.NAME_FIXES, self.inputs.read(schemas.NAME_FIXES)
            )

    def link(self) -> None:
        """Rebuild the crosswalk from the raw tables."""
        link.link_careers(
            StoredBuild(self.inputs, self.warehouse, self.settings), self.warehouse
        )

    def score(self) -> None:
        """Rebuild the season fact table, career profiles and any name index from the raw tables and crosswalk."""
        score.store_scores(self.inputs, self.warehouse, self.settings)

    def describe(self) -> None:
        """Extend the description store to all stored careers and, with ``stale_beyond``, rewrite stale texts."""
        store = DescriptionStore(self.warehouse)
        if files.exists(
            self.inputs.spark, self.inputs.path(schemas.SAVED_DESCRIPTIONS)
        ):
            store.adopt(self.inputs.read(schemas.SAVED_DESCRIPTIONS))
        profiles = self.warehouse.read(schemas.CAREER_PROFILES)
        describe.generate_descriptions(
            profiles,
            store,
            self.writer,
            pacing=self.pacing,
            stale_beyond=self.stale_beyond,
        )

    def publish(self) -> None:
        """Replace the career export and the descriptions in the site folder."""
        run_concurrently(
            self.inputs.spark,
            lambda: publish.export_career_scores(
                self.warehouse.read(schemas.CAREER_PROFILES), self.site
            ),
            lambda: publish.export_descriptions(
                DescriptionStore(self.warehouse).texts(), self.site
            ),
        )

    def run(self, run_id: str) -> None:
        """Run all jobs in order. Rerunning with the same ``run_id`` skips completed jobs."""
        for job_name in JOBS:
            marker_path = f"{self.warehouse.root}/runs/{run_id}/{job_name}.finished"
            if files.exists(self.inputs.spark, marker_path):
                log.info("Run %s has already finished %s", run_id, job_name)
                continue
            log.info("Run %s starts %s", run_id, job_name)
            getattr(self, job_name)()
            files.touch(self.inputs.spark, marker_path)

    def served_ranking(self) -> DataFrame:
        """Return all careers with their rank and description, reading only from the site folder."""
        ranking = rank_all(
            self.site.read(schemas.CAREER_EXPORT), self.settings.weights
        ).drop("scores_used")
        return ranking.join(self.site.read_descriptions(), "player_id", "left")
