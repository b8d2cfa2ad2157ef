"""The store of career descriptions: a table, and the journal of the one run that has not reached it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careerrank.models.descriptions import pending_descriptions
from careerrank.operators.keep import first_per_key
from careerrank.sources import files
from careerrank.sources.schemas import DESCRIPTION_ATTEMPTS
from careerrank.sources.scratch import briefly_materialized
from careerrank.sources.site import load_descriptions_json
from careerrank.sources.versions import Version
from careerrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DescriptionStore:
    """Stores one description per career with its source profile. Failed attempts are tracked separately.

    A run writes each description to a journal, then commits them all as the next table version. The journal
    is named after the run's base version, so a single commit both adds the descriptions and makes the
    journal obsolete. If a run crashes, the next run commits its journal before starting. There is therefore
    at most one journal to read, regardless of how many runs have crashed.
    """

    warehouse: Warehouse

    @property
    def journals(self) -> str:
        return f"{self.warehouse.root}/description_journals"

    def journal(self, version: Version) -> str:
        return f"{self.journals}/after-{version.number}"

    def folded_journals(self) -> list[str]:
        """List obsolete journals left by crashed runs. The operator is responsible for deleting them."""
        paths = (
            f"{self.journals}/{name}"
            for name in files.names(self.warehouse.spark, self.journals, "after-*")
        )
        return sorted(set(paths) - {self.journal(self._latest())})

    def entries(self) -> DataFrame:
        """Return each description with its profile, ``run`` and ``revision``. A missing store reads as empty."""
        version = self._latest()
        written_df = self._attempts(version).where("outcome = 'written'")
        if (journal_df := self._unfolded(version)) is not None:
            written_df = pending_descriptions(written_df, journal_df).union(journal_df)
        return written_df.drop("error", "outcome")

    def texts(self) -> DataFrame:
        return self.entries().selectExpr(
            "player_id", "description", "run AS added_in_run"
        )

    def failures(self) -> DataFrame:
        return (
            self._attempts(self._latest())
            .where("outcome = 'failed'")
            .selectExpr("player_id", "error", "run")
        )

    def adopt(self, descriptions_df: DataFrame) -> None:
        """Import external descriptions as run 0, skipping IDs that already have one."""
        base = self.fold_journal()
        new_df = pending_descriptions(descriptions_df, self.texts())
        self.add(
            base,
            new_df.selectExpr("player_id", "description", "0 AS revision", "0 AS run"),
        )

    def adopt_file(self, path: str) -> None:
        """Import a JSON object of descriptions keyed by ID. A missing file reads as empty; a malformed one raises."""
        self.adopt(load_descriptions_json(self.warehouse.spark, path, whole_files=True))

    def fold_journal(self) -> Version:
        """Commit the journal of a crashed run, if any, and return the base version for the next write."""
        version = self._latest()
        if (journal_df := self._unfolded(version)) is None:
            return version
        self.put(version, journal_df)
        log.info("Folded the journal %s into the store", self.journal(version))
        return self._latest()

    def tally(self, version: Version) -> tuple[int, int]:
        """Return the latest run number recorded in a version and the version's total description count."""
        return (
            self._attempts(version)
            .selectExpr("coalesce(max(run), 0)", "count_if(outcome = 'written')")
            .first()
        )

    def outcomes(self, run: int) -> tuple[int, int, int]:
        """Return the counts of written, failed and rewritten descriptions for a completed run."""
        attempts_df = self._attempts(self._latest()).where(f"run = {run:d}")
        conditions = (
            "outcome = 'written'",
            "outcome = 'failed'",
            "outcome = 'written' AND revision > 0",
        )
        return attempts_df.selectExpr(
            *(f"count_if({condition})" for condition in conditions)
        ).first()

    def add(self, base: Version, results_df: DataFrame) -> None:
        """Append results for careers without a description. Rows with an ``error`` are recorded as failed attempts."""
        self.warehouse.append(DESCRIPTION_ATTEMPTS, self._as_attempts(results_df), base)

    def put(self, base: Version, results_df: DataFrame) -> None:
        """Upsert results: like ``add``, but a later ``revision`` replaces the career's existing description.

        ``results_df`` is evaluated once. In a large store, only files containing replaced rows are rewritten.
        """

        def upsert_attempts(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                revised_keys_df, revised_keys_df.columns, "left_anti"
            ).unionByName(attempts_df)

        with briefly_materialized(self._as_attempts(results_df)) as attempts_df:
            revised_keys_df = attempts_df.where(
                "outcome = 'written' AND revision > 0"
            ).select("player_id", "outcome")
            if revised_keys_df.isEmpty():
                self.add(base, attempts_df)
            else:
                self.warehouse.rewrite(
                    DESCRIPTION_ATTEMPTS, revised_keys_df, upsert_attempts, base=base
                )

    def _latest(self) -> Version:
        return self.warehouse.versions(DESCRIPTION_ATTEMPTS).latest()

    def _attempts(self, version: Version) -> DataFrame:
        return self.warehouse.read_or_empty(DESCRIPTION_ATTEMPTS, version)

    @staticmethod
    def _as_attempts(results_df: DataFrame) -> DataFrame:
        conformed_df = results_df.to(StructType.fromDDL(DESCRIPTION_ATTEMPTS.schema))
        return conformed_df.selectExpr(
            "* EXCEPT (outcome)", "IF(error IS NULL, 'written', 'failed') AS outcome"
        )

    def _unfolded(self, version: Version) -> DataFrame | None:
        """Read a version's journal, if any, deduplicating by player because task retries can write duplicates."""
        if not files.exists(self.warehouse.spark, self.journal(version)):
            return None
        reader = self.warehouse.spark.read.schema(DESCRIPTION_ATTEMPTS.schema)
        journal_df = reader.json(
            self.journal(version), mode="DROPMALFORMED", recursiveFileLookup=True
        )
        return first_per_key(journal_df, ["player_id"], ["description"])
