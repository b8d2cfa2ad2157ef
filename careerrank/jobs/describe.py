"""Writing career descriptions in runs that can be stopped and resumed."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from careerrank.functions.text import trim_whitespace
from careerrank.jobs.pacing import SharedBackoff, Pacing, map_concurrently
from careerrank.jobs.writers import PromptWriter, TemplateWriter, Writer
from careerrank.models.descriptions import (
    DESCRIPTION_TEMPLATE,
    PROMPT_TEMPLATE,
    find_missing_or_stale_descriptions,
    render_template,
    pending_descriptions,
)
from careerrank.session import parallelism, register_module_by_value
from careerrank.sources import files
from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.journal import Journal
from careerrank.sources.schemas import CAREER_PROFILES
from careerrank.sources.scratch import briefly_materialized

register_module_by_value(__name__)
log = logging.getLogger(__name__)

CAREERS_PER_JOURNAL = 10_000
_ANSWERS_PER_BATCH = 1000


@dataclass(frozen=True)
class RunReport:
    """A run's number and its counts of pre-existing (``found``), ``written`` and ``failed`` descriptions.

    ``rewritten`` counts the written descriptions that replaced a stale one.
    """

    run: int
    found: int
    written: int
    failed: int
    rewritten: int = 0

    @property
    def stored(self) -> int:
        return self.found + self.written - self.rewritten


def generate_descriptions(
    profiles_df: DataFrame,
    store: DescriptionStore,
    writer: Writer,
    prompt_template: str = PROMPT_TEMPLATE,
    pacing: Pacing = Pacing(),
    stale_beyond: float | None = None,
) -> RunReport:
    """Generate missing descriptions with ``writer``, and regenerate stale ones if ``stale_beyond`` is set.

    ``stale_beyond`` is the tolerance passed to ``find_missing_or_stale_descriptions``. Templates are rendered
    natively in Spark. Other writers are throttled by ``pacing``, and each description is checkpointed as soon as
    it completes, so a crash or executor failure loses only in-flight calls. If the writer fails on a career,
    that career keeps any existing description and remains pending.
    """
    base_version = store.fold_journal()
    profiles_df = profiles_df.select(*CAREER_PROFILES.columns)
    last_run, existing_count = store.tally(base_version)
    if stale_beyond is None:
        pending_df = pending_descriptions(profiles_df, store.texts()).withColumn(
            "revision", lit(0)
        )
        commit = store.add
    else:
        pending_df = find_missing_or_stale_descriptions(
            profiles_df, store.entries(), stale_beyond
        )
        commit = store.put
    pending_df = pending_df.withColumn("run", lit(last_run + 1))
    if isinstance(writer, TemplateWriter):
        results_context = nullcontext(_render_descriptions(pending_df, writer.template))
    else:
        results_context = _request_descriptions(
            pending_df.withColumn("prompt", render_template(prompt_template)),
            writer,
            pacing,
            store.journal(base_version),
        )
    with results_context as results_df:
        commit(base_version, results_df)
    report = RunReport(last_run + 1, existing_count, *store.outcomes(last_run + 1))
    log.info(
        "Run %d found %d texts at its start and leaves %d",
        report.run,
        existing_count,
        report.stored,
    )
    if report.rewritten:
        log.info("Run %d rewrote %d stale texts", report.run, report.rewritten)
    if report.failed:
        log.warning(
            "The writer failed on %d careers in run %d; they stay pending",
            report.failed,
            report.run,
        )
    return report


def _render_descriptions(pending_df: DataFrame, template: str) -> DataFrame:
    drafts_df = pending_df.withColumn("draft", render_template(template))
    return drafts_df.selectExpr(
        *pending_df.columns,
        f"{trim_whitespace('draft')} AS description",
        "string(NULL) AS error",
    )


@contextmanager
def _request_descriptions(
    questions: DataFrame, writer: PromptWriter, pacing: Pacing, journal: str
) -> Iterator[DataFrame]:
    """Yield the writer's results to commit in the ``with`` block. The journal is removed only if the block succeeds.

    Careers are hashed by player ID into shards with one journal each, and shards are assigned to tasks. The task
    count never exceeds the concurrent call limit, so the limit holds however many executors the cluster adds.
    """
    spark = questions.sparkSession
    with briefly_materialized(
        questions.withColumn("draft", render_template(DESCRIPTION_TEMPLATE))
    ) as materialized_df:
        min_shards = math.ceil(materialized_df.count() / CAREERS_PER_JOURNAL)
        tasks = (
            min(pacing.calls, spark.sparkContext.defaultParallelism)
            if pacing.calls
            else parallelism(spark)
        )
        shard_expr = f"int(pmod(xxhash64(player_id), {tasks * (min_shards // tasks + 1)})) AS share"
        partitioned_df = (
            materialized_df.selectExpr("*", shard_expr)
            .repartitionById(tasks, col("share"))
            .sortWithinPartitions("share")
        )
        result_schema = materialized_df.selectExpr(
            "* EXCEPT (prompt, draft)", "draft AS description", "string(NULL) AS error"
        ).schema
        remove_journal = files.create_removable_folder(spark, journal)
        yield partitioned_df.mapInArrow(
            partial(
                _call_writer_on_partition,
                writer,
                pacing,
                tasks,
                files.get_qualified_uri(spark, journal),
                to_arrow_schema(result_schema),
            ),
            result_schema,
        )
        remove_journal()


def _call_writer_on_partition(
    writer: PromptWriter,
    pacing: Pacing,
    tasks: int,
    journal_uri: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call the writer for each career in a partition, reusing results checkpointed by earlier task attempts."""
    backoff = SharedBackoff(pacing)
    max_concurrency = pacing.calls_of(TaskContext.get().partitionId(), tasks)

    def describe_career(
        journal: Journal, saved_results: dict[str, dict], career: dict
    ) -> dict:
        if career["player_id"] in saved_results:
            return saved_results[career["player_id"]]
        prompt = career.pop("prompt")
        writer_context = {
            "player_id": career["player_id"],
            "draft": career.pop("draft"),
        }
        try:
            result = career | {
                "description": backoff.call(
                    partial(writer, prompt, writer_context)
                ).strip()
            }
        except Exception as error:
            return career | {"error": repr(error)}
        journal.save(result)
        return result

    careers = (career for batch in batches for career in batch.to_pylist())
    for shard_id, shard_careers in groupby(careers, lambda career: career["share"]):
        journal = Journal(f"{journal_uri}/share-{shard_id}")
        saved_results = {record["player_id"]: record for record in journal.records()}
        results = map_concurrently(
            max_concurrency,
            partial(describe_career, journal, saved_results),
            shard_careers,
        )
        while result_batch := list(islice(results, _ANSWERS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(result_batch, schema)
