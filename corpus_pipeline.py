"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Every stage takes a session, the documents returned by the previous stage, and the folder of input tables.
All but the last preserve the input schema, including extra columns, and all accept empty input.
Each stage's docstring describes how it handles NULLs, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from careerrank.llm import decontamination, mixing, quality, queries, simhash
from careerrank.llm.corpus import read_table
from careerrank.sources import scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents (including NULL and empty texts) and any source where most documents fail."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row containing an item from the ``benchmark`` table in ``sf_dir``. NULL and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, keeping its id. NULL counts as a source; texts without words are dropped."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids in shuffled row order and return each row's position and checksum. NULL text yields only EOS."""
    return queries.token_file_digests(
        docs, output or scratch.new_scratch_path(spark, "tokens"), shuffle_seed=0
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Token files are written to the new folder ``output``, or by default to an application-scoped scratch folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    materializer = scratch.IterationMaterializer()
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return materializer.store(write_stage(spark, docs, sf_dir, output))
