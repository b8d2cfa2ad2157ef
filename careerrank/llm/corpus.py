"""Row keys for a corpus, so that filters can be computed on narrow tables and then joined back to the texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from careerrank.operators.joins import broadcast_if_small
from careerrank.sources.scratch import materialize

KEY = ("doc_id", "row_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return coalesce(docs["text"], lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and a non-null ``text``."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        *extra_cols,
        text_or_empty(docs).alias("text"),
    )


def keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``texts`` with a ``row_hash`` that distinguishes different texts with the same id."""
    return texts(docs, _row_hash(docs).alias("row_hash"), *extra_cols)


def exclude_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is not in ``rejected``, unchanged."""
    return _join_on_key(docs, rejected, "left_anti")


def filter_by_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is in ``selected``, unchanged."""
    return _join_on_key(docs, selected, "left_semi")


def _row_hash(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"].cast("bigint"), text_or_empty(docs))


def _join_on_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on ``KEY``, broadcasting the keys if their measured size is small and shuffling the texts once otherwise."""
    materialized = materialize(keys_df.select(*KEY))
    join_condition = docs["doc_id"].eqNullSafe(materialized["doc_id"]) & (
        _row_hash(docs) == materialized["row_hash"]
    )
    return docs.join(broadcast_if_small(materialized), join_condition, how)
