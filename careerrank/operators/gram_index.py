"""A persistent n-gram inverted index for repeated substring searches without re-tokenizing the texts."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careerrank.functions.literals import literal_list
from careerrank.operators.bitmaps import prefilter_by_keys
from careerrank.operators.joins import aggregate, lookup, repartition_for_fanout
from careerrank.session import run_concurrently
from careerrank.sources.scratch import briefly_materialized, materialize

# Lookups use the longest n-gram length that fits the term, which covers at least half of most names.
GRAM_LENGTHS = (0, 1, 2, 3, 5, 8, 16)
POSTINGS_PER_BUCKET = 5_000_000
LISTED_KEYS = 1000

_KEYS = {"grams": "gram", "postings": "gram", "rows": "text_id"}


@dataclass(frozen=True)
class GramIndex:
    """An index of three tables in ``folder``, each hash partitioned into ``buckets`` partitions sorted by key.

    ``grams`` holds each ``gram``'s document frequency (``texts``), ``postings`` maps grams to ``text_id``, and ``rows``
    holds the indexed rows by that id. ``columns`` is the schema of those rows, and ``text`` is the indexed column.
    """

    folder: str
    buckets: int
    text: str
    columns: str

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        text: str,
        folder: str,
        per_bucket: int = POSTINGS_PER_BUCKET,
    ) -> "GramIndex":
        """Index ``rows`` on the non-null ``text`` column. Duplicate texts share postings. ``rows`` is read twice."""
        keyed_rows = rows.selectExpr("*", f"xxhash64({text}) AS text_id")
        with briefly_materialized(
            keyed_rows.selectExpr(f"{text} AS text", "text_id").distinct()
        ) as texts:
            char_count = texts.selectExpr("coalesce(sum(length(text) + 1), 1)").first()[
                0
            ]
            index = cls(
                folder,
                math.ceil(char_count * len(GRAM_LENGTHS) / per_bucket),
                text,
                rows.schema.toDDL(),
            )
            exploded = repartition_for_fanout(texts).selectExpr(
                "*", f"explode(array({literal_list(GRAM_LENGTHS)})) AS size"
            )
            postings = exploded.where("size <= length(text)").selectExpr(
                _explode_ngrams("text"), "text_id"
            )
            writes = (
                partial(index._write, "postings", postings),
                partial(index._write, "rows", keyed_rows),
            )
            run_concurrently(rows.sparkSession, *writes)
        index._write(
            "grams",
            aggregate(
                index._read(rows.sparkSession, "postings"), ["gram"], texts="count(*)"
            ),
        )
        return index

    def matches(self, terms: DataFrame) -> DataFrame:
        """Join each indexed row to every distinct ``term`` that is a literal substring of its text.

        Only the postings of each term's rarest n-gram are read, and only the rows they reference are verified.
        """
        size_expr = f"array_max(filter(array({literal_list(GRAM_LENGTHS)}), size -> size <= length(term))) AS size"
        ngrams = materialize(
            terms.selectExpr("term", size_expr).selectExpr(
                "term", _explode_ngrams("term")
            )
        )
        rarest = aggregate(
            self._fetch(ngrams, "grams", "left"),
            ["term"],
            gram="min_by(gram, struct(texts, gram))",
        )
        candidates = self._fetch(materialize(rarest), "postings").drop("gram")
        return (
            self._fetch(materialize(candidates), "rows")
            .where(f"contains({self.text}, term)")
            .drop("text_id")
        )

    def _fetch(self, wanted: DataFrame, table: str, how: str = "inner") -> DataFrame:
        """Join ``wanted`` to an index table with partition pruning. Small key sets are also pushed down to the scan.

        A large n-gram set hits every bucket but matches few of its keys, so the table is prefiltered before shuffling.
        """
        key = _KEYS[table]
        key_buckets = wanted.selectExpr(key, self._bucket(table)).distinct()
        key_rows = key_buckets.limit(LISTED_KEYS + 1).collect()
        if len(key_rows) <= LISTED_KEYS:
            filters = {
                key: {row[key] for row in key_rows},
                "bucket": {row.bucket for row in key_rows},
            }
        else:
            filters = {
                "bucket": {
                    row.bucket
                    for row in key_buckets.select("bucket").distinct().collect()
                }
            }
        table_df = self._read(wanted.sparkSession, table)
        for column, values in filters.items():
            table_df = table_df.where(
                f"{column} IN ({literal_list(sorted(values))})" if values else "false"
            )
        if key == "gram" and key not in filters:
            table_df = prefilter_by_keys(table_df, wanted.select(key))
        return lookup(wanted, table_df.drop("bucket"), [key], how)

    def _bucket(self, table: str) -> str:
        return f"int(pmod(xxhash64({_KEYS[table]}), {self.buckets})) AS bucket"

    def _write(self, table: str, rows: DataFrame) -> None:
        bucketed = rows.selectExpr("*", self._bucket(table)).hint("rebalance", "bucket")
        ordered = bucketed.sortWithinPartitions("bucket", _KEYS[table])
        ordered.write.parquet(f"{self.folder}/{table}", partitionBy="bucket")

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        schemas = {
            "grams": "gram string, texts bigint",
            "postings": "gram string, text_id bigint",
            "rows": f"{self.columns}, text_id bigint",
        }
        return spark.read.schema(f"{schemas[table]}, bucket int").parquet(
            f"{self.folder}/{table}"
        )


def _explode_ngrams(text: str) -> str:
    """Build a SQL expression that emits one ``gram`` row per distinct substring of length ``size``."""
    ngrams_expr = f"transform(sequence(1, length({text}) - size + 1), start -> substr({text}, start, size))"
    return f"explode(array_distinct({ngrams_expr})) AS gram"
