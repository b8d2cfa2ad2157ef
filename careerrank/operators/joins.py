"""Skew-tolerant equi-joins and helpers for preparing their inputs."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, inline

from careerrank.session import parallelism
from careerrank.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
# At a few hundred bytes per row, sorting or hashing this many rows takes about 100 MB.
ROWS_PER_TASK = 400_000
# Materialized tables below this row count get no join hint, as Spark usually broadcasts them.
FEW_ROWS = 20_000
TILE_ROWS = 500
VARIANTS_PER_PASS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate(rows: DataFrame, key: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``key`` and compute SQL aggregates, each aliased to its keyword."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores, by ``key`` if given, before a step that fans out rows.

    Spark sizes tasks by input bytes, so a small input with a huge output would otherwise run in one task.
    """
    return rows.repartition(parallelism(rows.sparkSession), *key)


def repartition_for_sort(
    rows: DataFrame, row_count: int, *key: Column | str
) -> DataFrame:
    """Repartition by ``key`` into enough partitions to sort ``row_count`` total rows in memory.

    Adaptive query execution (AQE) never adds partitions for a sort, and coalesces them by compressed size.
    The partition count is left to AQE as long as one task per core is enough.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    exceeds_parallelism = (
        num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions, *key)
        if exceeds_parallelism
        else rows.repartition(*key)
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    AQE broadcasts the table if it turns out to be small, and otherwise splits the skewed partitions
    of ``rows``. Splitting requires each side to come directly from its own shuffle, which is not the
    case for a plain join to a table just grouped by the same key. A null-safe join hashes differently
    from a group-by, so its plan is always eligible for skew join optimization.
    """
    aliases = {column: f"_lookup_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the table's measured size fits ``max_bytes``, otherwise a sort-merge join.

    Intended for joins against exploded rows. Spark's size estimates ignore ``explode``, so without
    a hint it may broadcast the large side.
    """
    size_bytes = (
        table.selectExpr("sum(octet_length(to_json(struct(*))) + 32)").first()[0] or 0
    )
    return broadcast(table) if size_bytes <= max_bytes else table.hint("merge")


def hint_hash_join_if_small(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a materialized table's partitions fit in memory, to avoid sorting the other side."""
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        table.hint("shuffle_hash")
        if FEW_ROWS <= table.count() <= num_partitions * ROWS_PER_TASK
        else table
    )


def cross_join_variants(
    rows: DataFrame, variants: DataFrame, per_pass: int = VARIANTS_PER_PASS
) -> DataFrame:
    """Cross join ``rows`` with a table of parameter variants, without shuffling the result.

    The variants are sent to the tasks as a single array. They are counted first, and if there are more than
    ``per_pass`` they are batched into multiple passes over ``rows``. ``variants`` is read multiple times.
    """
    num_passes = max(math.ceil(variants.count() / per_pass), 1)
    batches = (
        variants.where(f"pmod(xxhash64(*), {num_passes}) = {bucket}")
        for bucket in range(num_passes)
    )
    arrays = (batch.selectExpr("collect_list(struct(*))").scalar() for batch in batches)
    return union_all(
        repartition_for_fanout(rows).select("*", inline(array)) for array in arrays
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every non-null join key present on either side."""
    tagged_keys = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false AS _left")
    )
    return aggregate(
        tagged_keys.dropna(subset=list(on)),
        on,
        left_rows="count_if(_left)",
        right_rows="count_if(NOT _left)",
    )


def shared_key_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Materialize ``count_rows_per_key`` for the join keys present on both sides."""
    return materialize(
        count_rows_per_key(left, right, on).where("left_rows > 0 AND right_rows > 0")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted many-to-many inner join, adding each key's ``left_rows`` and ``right_rows``.

    A key repeated on both sides has a small input but a huge output, which AQE cannot detect. Each key is
    therefore salted into tiles of about ``tile_rows`` rows per side, distributed across the cluster. A rare
    key fits in one tile and is not replicated. ``key_counts`` holds the ``shared_key_counts`` of the keys to join.
    """
    salted_key = [*on, "_left_tile", "_right_tile"]
    max_tiles = 4 * parallelism(left.sparkSession)
    tile_counts = {
        side: f"least(ceil({side}_rows / {tile_rows:d}), {max_tiles})"
        for side in ("left", "right")
    }

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = lookup(rows, key_counts, on, "inner").selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(rows.columns)}), {tile_counts[side]}) AS _{side}_tile",
            f"explode(sequence(0, {tile_counts[other_side]} - 1)) AS _{other_side}_tile",
        )
        return repartition_for_fanout(salted, *salted_key)

    salted_right = add_salt(right, "right", "left").drop("left_rows", "right_rows")
    return (
        add_salt(left, "left", "right")
        .join(salted_right.hint("merge"), salted_key)
        .drop("_left_tile", "_right_tile")
    )
