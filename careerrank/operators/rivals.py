"""Deduplication that avoids shuffling the many rows whose keys are unique.

Only key hashes are counted. Repeated hashes are recorded in a bounded bitmap that each task uses as a prefilter.
A hash collision only sends an extra row through exact deduplication, so it never affects the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from careerrank.operators.bitmaps import MAX_SLOTS, build_bitmap, with_bitmap_flag
from careerrank.operators.joins import (
    ROWS_PER_TASK,
    aggregate,
    repartition_for_sort,
    union_all,
)

# Below this row count, a full shuffle is faster than the extra prefilter passes.
PREFILTER_MIN_ROWS = 250_000

_SLOTS_PER_KEY = 8
_HASHES_PER_SLOT = 64

DedupRule = Callable[[DataFrame], DataFrame]


def deduplicate_by_rules(
    df: DataFrame,
    rules: Mapping[Sequence[str], DedupRule],
    partition_col: str | None = None,
) -> DataFrame:
    """Apply deduplication ``rules`` in order. A rule may only drop a row in favour of another with the same key.

    ``df`` is read multiple times, so it should come directly from files. If ``partition_col`` is given, the shuffled
    rows are rebalanced by that column, so the result can be written partitioned by it without another shuffle.
    """

    def rebalance(deduped_df: DataFrame) -> DataFrame:
        return (
            deduped_df.hint("rebalance", partition_col) if partition_col else deduped_df
        )

    row_count, num_passes = _count_rows_and_passes(df, partition_col)
    if row_count < PREFILTER_MIN_ROWS:
        return rebalance(reduce(DataFrame.transform, rules.values(), df))
    flagged_df = _with_first_duplicate_key(df, list(rules), row_count)
    deduped_dfs = []
    for rule_idx, rule in enumerate(rules.values()):
        deduped_dfs = [
            rule(
                union_all(
                    [
                        *deduped_dfs,
                        flagged_df.where(f"_turn = {rule_idx}").drop("_turn"),
                    ]
                )
            )
        ]
    return _filter_unique_rows(flagged_df, next(iter(rules)), num_passes).unionByName(
        rebalance(*deduped_dfs)
    )


def merge_duplicates(
    df: DataFrame,
    key: Sequence[str],
    merge: DedupRule,
    transform_unique: DedupRule,
    partition_col: str | None = None,
) -> DataFrame:
    """Combine the rows of each key with ``merge``. ``transform_unique`` is its shuffle-free equivalent for unique keys.

    ``df`` is read multiple times, so it should come directly from files. ``partition_col`` is the column that the
    result will be partitioned by on write, if any.
    """
    row_count, num_passes = _count_rows_and_passes(df, partition_col)
    if row_count < PREFILTER_MIN_ROWS:
        return merge(df)
    flagged_df = _with_first_duplicate_key(df, [key], row_count)
    return transform_unique(
        _filter_unique_rows(flagged_df, key, num_passes)
    ).unionByName(merge(flagged_df.where("_turn = 0").drop("_turn")))


def _count_rows_and_passes(df: DataFrame, partition_col: str | None) -> tuple[int, int]:
    """Return the row count and the number of tasks that each input split must be divided among.

    A partitioned write first sorts each task's rows by ``partition_col``, and a full split of compressed rows
    would spill. The number of passes depends on the largest split, not on the total input size.
    """
    if not partition_col:
        return df.count(), 1
    split_counts = aggregate(
        df.selectExpr("spark_partition_id() AS split"), ["split"], size="count(*)"
    )
    row_count, max_split_rows = split_counts.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 1)"
    ).first()
    return row_count, math.ceil(max_split_rows / ROWS_PER_TASK)


def _filter_unique_rows(
    flagged_df: DataFrame, key: Sequence[str], num_passes: int
) -> DataFrame:
    """Return the rows whose ``_turn`` is NULL, selecting one hash bucket per pass over the input."""
    unique_df = flagged_df.where("_turn IS NULL").drop("_turn")
    if num_passes == 1:
        return unique_df
    return union_all(
        unique_df.where(f"pmod(hash({', '.join(key)}), {num_passes}) = {bucket}")
        for bucket in range(num_passes)
    )


def _with_first_duplicate_key(
    df: DataFrame, keys: Sequence[Sequence[str]], row_count: int
) -> DataFrame:
    """Add ``_turn``: the index of the first key on which the row may have a duplicate, or NULL if there is none."""
    num_slots = min(_SLOTS_PER_KEY * row_count * len(keys), MAX_SLOTS)
    hash_exprs = [
        f"pmod(xxhash64({', '.join(key)}), {num_slots * _HASHES_PER_SLOT})"
        for key in keys
    ]
    bitmap = _build_duplicate_bitmap(df, row_count, hash_exprs, num_slots)
    flagged_df = df.selectExpr("*", "int(NULL) AS _turn")
    for key_idx, hash_expr in enumerate(hash_exprs):
        flagged_df = with_bitmap_flag(
            flagged_df, f"{hash_expr} % {num_slots}", bitmap
        ).selectExpr(
            *df.columns, f"coalesce(_turn, IF(_marked, {key_idx}, NULL)) AS _turn"
        )
    return flagged_df


def _build_duplicate_bitmap(
    df: DataFrame, row_count: int, hash_exprs: Sequence[str], num_slots: int
) -> DataFrame:
    """Build a bitmap marking the slot of every hash that occurs more than once."""
    # Most hashes are unique, so map-side aggregation would only waste task memory.
    hashes = df.selectExpr(f"explode(array({', '.join(hash_exprs)})) AS hash")
    hash_counts = aggregate(
        repartition_for_sort(hashes, row_count * len(hash_exprs), "hash"),
        ["hash"],
        holders="count(*)",
    )
    return build_bitmap(
        hash_counts.where("holders > 1").selectExpr(f"hash % {num_slots} AS slot")
    )
