"""Exact row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careerrank.functions.literals import literal_list
from careerrank.operators.joins import aggregate, lookup
from careerrank.operators.keep import Order
from careerrank.sources.scratch import materialize


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    within: Sequence[str] = (),
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Number rows from 1 in a total ``order``, either globally or ``within`` each group.

    ``row_number`` would sort an entire group in one task. Instead, rows are range-partitioned evenly,
    regardless of group boundaries, and numbered within each partition. Per-partition counts then
    convert those numbers to global positions. ``keep`` selects the columns to retain after the sort.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).selectExpr(
            *keep,
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    numbered_df = sorted_df.selectExpr(
        "* EXCEPT (_slice, _serial)",
        f"_serial + array({literal_list(_compute_partition_offsets(sorted_df))})[_slice] AS _overall",
    )
    if not within:
        return numbered_df.withColumnRenamed("_overall", output_col)
    # Materialize so the planner knows when there are few groups and can broadcast them instead of shuffling the rows.
    group_starts = materialize(aggregate(numbered_df, within, _start="min(_overall)"))
    return lookup(numbered_df, group_starts, within).selectExpr(
        "* EXCEPT (_overall, _start)", f"_overall - _start + 1 AS {output_col}"
    )


def _compute_partition_offsets(sorted_df: DataFrame) -> list[int]:
    """Return the offsets, indexed by partition ID, that convert ``_serial`` to a global row number."""
    partition_stats = sorted(
        aggregate(
            sorted_df, ["_slice"], size="count(*)", first_serial="min(_serial)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_serial in partition_stats:
        offsets[partition_id] = next_row_number - first_serial
        next_row_number += row_count
    return offsets
