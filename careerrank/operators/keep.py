"""Top-N row selection per key.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, for limits up
to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000). Each map task then emits at most
``limit`` rows per key, so no single task receives all the rows of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, key: Sequence[str], order: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. NULL is treated as a regular key value."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit:d}")


def first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire first row in ``order``."""
    return top_per_key(df, key, order, 1, "_position").drop("_position")


def top_overall(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each task keeps a heap; only the final rows are ranked."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )
