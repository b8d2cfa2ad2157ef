"""Apply Arrow functions to text in batches balanced by bytes, since row count is a poor proxy for size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
TRANSFER_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def balanced_ranges(sizes: np.ndarray, target_bytes: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges of similar byte size. A range may exceed the target by less than one item."""
    if not len(sizes):
        return []
    end_offsets = np.cumsum(np.maximum(sizes, 1), dtype=np.int64)
    split_points = np.linspace(
        0, end_offsets[-1], math.ceil(end_offsets[-1] / target_bytes) + 1
    )
    return list(
        pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, side="right")).tolist()
        )
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices balanced by ``text`` byte size, preserving row order."""
    for batch in batches:
        for start, end in balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch.slice(start, end - start)


def cast_text_to_binary(df: DataFrame) -> DataFrame:
    """Cast ``text`` to binary so that malformed UTF-8 cannot fail a Python task.

    Also lowers the session's Arrow batch size limit unless it was set explicitly, because
    default-sized batches of text would exhaust an executor's off-heap memory.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, TRANSFER_BYTES)
    return df.withColumn("text", col("text").cast("binary"))


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace non-null ``text`` with the columns in ``result_ddl``. ``batch_fn`` returns one array per column."""
    passthrough = df.drop("text").schema
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    batch_fn(batch["text"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.select(passthrough.names).columns, *arrays],
                passthrough.names + result_schema.names,
            )

    return cast_text_to_binary(df).mapInArrow(
        map_batches, StructType(passthrough.fields + result_schema.fields)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_into_lists(
    group_ids: np.ndarray, num_groups: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_groups`` lists. Values must already be sorted by ``group_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )
