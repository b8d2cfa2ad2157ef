"""Exact sums of sparse count vectors by group.

As with ``Summarizer``, each task sums its own vectors and the partial sums are then merged. However, ``Summarizer``
keeps a dense array of doubles per group in every task and merges each group in a single task. Here, sums stay sparse
and integer-valued, and are merged in index blocks, so a large group is distributed across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_INDICES = 512
MAX_ENTRIES_IN_MEMORY = 2_000_000

_INDEX_BITS = 32
_BLOCK_SCHEMA = "group string, block int, indices array<int>, values array<bigint>"


def sum_vectors(
    vectors: DataFrame, group_col: str, entries_in_memory: int = MAX_ENTRIES_IN_MEMORY
) -> DataFrame:
    """Sum sparse vectors (``indices``, ``values``) by non-null ``group_col``, returning one row per non-empty ``block``."""
    sum_partition = partial(_sum_batches, entries_in_memory)
    partial_sums = vectors.selectExpr(
        f"string({group_col}) AS group", "indices", "values"
    ).mapInArrow(sum_partition, _BLOCK_SCHEMA)
    merged = (
        partial_sums.repartition("group", "block")
        .sortWithinPartitions("group", "block")
        .mapInArrow(sum_partition, _BLOCK_SCHEMA)
    )
    return merged.withColumnRenamed("group", group_col)


def _sum_batches(
    entries_in_memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum entries by a packed key with the group id in the high bits and the vector index in the low bits.

    When the sums outgrow the buffer, all but the last block are flushed, so sorted input yields each block exactly once.
    """
    group_to_id, buffer = {}, []
    for batch in batches:
        group_ids = np.array(
            [
                group_to_id.setdefault(name, len(group_to_id))
                for name in batch["group"].to_pylist()
            ],
            np.int64,
        )
        row_idx = pc.list_parent_indices(batch["indices"]).to_numpy()
        indices = batch["indices"].flatten().to_numpy()
        counts = batch["values"].flatten().cast(pa.int64())
        buffer.append(
            pa.table(
                {"key": group_ids[row_idx] << _INDEX_BITS | indices, "count": counts}
            )
        )
        if sum(map(len, buffer)) > entries_in_memory:
            buffer = [_sum_by_key(buffer)]
            if len(buffer[0]) > entries_in_memory // 2:
                should_flush = (
                    pc.field("key")
                    < pc.max(buffer[0]["key"]).as_py() // BLOCK_INDICES * BLOCK_INDICES
                )
                yield _to_block_batch(buffer[0].filter(should_flush), list(group_to_id))
                buffer = [buffer[0].filter(~should_flush)]
    if buffer:
        yield _to_block_batch(_sum_by_key(buffer), list(group_to_id))


def _sum_by_key(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _to_block_batch(sums: pa.Table, group_names: list[str]) -> pa.RecordBatch:
    order = np.argsort(sums["key"].to_numpy())
    keys = sums["key"].to_numpy()[order]
    counts = sums["count"].to_numpy()[order]
    block_starts = np.flatnonzero(np.diff(keys // BLOCK_INDICES, prepend=-1))
    offsets = np.append(block_starts, len(keys)).astype(np.int32)
    indices = keys.astype(np.int32)
    return pa.record_batch(
        {
            "group": pa.array(group_names, pa.string()).take(
                keys[block_starts] >> _INDEX_BITS
            ),
            "block": indices[block_starts] // BLOCK_INDICES,
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, counts),
        }
    )
