"""Split a corpus into shards of near-equal byte size using histogram sort (Kalé and Krishnan, 1993).

Candidate boundaries are probed by counting the exact bytes below them, and refined until each
splitter is within tolerance of its target. The search uses only keys and sizes; full rows are shuffled once.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from careerrank.llm import corpus
from careerrank.operators.joins import aggregate
from careerrank.session import parallelism
from careerrank.sources.scratch import materialize

TOLERANCE = 0.001
# Each pass splits every unresolved range into at most 2 ** PROBE_BITS + 1 histogram bins.
PROBE_BITS = 6
SLICE_BYTES = 256 << 20
_MAX_KEY = 2**63 - 1
_MEMBER_BITS = 24


class Boundary(NamedTuple):
    """A key with the exact cumulative byte and row counts of all smaller keys."""

    key: int
    bytes: int
    rows: int


class SplitTarget(NamedTuple):
    """Target ``bytes`` below a splitter and the allowed ``slack``. Groups of up to ``whole`` bytes are never split."""

    bytes: float
    slack: float
    whole: float = 0


KeyRange = tuple[Boundary, Boundary]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    key: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    The size is the text's UTF-8 byte length plus one; a NULL text has size 1. Shards are ranges of a bigint
    ``key``, with NULL treated as 0. Each boundary is within ``tolerance`` (a fraction of the shard size) of its
    target, or as close as duplicate keys allow. The default key randomizes the corpus order but keeps identical
    texts together, unless their group is larger than a shard. Rows with equal keys, such as duplicates,
    get consecutive slots in one shard. Existing columns with the three output names are overwritten.

    Shards are subdivided into slices, one per task, whose starting slots are already known from probing,
    so a small shard count does not limit parallelism. ``docs`` is read twice.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = corpus.text_or_empty(docs)
    member_bits = _MEMBER_BITS if key is None else 0
    key = _grouping_key(docs) if key is None else coalesce(key.cast("bigint"), lit(0))
    size = octet_length(text).cast("bigint") + 1
    key_sizes = materialize(docs.select(key.alias("key"), size.alias("size")))
    full_range = _full_key_range(key_sizes)
    shard_bytes = full_range[1].bytes / num_shards
    slices_per_shard = math.ceil(
        max(parallelism(docs.sparkSession) / num_shards, shard_bytes / SLICE_BYTES)
    )
    targets = [
        (
            SplitTarget(
                i / slices_per_shard * shard_bytes, shard_bytes / (8 * slices_per_shard)
            )
            if i % slices_per_shard
            else SplitTarget(
                i / slices_per_shard * shard_bytes,
                shard_bytes * tolerance,
                whole=shard_bytes,
            )
        )
        for i in range(1, num_shards * slices_per_shard)
    ]
    splitters = _clamp_slice_splitters(
        find_splitters(key_sizes, full_range, targets, member_bits),
        full_range,
        slices_per_shard,
    )
    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % slices_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    key_col, tiebreak_col, slice_col = (
        f"_{name}_{uuid4().hex}" for name in ("key", "tie", "slice")
    )
    keyed = docs.withColumns({key_col: key, tiebreak_col: xxhash64(text), "size": size})
    sliced = _with_range_index(
        keyed, key_col, [splitter.key for splitter in splitters], slice_col
    )
    row_number = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(key_col, "doc_id", tiebreak_col)
    )
    return (
        sliced.repartitionById(len(slot_offsets), col(slice_col))
        .withColumn("shard", expr(f"int({slice_col} DIV {slices_per_shard})"))
        .withColumn(
            "slot", _long_array_literal(slot_offsets)[col(slice_col)] + row_number - 1
        )
        .drop(key_col, tiebreak_col, slice_col)
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    tolerance: float = TOLERANCE,
    key: Column | None = None,
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, num_shards, tolerance, key).sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")


def find_splitters(
    key_sizes: DataFrame,
    full_range: KeyRange,
    targets: Sequence[SplitTarget],
    member_bits: int = 0,
) -> list[Boundary]:
    """Return a boundary within each target's slack, or the closest possible one.

    Keys in the same group differ only in the lowest ``member_bits`` bits.
    """
    ranges = [full_range] * len(targets)
    in_oversized_group = set()

    def get_closest_boundary(i: int) -> Boundary:
        return min(
            ranges[i], key=lambda boundary: abs(boundary.bytes - targets[i].bytes)
        )

    def needs_refinement(i: int) -> bool:
        target, (lower, upper) = targets[i], ranges[i]
        spans_groups = (lower.key ^ (upper.key - 1)) >> member_bits != 0
        if not spans_groups and upper.bytes - lower.bytes > target.whole:
            in_oversized_group.add(i)
        can_split = upper.key - lower.key > 1 and (
            spans_groups or i in in_oversized_group
        )
        return (
            can_split
            and abs(get_closest_boundary(i).bytes - target.bytes) > target.slack
        )

    while unresolved := list(filter(needs_refinement, range(len(targets)))):
        bins = _probe_ranges(
            key_sizes, sorted({ranges[i] for i in unresolved}), member_bits
        )
        for i in unresolved:
            ranges[i] = bins[
                bisect_left(
                    bins, targets[i].bytes, key=lambda bin_range: bin_range[1].bytes
                )
            ]
    return list(map(get_closest_boundary, range(len(targets))))


def _clamp_slice_splitters(
    splitters: Sequence[Boundary], full_range: KeyRange, slices_per_shard: int
) -> list[Boundary]:
    """Clamp slice splitters to their shard's range and return all splitters sorted.

    A slice splitter can fall inside any group, so it must never become a shard boundary.
    """
    shard_bounds = [
        full_range[0],
        *sorted(splitters[slices_per_shard - 1 :: slices_per_shard]),
        full_range[1],
    ]
    positions = (divmod(i, slices_per_shard) for i in range(1, len(splitters) + 1))
    return sorted(
        (
            min(max(splitter, shard_bounds[shard]), shard_bounds[shard + 1])
            if slice_idx
            else shard_bounds[shard]
        )
        for splitter, (shard, slice_idx) in zip(splitters, positions)
    )


def _full_key_range(key_sizes: DataFrame) -> KeyRange:
    stats = key_sizes.selectExpr(
        "min(key)", "max(key)", "sum(size)", "count(*)"
    ).first()
    min_key, max_key, total_bytes, row_count = (value or 0 for value in stats)
    return Boundary(min_key, 0, 0), Boundary(max_key + 1, total_bytes, row_count)


def _probe_ranges(
    key_sizes: DataFrame, ranges: Sequence[KeyRange], member_bits: int
) -> list[KeyRange]:
    """Split sorted, disjoint ranges into bins, each trimmed to its min and max key. Collects one row per bin."""
    lows = [lower.key for lower, _ in ranges]
    highs = [upper.key - 1 for _, upper in ranges]
    min_shifts = [
        member_bits if (low ^ high) >> member_bits else 0
        for low, high in zip(lows, highs)
    ]
    shifts = [
        max((high - low).bit_length() - PROBE_BITS, bits)
        for low, high, bits in zip(lows, highs, min_shifts)
    ]
    range_idx = col("range") - 1
    bin_id = call_function(
        "shiftright",
        col("key"),
        get(_long_array_literal(shifts), range_idx).cast("int"),
    )
    in_range = col("key") <= get(_long_array_literal(highs), range_idx)
    binned = _with_range_index(key_sizes, "key", lows, "range").withColumn(
        "cell", when(in_range, bin_id)
    )
    histogram = aggregate(
        binned,
        ["range", "cell"],
        low="min(key)",
        high="max(key)",
        size="sum(size)",
        held="count(*)",
    )
    bins = []
    cumulative = {range_id: lower for range_id, (lower, _) in enumerate(ranges, 1)}
    for row in sorted(
        (row for row in histogram.collect() if row.cell is not None),
        key=lambda row: row.low,
    ):
        lower = cumulative[row.range]._replace(key=row.low)
        cumulative[row.range] = Boundary(
            row.high + 1, lower.bytes + row.size, lower.rows + row.held
        )
        bins.append((lower, cumulative[row.range]))
    return bins


def _with_range_index(
    df: DataFrame, key: str, bounds: Sequence[int], output_col: str
) -> DataFrame:
    """Add a column counting the sorted ``bounds`` that are <= ``key``, via binary search with one projection per step."""
    bounds = [bound for bound in bounds if bound <= _MAX_KEY]
    bounds_array = _long_array_literal(bounds)
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        df = df.withColumn(
            output_col,
            index
            + when(get(bounds_array, index + step - 1) <= col(key), step).otherwise(0),
        )
    return df


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that stays a single expression regardless of its length."""
    return from_json(lit(str(list(values))), "array<bigint>")


def _grouping_key(docs: DataFrame) -> Column:
    """Build a key with the text hash in the high bits and the ``doc_id`` hash in the low bits."""
    text_hash = shiftleft(xxhash64(corpus.text_or_empty(docs)), _MEMBER_BITS)
    return text_hash.bitwiseOR(
        shiftrightunsigned(xxhash64(docs["doc_id"]), 64 - _MEMBER_BITS)
    )
