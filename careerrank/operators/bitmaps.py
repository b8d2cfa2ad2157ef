"""Broadcast bitmaps of key hashes, used to filter out non-matching rows before a shuffle.

Bitmap size is bounded. A hash collision only passes a false positive to a later exact step, so results are unaffected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from careerrank.operators.joins import BROADCAST_BYTES, FEW_ROWS, aggregate, lookup
from careerrank.sources.scratch import materialize

MAX_SLOTS = 8 * BROADCAST_BYTES

_SLOTS_PER_KEY = 32
_BLOCK_WORDS = 64


def build_bitmap(slots: DataFrame) -> DataFrame:
    """Build a broadcast bitmap with a bit set for each ``slot``, as one ``_words`` array per non-empty ``_block``."""
    bits = slots.selectExpr(
        f"slot DIV {64 * _BLOCK_WORDS} AS _block",
        f"int(slot % {64 * _BLOCK_WORDS}) AS bit",
    ).repartition("_block")
    words = aggregate(
        bits.selectExpr("*", "int(bit DIV 64) AS place"),
        ["_block", "place"],
        word="bit_or(shiftleft(1L, bit % 64))",
    )
    blocks = aggregate(
        words, ["_block"], words="map_from_entries(collect_list(struct(place, word)))"
    )
    dense_words = f"transform(sequence(0, {_BLOCK_WORDS - 1}), place -> coalesce(try_element_at(words, place), 0L))"
    return broadcast(
        materialize(blocks.selectExpr("_block", f"{dense_words} AS _words"))
    )


def with_bitmap_flag(rows: DataFrame, slot_expr: str, bitmap: DataFrame) -> DataFrame:
    """Add ``_marked``, which is true when the bit at the row's ``slot_expr`` is set in ``bitmap``."""
    with_slot = rows.selectExpr("*", f"{slot_expr} AS _slot")
    return with_slot.join(
        bitmap, expr(f"_slot DIV {64 * _BLOCK_WORDS} = _block"), "left"
    ).selectExpr(
        *rows.columns,
        f"getbit(_words[_slot DIV 64 % {_BLOCK_WORDS}], int(_slot % 64)) <=> 1 AS _marked",
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching the materialized ``keys``, possibly with false positives. Matching is null-safe."""
    if (size := keys.count()) < FEW_ROWS:
        return lookup(rows, broadcast(keys), keys.columns, "left_semi")
    return _flag_possible_matches(rows, keys, size).where("_marked").drop("_marked")


def sparse_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a materialized table that few rows match, shuffling only possible matches. ``rows`` is read twice."""
    if (size := table.count()) < FEW_ROWS:
        return lookup(rows, table, on)
    flagged = _flag_possible_matches(rows, table.select(*on), size)
    joined = lookup(flagged.where("_marked"), table, on)
    return joined.unionByName(
        flagged.where("NOT _marked"), allowMissingColumns=True
    ).drop("_marked")


def _flag_possible_matches(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    slot_expr = f"pmod(xxhash64({', '.join(keys.columns)}), {min(_SLOTS_PER_KEY * size, MAX_SLOTS)})"
    return with_bitmap_flag(
        rows, slot_expr, build_bitmap(keys.selectExpr(f"{slot_expr} AS slot"))
    )
