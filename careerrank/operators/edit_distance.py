"""Exact similarity join for an edit distance of at most 2, implemented as equi-joins on signatures.

Each text is split into three segments. Two edits leave at least one segment intact, and it appears
at a nearby offset in the other text (Li et al., "Pass-Join", 2011). This takes about twenty signatures
per text, but a frequent segment such as a common first name creates a skewed block. Texts in such a
block are not paired directly. They get new signatures from every deletion of up to two characters,
which is more expensive but only pairs texts that are at most four edits apart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careerrank.operators.joins import (
    broadcast_if_small,
    count_rows_per_key,
    lookup,
    repartition_for_fanout,
)
from careerrank.sources.scratch import materialize

MAX_EDITS = 2


def fuzzy_join_unmatched(
    left: DataFrame, right: DataFrame, text_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fuzzy join the rows on each side that have no exact match on ``text_col`` and ``keys``.

    Texts are deduplicated before comparison. Both inputs are read twice.
    """
    unmatched = materialize(
        count_rows_per_key(left, right, [*keys, text_col]).where(
            "left_rows = 0 OR right_rows = 0"
        )
    )
    pairs = find_similar_pairs(
        unmatched.where("left_rows > 0"),
        unmatched.where("right_rows > 0"),
        text_col,
        keys,
    )
    left_matches = lookup(
        left.withColumnRenamed(text_col, "left_text"),
        pairs,
        ["left_text", *keys],
        "inner",
    )
    return lookup(
        left_matches,
        right.withColumnRenamed(text_col, "right_text"),
        ["right_text", *keys],
        "inner",
    )


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    keys: Sequence[str],
    pairs_per_deletion: float = 1.0,
) -> DataFrame:
    """Return all ``left_text``, ``right_text`` pairs with equal ``keys`` and an edit ``distance`` of at most 2.

    Both inputs must have distinct, non-null rows and are read several times. A block is treated as skewed
    when its candidate pair count exceeds its deletion variant count times ``pairs_per_deletion``.
    """
    left, right = (
        repartition_for_fanout(
            df.selectExpr(*keys, f"{text_col} AS text"), *keys, "text"
        )
        for df in (left, right)
    )
    signatures = [
        _segment_signatures(left, keys, edits=0),
        _segment_signatures(right, keys, edits=MAX_EDITS),
    ]
    deletion_count = "(left_rows + right_rows) * (size + 1) * (size + 2) / 2"
    block_counts = count_rows_per_key(*signatures, ["signature", "size"])
    skewed = block_counts.where(
        f"double(left_rows) * right_rows > {pairs_per_deletion} * {deletion_count}"
    )
    skewed = materialize(skewed.select("signature"))
    if not skewed.isEmpty():
        skewed = broadcast_if_small(skewed)
        signatures = [_refine_skewed_signatures(df, skewed, keys) for df in signatures]
    return (
        signatures[0]
        .withColumnRenamed("text", "left_text")
        .join(
            signatures[1].withColumnRenamed("text", "right_text").hint("merge"),
            ["signature", *keys],
        )
        .selectExpr(
            *keys,
            "left_text",
            "right_text",
            f"levenshtein(left_text, right_text, {MAX_EDITS}) AS distance",
        )
        .where("distance >= 0")
        .distinct()
    )


def _segment_signatures(texts: DataFrame, keys: Sequence[str], edits: int) -> DataFrame:
    """Hash each substring that could be an intact segment of a text of length ``size`` within ``edits`` edits.

    It is sufficient to consider segments with no more edits before them than preceding segments,
    and no more edits after them than following segments.
    """
    num_segments = MAX_EDITS + 1
    offsets = range(-edits, edits + 1)
    alignments = ", ".join(
        f"struct({segment} AS part, {length_delta} AS growth, {shift} AS shift)"
        for segment in range(num_segments)
        for length_delta in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_delta - shift) <= MAX_EDITS - segment
    )
    start = f"(part * size DIV {num_segments})"
    end = f"((part + 1) * size DIV {num_segments})"
    substring = f"substr(text, {start} + shift + 1, {end} - {start})"
    return (
        texts.selectExpr("*", f"inline(array({alignments}))")
        .selectExpr("*", "length(text) - growth AS size")
        .where(f"size >= 0 AND {start} + shift >= 0")
        .selectExpr(
            *keys,
            "text",
            "size",
            f"xxhash64({', '.join([*keys, 'size', 'part', substring])}) AS signature",
        )
    )


def _refine_skewed_signatures(
    signatures: DataFrame, skewed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace skewed signatures with hashes of the text's deletion variants.

    Each variant deletes the character at ``i``, then at ``j``. A position past the end deletes nothing.
    """
    deletion_signatures = (
        repartition_for_fanout(
            lookup(signatures, skewed, ["signature"], "left_semi")
            .select(*keys, "text")
            .distinct()
        )
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "overlay(text PLACING '' FROM i FOR 1) AS shorter")
        .selectExpr("*", "explode(sequence(i, length(shorter) + 1)) AS j")
        .selectExpr(
            *keys,
            "text",
            "xxhash64(overlay(shorter PLACING '' FROM j FOR 1)) AS signature",
        )
    )
    return (
        lookup(signatures, skewed, ["signature"], "left_anti")
        .drop("size")
        .union(deletion_signatures)
    )
