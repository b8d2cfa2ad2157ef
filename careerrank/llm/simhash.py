"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from careerrank.llm import corpus
from careerrank.llm.batches import map_texts
from careerrank.operators.components import contract_to_stars
from careerrank.operators.joins import aggregate, broadcast_if_small, lookup
from careerrank.operators.keep import first_per_key
from careerrank.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts are linked if their word-shingle fingerprints differ in at most ``max_distance`` bits.

    ``segments`` and ``bucket_limit`` affect search performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    bucket_limit: int = 64


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Texts without words, including NULL, have fingerprint 0 and are linked like any other. Fingerprints
    are deduplicated before the search, but duplicate input rows are preserved in the output.
    ``component_id`` is NULL only if every id in the component is NULL.
    """
    return _assign_components(docs, config).select(
        "doc_id", "fingerprint", "component_id", "row_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by hash. All columns are preserved."""
    keys = materialize(
        aggregate(
            _assign_components(docs, config),
            [*corpus.KEY, "centre", "component_id"],
            copies="count(*)",
        )
    )
    min_hashes = aggregate(
        keys.where("doc_id <=> component_id"),
        ["centre"],
        first_hash="min(row_hash)",
        texts="count(*)",
    )
    keys = lookup(keys, materialize(min_hashes.where("texts > 1")), ["centre"])
    is_canonical = expr(
        "doc_id <=> component_id AND row_hash = coalesce(first_hash, row_hash)"
    )
    unique_docs = corpus.exclude_by_key(
        docs, keys.where(~is_canonical | (col("copies") > 1))
    )
    tied_docs = corpus.filter_by_key(
        docs, keys.where(is_canonical & (col("copies") > 1))
    )
    packed = corpus.keyed_texts(tied_docs, struct(tied_docs["*"]).alias("row")).drop(
        "text"
    )
    return unique_docs.union(
        first_per_key(packed, corpus.KEY, [xxhash64(to_json("row"))]).select("row.*")
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Label each row with its connected component.

    Two components can share the same smallest id, so each is also identified by its root fingerprint, ``centre``.
    """
    fingerprints = materialize(compute_fingerprints(docs, config.shingle_words))
    nodes = materialize(
        aggregate(fingerprints, ["fingerprint"], first_id="min(doc_id)")
    )
    star_edges = contract_to_stars(hamming_links(nodes.select("fingerprint"), config))
    node_roots = lookup(
        nodes, star_edges.withColumnRenamed("high", "fingerprint"), ["fingerprint"]
    ).selectExpr("fingerprint", "first_id", "coalesce(low, fingerprint) AS centre")
    components = lookup(
        node_roots,
        aggregate(node_roots, ["centre"], component_id="min(first_id)"),
        ["centre"],
    )
    return lookup(fingerprints, components, ["fingerprint"])


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``. A bit is set if it is set in more than half of the shingle hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """
    return map_texts(
        corpus.keyed_texts(docs),
        lambda texts: [
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ],
        "fingerprint bigint",
    )


def hamming_links(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return (``high``, ``low``) fingerprint edges with the same connected components as all near-duplicate pairs.

    Each segment has its own hash table. Every fingerprint probes the values in a small Hamming ball
    around its segment, and candidates are verified on all bits. Fingerprints that belong to or probe an
    oversized bucket skip the pairwise join and go to ``_links_by_midpoint``. ``nodes`` is read several times.
    """
    segments = _segment_balls(config)
    index_structs = ", ".join(
        f"struct({i} AS segment, {_long_literal(mask)} AS mask)"
        for i, mask, _ in segments
    )
    probe_structs = ", ".join(
        f"struct({i} AS segment, {_long_literal(mask)} AS mask, {_long_literal(flip)} AS flip)"
        for i, mask, ball in segments
        for flip in ball
    )
    bucket_keys = ["segment", "value"]
    hash_tables = nodes.selectExpr(
        "fingerprint", f"inline(array({index_structs}))"
    ).selectExpr("segment", "fingerprint & mask AS value", "fingerprint AS found")
    # Hamming distance is symmetric, so only equal or smaller segment values need to be probed.
    probes = (
        nodes.selectExpr("fingerprint", f"inline(array({probe_structs}))")
        .where("((fingerprint & mask) ^ flip) <= (fingerprint & mask)")
        .selectExpr("segment", "(fingerprint & mask) ^ flip AS value", "fingerprint")
    )
    bucket_sizes = aggregate(hash_tables, bucket_keys, size="count(*)")
    hot_buckets = broadcast_if_small(
        materialize(
            bucket_sizes.where(f"size > {config.bucket_limit:d}").select(*bucket_keys)
        )
    )
    candidate_pairs = lookup(probes, hot_buckets, bucket_keys, "left_anti").join(
        lookup(hash_tables, hot_buckets, bucket_keys, "left_anti").hint("merge"),
        bucket_keys,
    )
    hot_bucket_nodes = (
        lookup(probes, hot_buckets, bucket_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return (
        candidate_pairs.select("fingerprint", "found")
        .union(_links_by_midpoint(hot_bucket_nodes, config.max_distance))
        .where(f"bit_count(fingerprint ^ found) BETWEEN 1 AND {config.max_distance:d}")
        .selectExpr(
            "greatest(fingerprint, found) AS high", "least(fingerprint, found) AS low"
        )
    )


def _links_by_midpoint(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link near duplicates with an exact search whose cost per fingerprint is constant regardless of density.

    Any two fingerprints within ``max_distance`` share a midpoint. A fingerprint within ceil(max_distance / 2)
    of a point is a near duplicate of any within floor(max_distance / 2) of it, so all are linked to one of
    the latter. The number of fingerprints per point is bounded by the size of the Hamming ball.
    """
    flip_masks = ", ".join(
        map(
            _long_literal,
            _hamming_ball(range(FINGERPRINT_BITS), (max_distance + 1) // 2),
        )
    )
    probes = nodes.selectExpr("fingerprint", f"explode(array({flip_masks})) AS flip")
    midpoints = aggregate(
        probes.selectExpr("*", "fingerprint ^ flip AS point"),
        ["point"],
        visitors="collect_list(fingerprint)",
        found=f"min(fingerprint) FILTER (WHERE bit_count(flip) <= {max_distance // 2})",
    )
    return midpoints.where("size(visitors) > 1").selectExpr(
        "explode(visitors) AS fingerprint", "found"
    )


def _segment_balls(config: SimHashConfig) -> list[tuple[int, int, list[int]]]:
    """Return the index, bit mask and Hamming ball of each segment that must be searched.

    The sum of (radius + 1) over all segments is ``max_distance + 1``, so by the pigeonhole principle
    every near-duplicate pair is within the radius in at least one segment.
    """
    radius, remainder = divmod(config.max_distance, config.segments)
    bit_offsets = [
        FINGERPRINT_BITS * i // config.segments for i in range(config.segments + 1)
    ]
    return [
        (i, (1 << end) - (1 << start), ball)
        for i, (start, end) in enumerate(pairwise(bit_offsets))
        if (
            ball := _hamming_ball(
                range(start, end), radius if i <= remainder else radius - 1
            )
        )
    ]


def _hamming_ball(bits: range, radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the given bit positions."""
    return [
        sum(1 << bit for bit in flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    ]


def _long_literal(pattern: int) -> str:
    """Format a 64-bit pattern as a signed SQL bigint literal."""
    return f"{int.from_bytes(pattern.to_bytes(8), signed=True)}L"


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
