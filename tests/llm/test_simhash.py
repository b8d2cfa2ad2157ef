"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force implementation."""

import random
from collections.abc import Iterable
from functools import partial
from itertools import combinations

import pytest
import xxhash

from careerrank.llm import corpus, queries, simhash
from careerrank.llm.simhash import SimHashConfig
from careerrank.operators.joins import broadcast_if_small
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import assert_same_rows, create_df


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    values: Iterable[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for b, a in combinations(sorted(set(values)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    values = [value for _, value in fingerprints]
    components = groups(values, find_near_duplicate_pairs(values, 2))
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, fp in fingerprints
                    if fp in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample_folder, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(sample_rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_folder), expected)


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    """Each version appends one word, so the first and last versions are only connected transitively."""
    words = generate_prose(3, 1500).split()
    rows = EDGE_CASE_ROWS + [
        (200 - step, " ".join(words[: 1460 + step])) for step in range(40)
    ]
    actual = simhash.near_duplicate_groups(
        documents(spark, rows), SimHashConfig(bucket_limit=2)
    ).collect()
    expected = expected_groups(rows)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected[-40:], 2)
    )
    assert_same_rows(
        ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual),
        expected,
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(bucket_limit=10**6),
        SimHashConfig(bucket_limit=3),
        SimHashConfig(max_distance=1, bucket_limit=3),
        SimHashConfig(max_distance=3, bucket_limit=20),
        SimHashConfig(max_distance=4, segments=3),
    ],
    ids=str,
)
def test_hamming_links_yield_same_components_as_brute_force(spark, settings):
    rng, values = random.Random(5), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(rng.choice([3, 6, 60])):
            flip_mask = sum(
                1 << bit
                for bit in {
                    *rng.choices([0, 31, 32, 63, *range(64)], k=rng.randrange(5))
                }
            )
            values.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    edges = set(
        map(
            tuple,
            simhash.hamming_links(
                create_df(spark, "fingerprint bigint", zip(values)), settings
            ).collect(),
        )
    )
    expected_pairs = find_near_duplicate_pairs(values, settings.max_distance)
    assert edges <= expected_pairs
    assert groups(values, edges) == groups(values, expected_pairs)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        corpus,
        "broadcast_if_small",
        partial(broadcast_if_small, max_bytes=broadcast_bytes),
    )
    deduped_df = simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 11)}
    assert_same_rows(deduped_df.select("doc_id", "text", "lang", "source"), expected)


def test_deduplication_keeps_one_row_when_different_texts_share_min_doc_id(spark):
    case_fns = (str.lower, str.upper, str.title)
    doc_id_by_seed = {1: 5, 2: 5, 3: None, 4: None}
    rows = [
        (doc_id, case_fn(generate_prose(seed)))
        for seed, doc_id in doc_id_by_seed.items()
        for case_fn in case_fns
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, rows + rows[:3])
    ).selectExpr("doc_id", "lower(text)")
    assert_same_rows(
        deduped_df,
        [(doc_id, generate_prose(seed)) for seed, doc_id in doc_id_by_seed.items()],
    )
