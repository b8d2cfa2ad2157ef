"""Tests of the generic operators against brute force, with thresholds lowered to exercise the large-data code paths."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from careerrank.operators import standardize
from careerrank.operators.components import with_component
from careerrank.operators.containment import phrase_join, substring_join
from careerrank.operators.dominance import skyband
from careerrank.operators.edit_distance import find_similar_pairs
from careerrank.operators.joins import (
    count_rows_per_key,
    lookup,
    tiled_join,
    cross_join_variants,
)
from careerrank.operators.matching import greedy_matching
from careerrank.operators.neighbours import nearest_neighbours
from careerrank.operators.numbering import number_rows
from tests.support import assert_same_rows, create_df

POINTS_SCHEMA = "id string, a double, b double, c double"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def words(rng: random.Random, alphabet: str, count: int, max_length: int) -> set[str]:
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def generate_skewed_points(rng: random.Random, count: int) -> list[tuple]:
    """Generate points with one discrete axis, a third of them at identical coordinates, plus one extreme outlier."""
    coords = [
        (rng.gauss(0, 1), round(rng.expovariate(1), 1), float(rng.randrange(3)))
        for _ in range(count * 2 // 3)
    ]
    coords += [(-0.5, 0.5, 1.0)] * (count // 3) + [(90.0, -90.0, 0.0)]
    return [(f"p{i}", *point) for i, point in enumerate(coords)]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_lookup_is_null_safe(spark):
    df = create_df(spark, "key string, n int", [("a", 1), (None, 2), ("b", 3)])
    lookup_df = create_df(
        spark, "key string, value int", [("a", 10), (None, 20), ("", 30)]
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"]), [("a", 1, 10), (None, 2, 20), ("b", 3, None)]
    )


def test_tiled_join_returns_each_pair_once_and_splits_hot_key(spark):
    left = list(enumerate(["hot"] * 60 + ["rare", "left only", None]))
    right = list(enumerate(["hot"] * 50 + ["rare", "rare", None]))
    input_dfs = create_df(spark, "l int, key string", left), create_df(
        spark, "r int, key string", right
    )
    joined_df = tiled_join(
        *input_dfs, ["key"], count_rows_per_key(*input_dfs, ["key"]), tile_rows=7
    )
    pairs = joined_df.selectExpr("l", "r", "spark_partition_id() AS task").collect()
    assert_same_rows(
        (pair[:2] for pair in pairs),
        [(i, j) for i, a in left for j, b in right if a and a == b],
    )
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 3


@pytest.mark.parametrize("variants", [0, 9])
def test_cross_join_variants_returns_all_pairs_across_passes(spark, variants):
    result_df = cross_join_variants(
        spark.range(3), spark.range(variants).toDF("variant"), per_pass=4
    )
    assert_same_rows(result_df, itertools.product(range(3), range(variants)))


@pytest.mark.parametrize("within", [(), ("team",)])
def test_row_numbers_are_consecutive_across_partitions(spark, configure, rng, within):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (rng.choice(["hot"] * 6 + ["b", "c", None]), rng.randrange(9), row_id)
        for row_id in range(900)
    ]
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[row[: len(within)]] += 1
        expected.append((*row, group_counts[row[: len(within)]]))
    numbered_df = number_rows(
        create_df(spark, "team string, score int, id int", rows),
        [desc("score"), "id"],
        "n",
        within,
    )
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("broadcast_groups", [1000, 1])
def test_z_scores_require_two_distinct_values(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(standardize, "BROADCAST_GROUPS", broadcast_groups)
    values = [1.0, 2.0, 6.0]
    unscored = [("varied", None), ("alone", 4.0), *[("equal", 0.1)] * 47]
    df = create_df(
        spark, "kind string, x double", [*(("varied", x) for x in values), *unscored]
    ).repartition(7)
    expected = [("varied", x, (x - 3) / statistics.stdev(values)) for x in values] + [
        (*row, None) for row in unscored
    ]
    assert_same_rows(standardize.standardize(df, {"z": "x"}, by=["kind"]), expected)


def test_connected_components_converge_on_long_chain(spark, rng):
    chain = rng.sample(range(100, 200), 60)
    edges = [
        (f"c{i}", node)
        for i, endpoints in enumerate(itertools.pairwise(chain))
        for node in endpoints
    ]
    star = [("hub", node) for node in range(300, 340)]
    pair = [("lone", 7)]
    labelled_df = with_component(
        create_df(spark, "l string, r bigint", edges + star + pair),
        "l",
        "r",
        "component",
    )
    expected = [
        (*edge, label)
        for group, label in [(edges, min(chain)), (star, 300), (pair, 7)]
        for edge in group
    ]
    assert_same_rows(labelled_df, expected)


@pytest.mark.parametrize("rows_per_pass", [10_000, 45])
def test_greedy_matching_equals_sequential_reference(spark, rng, rows_per_pass):
    """Cover a dense graph (many bidders, three overlapping pools) and a sparse graph (one pool per member)."""
    members = [(f"year {rng.randrange(3)}", rng.randrange(90)) for _ in range(170)]
    members += [(str(n), n) for n in range(100, 140)]
    bid_keys = [
        (f"b{rng.randrange(70):02d}", f"year {rng.randrange(3)}") for _ in range(95)
    ]
    bid_keys += [
        (f"s{rng.randrange(40)}", str(rng.randrange(100, 145))) for _ in range(45)
    ]
    bids = [
        (*key, tier, tier + rng.random())
        for key in bid_keys
        for tier in [rng.randrange(3)]
    ]
    excluded_pairs = {
        (f"b{rng.randrange(70):02d}", rng.randrange(30)) for _ in range(300)
    }
    edges = [
        (-tier, bidder, member, -weight)
        for bidder, a, tier, weight in bids
        for b, member in members
        if a == b
    ]
    matched_nodes, expected = set(), []
    for _, *endpoints, cost in sorted(edges):
        if (
            matched_nodes.isdisjoint(endpoints)
            and tuple(endpoints) not in excluded_pairs
        ):
            matched_nodes.update(endpoints)
            expected.append((*endpoints, -cost))
    matches_df = greedy_matching(
        create_df(spark, "bidder string, pool string, tier int, weight double", bids),
        create_df(spark, "pool string, member bigint", members),
        create_df(spark, "bidder string, member bigint", excluded_pairs),
        rows_per_pass,
    )
    assert_same_rows(matches_df, expected)


def test_large_pool_is_matched_in_one_pass_without_enumerating_pairs(
    spark, written_plans
):
    """Enumerating all pairs of 20,000 bidders and 20,000 members would produce 400 million edges."""
    ids_df = spark.range(20_000)
    bids_df = ids_df.selectExpr(
        "id AS bidder", "0 AS pool", "1 AS tier", "1D AS weight"
    )
    members_df = ids_df.selectExpr("0 AS pool", "id AS member")
    excluded_df = bids_df.selectExpr("bidder", "-1L AS member")
    matches_df = greedy_matching(bids_df, members_df, excluded_df)
    assert matches_df.where("bidder = member").count() == 20_000
    assert not any("MapInArrow" in plan for plan in written_plans)


@pytest.mark.parametrize("obstacle", [None, "barred pair", "shared member"])
def test_greedy_matching_falls_back_to_scan_only_on_conflict(
    spark, written_plans, obstacle
):
    """Forty bidders bid on two overlapping pools, ten on a third, and all on a fourth at a lower tier."""
    pools = {
        "a": range(20),
        "b": range(15, 30),
        "c": range(30 - (obstacle == "shared member"), 45),
        "d": [44, 50],
    }
    members = [
        (pool, member)
        for pool, pool_members in pools.items()
        for member in pool_members
    ]
    bids = [
        (n, pool, 2, float(ord(pool) + n))
        for n in range(50)
        for pool in ("ab" if n % 5 else "c")
    ]
    bids += [(n, "d", 1, 0.5) for n in range(50)]
    excluded_pairs = [(1, 0 if obstacle == "barred pair" else 40)]
    edges = [
        (-tier, bidder, member, -weight)
        for bidder, pool, tier, weight in bids
        for member in pools[pool]
    ]
    expected = []
    for _, bidder, member, cost in sorted(edges):
        if (bidder, member) not in excluded_pairs and all(
            bidder != b and member != m for b, m, _ in expected
        ):
            expected.append((bidder, member, -cost))
    matches_df = greedy_matching(
        create_df(spark, "bidder bigint, pool string, tier int, weight double", bids),
        create_df(spark, "pool string, member bigint", members),
        create_df(spark, "bidder bigint, member bigint", excluded_pairs),
        rows_per_pass=45,
    )
    assert_same_rows(matches_df, expected)
    assert any("MapInArrow" in plan for plan in written_plans) == bool(obstacle)


@pytest.mark.parametrize(
    "pairs_per_deletion", [1e9, 0.3, 0.0], ids=["parts", "mixed", "deletions"]
)
def test_find_similar_pairs_returns_all_pairs_within_edit_distance(
    spark, rng, pairs_per_deletion
):
    base = "".join(rng.choices("abcdef", k=50))
    variants = {
        base[2:],
        "xy" + base,
        base[:20] + base[21:] + "x",
        base[:9] + "xyz" + base[9:],
        "x" + base[1:-1] + "y",
    }
    left = [
        (group, text) for group in (1, 2) for text in words(rng, "aé🏀", 90, 9) | {base}
    ]
    right = [
        (group, text)
        for group in (1, 2)
        for text in words(rng, "aé🏀", 90, 9) | variants
    ]
    input_dfs = (
        create_df(spark, "season int, name string", rows) for rows in (left, right)
    )
    distances = (
        (g, a, b, edit_distance(a, b)) for g, a in left for h, b in right if g == h
    )
    expected = [pair for pair in distances if pair[-1] <= 2]
    assert_same_rows(
        find_similar_pairs(*input_dfs, "name", ["season"], pairs_per_deletion), expected
    )


def test_substring_join_finds_all_matches(spark, rng):
    texts = list(
        enumerate(
            [
                *words(rng, "ab%é🏀", 80, 12),
                "ab" * 40 + "end",
                "ab" * 40 + "end",
                "ab" * 30,
            ]
        )
    )
    terms = words(rng, "ab%é🏀", 60, 4) | {"", "ab" * 20, "ab" * 20 + "end", "ab" * 90}
    matches_df = substring_join(
        create_df(spark, "id int, text string", texts),
        "text",
        create_df(spark, "term string", zip(terms)),
    )
    assert_same_rows(
        matches_df, [(*row, term) for row in texts for term in terms if term in row[1]]
    )


def test_phrase_join_matches_whole_consecutive_words(spark):
    texts = [
        (1, ["filler"] * 3000 + ["red", "foxes"]),
        (2, ["red", "old", "foxes"]),
        (3, ["bored", "foxes"]),
        (4, []),
    ]
    phrases_df = create_df(
        spark, "phrase string", zip(["red foxes", "old", "red old foxes run"])
    )
    matches_df = phrase_join(
        create_df(spark, "id int, words array<string>", texts), "id", phrases_df
    )
    assert_same_rows(matches_df, [(1, "red foxes"), (2, "old")])


@pytest.mark.parametrize(
    "limit, leaders_per_pass", [(1, 40), (12, 40), (12, 5000), (400, 100)]
)
def test_skyband_counts_are_exact(spark, rng, limit, leaders_per_pass):
    points = generate_skewed_points(rng, 600)

    def count_dominators(point: tuple) -> int:
        return sum(
            other[1:] != point[1:] and all(a >= b for a, b in zip(other[1:], point[1:]))
            for other in points
        )

    expected = [
        (*point, count)
        for point in points
        if (count := count_dominators(point)) < limit
    ]
    assert_same_rows(
        skyband(
            create_df(spark, POINTS_SCHEMA, points),
            ["a", "b", "c"],
            limit,
            leaders_per_pass,
        ),
        expected,
    )


def test_skyband_pass_count_is_independent_of_partition_count(
    spark, configure, written_plans
):
    axes = ["a", "b", "c", "d"]
    points_df = spark.range(40_000).selectExpr(
        *(f"double(hash(id, '{axis}')) AS {axis}" for axis in axes)
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_and_write_counts = set()
    for num_partitions in ("2", "24"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        written_plans.clear()
        row_and_write_counts.add(
            (
                skyband(points_df, axes, 10, leaders_per_pass=2000).count(),
                len(written_plans),
            )
        )
    assert len(row_and_write_counts) == 1 and len(written_plans) <= 4


@pytest.mark.parametrize("count, cell_points", [(450, 30), (3, 2048), (0, 2048)])
def test_nearest_neighbours_are_exact(spark, rng, count, cell_points):
    coords = {point[0]: point[1:] for point in generate_skewed_points(rng, count)}
    points_df = create_df(
        spark, POINTS_SCHEMA, ((point_id, *point) for point_id, point in coords.items())
    )
    actual = nearest_neighbours(
        points_df, "id", ["a", "b", "c"], 5, cell_points
    ).collect()
    expected = [
        (point_id, rank, distance)
        for point_id in coords
        for rank, distance in enumerate(
            sorted(
                math.dist(coords[point_id], coords[o]) for o in coords if o != point_id
            )[:5],
            1,
        )
    ]
    assert_same_rows(((row.id, row.rank, row.distance) for row in actual), expected)
    assert all(
        row.distance == pytest.approx(math.dist(coords[row.id], coords[row.neighbour]))
        for row in actual
    )
    assert len(
        {(row.id, row.neighbour) for row in actual if row.id != row.neighbour}
    ) == len(actual)
