"""Tests that counts and lists avoid quadratic growth on skewed name keys. All players are synthetic."""

import random
from collections import Counter

import pytest

from careerrank.models import link_audits, score_audits
from careerrank.operators.overlaps import count_partners
from careerrank.sources.schemas import LINK_REVIEWS
from tests.support import assert_same_rows, create_df

RECORDS_SCHEMA = (
    "side string, player_id string, name_key string, player_name string, end_year int"
)


@pytest.mark.parametrize("pools", [4, 30])
def test_counts_distinct_partners_across_overlapping_pools(spark, pools):
    rng = random.Random(pools)
    left_rows, right_rows = (
        [(rng.randrange(60), int(rng.random() ** 2 * pools)) for _ in range(200)]
        for _ in range(2)
    )
    pairs = {
        (left_id, right_id)
        for left_id, left_pool in left_rows
        for right_id, right_pool in right_rows
        if left_pool == right_pool
    }
    partner_counts = count_partners(
        *(
            create_df(spark, "id int, pool int", rows)
            for rows in (left_rows, right_rows)
        )
    )
    assert_same_rows(partner_counts, Counter(left_id for left_id, _ in pairs).items())


def test_step_row_counts_match_materialized_pairs(spark):
    rng = random.Random(5)
    old_ids = [f"o{n}" for n in range(25)]
    modern_ids = [str(n) for n in range(25)]
    name_keys = {
        player: rng.choices("aaaabbcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 3))
        for player in old_ids + modern_ids
    }
    records = [
        ("old" if player in old_ids else "modern", player, key)
        for player in name_keys
        for key in name_keys[player]
    ]
    rejected_pairs = [
        (rng.choice(old_ids), rng.choice(modern_ids)) for _ in range(300)
    ] + [("o1", modern_id) for modern_id in modern_ids]
    links = {
        (a, b)
        for a in old_ids
        for b in modern_ids
        if set(name_keys[a]) & set(name_keys[b])
    } - set(rejected_pairs)
    season_player_ids = rng.choices([*old_ids, *modern_ids, "unnamed"], k=120)
    prime_player_ids = ["o1", *season_player_ids[:12]]

    def resolve_canonical_ids(player_ids: list[str]) -> list[str]:
        return [
            canonical_id
            for player in player_ids
            for canonical_id in [b for a, b in links if a == player] or [player]
        ]

    row_counts = link_audits.count_rows_per_step(
        *(
            create_df(spark, "player_id string", zip(player_ids))
            for player_ids in (season_player_ids, prime_player_ids)
        ),
        create_df(spark, RECORDS_SCHEMA, records),
        create_df(
            spark,
            LINK_REVIEWS.schema,
            [(0, a, int(b), None, "different") for a, b in rejected_pairs],
        ),
    )
    assert dict(row_counts.collect()) == {
        "player_seasons": len(season_player_ids),
        "links": len(links),
        "season_fact": len(resolve_canonical_ids(season_player_ids)),
        "prime_seasons": len(resolve_canonical_ids(prime_player_ids)),
        "careers": len(set(resolve_canonical_ids(prime_player_ids))),
    }


def test_counts_ten_billion_hot_key_links_without_materializing_them(spark):
    """Every player has the hot name key, plus a second key that matches exactly one ID on the other side."""
    num_ids = 100_000
    stack_expr = (
        "stack(2, 'old', concat('o', id), 'modern', string(id)) AS (side, player_id)"
    )
    players = spark.range(num_ids).selectExpr("id", stack_expr)
    records = players.selectExpr(
        "*",
        "explode(array('unknown player', string(id))) AS name_key",
        "'' AS player_name",
        "1996 AS end_year",
    )
    reviews = create_df(spark, LINK_REVIEWS.schema, [(0, "o7", 7, None, "different")])
    row_counts = link_audits.count_rows_per_step(
        players, players.where("player_id = 'o7'"), records, reviews
    )
    assert dict(row_counts.collect()) == {
        "player_seasons": 2 * num_ids,
        "links": num_ids * num_ids - 1,
        "season_fact": num_ids * num_ids - 1 + num_ids,
        "prime_seasons": num_ids - 1,
        "careers": num_ids - 1,
    }


def test_chunks_respect_size_limit_and_cover_all_unmatched_names(spark):
    rng = random.Random(2)
    names = rng.choices(
        ["Unknown Player", None, "é", "Z", "a", "", "🏀"], [9, 1, 1, 1, 1, 1, 1], k=300
    )
    rows = [
        (str(n), name, rng.choice("aab"), rng.choice([None, None, 1.0]))
        for n, name in enumerate(names)
    ]
    rows += [
        ("1", "A", "all found", 1.0),
        ("1", None, "nameless", None),
        *[("1", "A", "one chunk", None)] * 7,
    ]
    seasons = create_df(
        spark, "player_id string, player_name string, season string, per double", rows
    )
    expected = [
        (*season_fields, start // 7 + 1, unmatched_names[start : start + 7])
        for *season_fields, unmatched_names in score_audits.coverage_by_season(
            seasons, "per"
        ).collect()
        for start in range(0, len(unmatched_names) or 1, 7)
    ]
    assert_same_rows(
        score_audits.unmatched_name_chunks(seasons, "per", size=7), expected
    )
