"""Tests for record linkage results that have no SQL reference, checked against direct computations."""

import math

import pytest

from careerrank.config import LinkModel
from careerrank.models.linkage import score_pairs
from careerrank.plans.build import Build
from careerrank.queries import links
from careerrank.queries.catalogue import all_queries
from careerrank.sources import schemas
from tests import leagues
from tests.support import SqlTables, assert_same_rows, create_df

COMPARISON_LEVELS = {
    "gap": ["0-1", "2-3", "4+"],
    "spelling": ["same", "differs"],
    "rarity": ["unique", "shared"],
}


@pytest.mark.parametrize(
    "key_records, year_gap, probability",
    [
        (2, 1, 0.9996406545),
        (4, 0, 0.9992815673),
        (2, 3, 0.8674706779),
        (3, 2, 0.8135603754),
        (2, 4, 0.4240854657),
    ],
)
def test_match_probability_among_1378_records(
    spark, key_records, year_gap, probability
):
    pair_df = create_df(
        spark, "term_frequency double, year_gap int", [(key_records / 1378, year_gap)]
    )
    assert score_pairs(pair_df, LinkModel()).first().match_probability == pytest.approx(
        probability, abs=1e-10
    )


def match_greedily(tables: SqlTables) -> list[tuple]:
    pairs = tables.rows(
        "SELECT old_player_id, modern_player_id, max(match_probability) FROM link_careers GROUP BY ALL"
    )
    matched_ids, accepted = set(), []
    for pair in sorted(pairs, key=lambda pair: (-round(pair[2], 12), *pair)):
        if matched_ids.isdisjoint(pair[:2]):
            matched_ids.update(pair[:2])
            accepted.append(pair)
    assert len(accepted) < len(pairs)
    return accepted


@pytest.mark.parametrize("inputs", ["messy_folder", "sample_folder"])
def test_one_to_one_links_prefer_highest_probability(
    spark, sql_tables, request, inputs
):
    folder = request.getfixturevalue(inputs)
    assert_same_rows(
        links.one_to_one_links(spark, folder), match_greedily(sql_tables(folder))
    )


@pytest.mark.parametrize("inputs", ["messy_folder", "sample_folder", "empty_folder"])
def test_link_weights_match_per_pair_expectation_maximization(
    spark, sql_tables, request, inputs
):
    folder = request.getfixturevalue(inputs)
    pairs = sql_tables(folder).rows(
        """SELECT CASE WHEN year_gap <= 1 THEN '0-1' WHEN year_gap <= 3 THEN '2-3' ELSE '4+' END,
                  if(name_old = name_modern, 'same', 'differs'), if(key_records = 2, 'unique', 'shared')
           FROM score_candidate_pairs"""
    )

    def estimate_level_probs(weights: list[float]) -> dict[str, float]:
        return {
            level: (sum(w for w, pair in zip(weights, pairs) if level in pair) + 1)
            / (sum(weights) + len(levels))
            for levels in COMPARISON_LEVELS.values()
            for level in levels
        }

    weights = [0.85 if "0-1" in pair else 0.15 for pair in pairs]
    for _ in range(20):
        prior, m, u = (
            (sum(weights) + 1) / (len(pairs) + 2),
            estimate_level_probs(weights),
            estimate_level_probs([1 - w for w in weights]),
        )
        match_odds = [
            prior / (1 - prior) * math.prod(m[level] / u[level] for level in pair)
            for pair in pairs
        ]
        weights = [odds / (1 + odds) for odds in match_odds]
    expected = [
        (name, level, m[level], u[level], prior)
        for name, levels in COMPARISON_LEVELS.items()
        for level in levels
    ]
    assert_same_rows(links.estimate_link_weights(spark, folder), expected)


def test_high_frequency_names_are_paired_only_for_relevant_ids(
    spark, sql_tables, tmp_path, monkeypatch
):
    """Add 150 players with the same placeholder name to each era; one of the legacy players has a prime season."""
    league = leagues.build_tiny_league()
    base_row = {
        "pulled_at": leagues.FIRST_PULL,
        "name": "Unknown Player",
        "player_name": "Unknown Player",
    }
    legacy_row = base_row | {
        "season": "1995-96",
        "games_played": 50,
        "minutes_played": 900,
    }
    league[schemas.LEGACY_STINT_FEED] += [
        legacy_row | {"slug": f"bench{n}"} for n in range(150)
    ]
    league[schemas.MODERN_PLAYER_FEED] += [
        base_row | {"season": "1996-97", "player_id": 100 + n} for n in range(150)
    ]
    league[schemas.ADVANCED_FEED] += [
        legacy_row
        | {
            "slug": "bench0",
            "is_combined_totals": False,
            "win_shares_per_48_minutes": 0.9,
        }
    ]
    league[schemas.LINK_REVIEWS] += [
        {
            "review_id": 1,
            "old_player_id": "bench0",
            "modern_player_id": 100,
            "verdict": "different",
        }
    ]
    folder = leagues.write_inputs(tmp_path, league)
    monkeypatch.setattr(
        Build,
        "candidate_pairs",
        property(lambda build: pytest.fail("All pairs were formed.")),
    )
    for name in (
        "export_career_scores",
        "identity_clusters",
        "link_confidence_bands",
        "top_longevity",
    ):
        sql_tables(folder).assert_matches(
            all_queries()[name](spark, folder), f"FROM {name}"
        )
    assert_same_rows(
        links.one_to_one_links(spark, folder), match_greedily(sql_tables(folder))
    )
