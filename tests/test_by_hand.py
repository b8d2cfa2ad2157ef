"""Tests for query results against hand-computed rows. All people, texts and data errors are synthetic."""

import statistics
from decimal import Decimal

import pytest

from careerrank.queries.catalogue import all_queries
from careerrank.sources import schemas
from tests import leagues
from tests.support import assert_same_rows

ANA, OAK = ("1", "Ana Simic"), ("2", "CJ Oak")
ANA_SCORES = (1.145720, 1.183978, 1.138151, 0.707107)
OAK_SCORES = (1.152332, 1.054184, 1.522725, -0.707107)
DIMENSIONS = ("composite", "peak_z", "winning_z", "era_score", "longevity_z")
SAMPLE_STDDEV = statistics.stdev([0.2, 0.1, 0.09, 0.29])

# Query name -> (select list with an optional WHERE filter to apply to the result, expected rows).
QUERY_CASES = {
    "rank_all_careers": ("*", [(*ANA, 1.089892, 4, 1), (*OAK, 0.918050, 4, 2)]),
    "rank_stability": ("*", [(*ANA, 3, 1, 2, 5 / 3, 3), (*OAK, 3, 1, 2, 4 / 3, 3)]),
    "mix_leaderboards": (
        "mix_id, player_id WHERE rank = 1",
        [(1, "1"), (2, "2"), (4, "2")],
    ),
    "leaderboard_contenders": ("*", [(*ANA, *ANA_SCORES, 0), (*OAK, *OAK_SCORES, 0)]),
    "search_leaderboards": (
        "*",
        [(7, 1, *OAK, 1.522725), (7, 2, *ANA, 1.138151), (8, 1, *OAK, 0.918050)],
    ),
    "opponent_search": (
        "*",
        [(3, 1, *OAK, 1.152332), (4, 1, *OAK, 1.152332), (4, 2, *ANA, 1.145720)],
    ),
    "head_to_head": (
        "*",
        [
            (
                1,
                dimension,
                *ANA,
                "1995-96 to 1996-97",
                ana_score,
                *OAK,
                "1997-98 to 1997-98",
                oak_score,
            )
            for dimension, ana_score, oak_score in zip(
                DIMENSIONS, (1.138151, *ANA_SCORES), (1.522725, *OAK_SCORES)
            )
        ],
    ),
    "career_details": (
        "*",
        [
            (
                5,
                *OAK,
                "Prime: 1997-98 – 1997-98 (1 season)",
                0.918050,
                *OAK_SCORES,
                None,
            ),
            (
                6,
                *ANA,
                "Prime: 1995-96 – 1996-97 (2 seasons)",
                1.138151,
                *ANA_SCORES,
                "Drafted early.",
            ),
        ],
    ),
    "audit_descriptions": (
        "player_id, label, known",
        [(*ANA, True), (*OAK, True), ("9", "(unknown id: 9)", False)],
    ),
    "description_rule_check": (
        "*",
        [
            ("1", 2, ["drafted"], [], False),
            ("2", 0, [], [], False),
            ("9", 1, [], [], True),
        ],
    ),
    "prime_streaks": (
        "*",
        [("1", "1995-96", "1996-97", 2, True), ("2", "1997-98", "1997-98", 1, True)],
    ),
    "prime_threshold_sweep": (
        "string(threshold), rank, player_id, careers",
        [
            (threshold, rank, str(rank), 2)
            for threshold in ("0.50", "0.75", "1.00")
            for rank in (1, 2)
        ],
    ),
    "exposure_floor_sweep": (
        "* EXCEPT (season) WHERE season = '1995-96'",
        [
            (0, 4, 0.17, SAMPLE_STDDEV, 1, 0.12 / SAMPLE_STDDEV),
            (250, 4, 0.17, SAMPLE_STDDEV, 1, 0.12 / SAMPLE_STDDEV),
            (500, 3, 0.13, 0.060828, 1, 1.150793),
            (1000, 2, 0.15, 0.070711, 0, 0.707107),
            (1500, 1, 0.2, None, 0, None),
        ],
    ),
    "season_leaders": (
        "rank, player_id WHERE season = '1997-98'",
        [(1, "2"), (2, "3"), (3, "1")],
    ),
    "team_all_time_leaders": (
        "rank, canonical_player_id, total_impact, seasons WHERE team_key = '10'",
        [
            (1, "1", 14 / 18 * 0.7 + 6 / 21 * 0.65, 2),
            (2, "2", 4 / 18 * 0.7 + 15 / 21 * 0.65, 2),
        ],
    ),
    "top_longevity": (
        "*",
        [
            (1, "Ana Simic", 0.707107),
            (2, "Ana Šimić", 0.707107),
            (3, "CJ Oak", -0.707107),
        ],
    ),
    "watched_season_history": (
        "list_position, season, longevity_z",
        [(1, "1996-97", -0.707107), (2, "1997-98", -0.707107)],
    ),
    "watched_best_seasons": (
        "rank, season, peak_z",
        [(1, "1997-98", 1.152332), (2, "1996-97", -0.414781)],
    ),
    "score_correlations": (
        "score_b, careers, mean_b, pearson, spearman WHERE score_a = 'winning_z'",
        [("era_score", 2, 1.330438, -1.0, -1.0), ("longevity_z", 2, 0.0, 1.0, 1.0)],
    ),
    "era_baseline_moments": ("population, bpm_mean, ts_pct_mean", [(10, 3.25, 0.568)]),
    "row_counts": (
        "*",
        [
            ("season_fact", 11),
            ("player_seasons", 11),
            ("links", 1),
            ("prime_seasons", 3),
            ("careers", 2),
        ],
    ),
}
DIRTY_DATA_CASES = {
    "feed_quality_report": (
        "* EXCEPT (feed) WHERE feed = 'legacy_standings_feed'",
        [("1995-96", 4, 2, 1, 1, 1, 1, True)],
    ),
    "team_totals": (
        "* EXCEPT (season) WHERE season = '1995-96'",
        [
            ("RED", Decimal("15.00"), Decimal("0.750"), True),
            ("BLUE", Decimal("4.00"), None, False),
        ],
    ),
    "winning_scores": ("player_id WHERE season = '1995-96'", [("a01",), ("b01",)]),
    "lost_namesakes": ("*", [("b09", "1995-96", "Bo Lee", "b01", 1)]),
    "combined_line_reconciliation": (
        "*",
        [("t01", "1990-91", 2, 30, 300, 31, 300, "mismatch")],
    ),
    "name_join_collisions": (
        "player_id, slug, advanced_name, modern_rows, advanced_rows, chosen",
        [(2, "2", "C.J. Oak", 1, 2, False), (2, "o02", "CJ Oak", 1, 2, True)],
    ),
    "provider_disagreements": (
        "*",
        [("5", "Bo Lee", "1998-99", "b02", 50, 50, Decimal("500.0"), 503, False, True)],
    ),
    "near_name_matches": ("*", [("1996-97", 4, "Gil Hart", "g01", "Gil Hort", 1)]),
    "propose_name_fixes": ("*", [(4, "Gil Hort", "g01", 1)]),
    "legacy_coverage": (
        "*",
        [("1995-96", 4, 4, 1.0), ("1994-95", 1, 0, 0.0), ("all", 5, 4, 0.8)],
    ),
    "legacy_unmatched_rows": ("*", [("1994-95", 1, "a01", "Ana Šimić")]),
    "era_gap_histogram": ("*", [(3, 1)]),
    "link_confidence_bands": ("*", [(2, 0, 1, 1)]),
    "link_review_queue": (
        "queue_position, old_player_id, match_probability",
        [(1, "b01", 0.04275 / 1.04275)],
    ),
    "identity_clusters": (
        "player_id, cluster_id",
        [("a01", 1), ("1", 1), ("b01", 5), ("5", 5)],
    ),
    "verify_links_by_slug": (
        "*",
        [
            ("a01", 1, 2, 2, "confirmed"),
            ("b01", 5, 0, 2, "contradicted"),
            ("c01", 3, 2, 2, "missed"),
        ],
    ),
}


@pytest.fixture(scope="module")
def asked_folder(tmp_path_factory) -> str:
    """Write the tiny league with site requests. Mixes 2 and 4 weight only the era score; mix 3 has all-zero weights."""
    query_strings = [
        "",
        "peak=0&win=0&long=0",
        "peak=0&win=0&era=0&long=0",
        "long=0&win=0&peak=0",
    ]
    requests = [
        *[(1, "compare", 2, "1", "2", None)] * 2,
        (2, "compare", 1, "1", "1", None),
        (3, "opponent", None, "1", None, " A"),
        (4, "opponent", None, None, None, "a"),
        (5, "detail", None, "2", None, None),
        (6, "detail", 2, "1", None, None),
        (7, "search", 2, None, None, ""),
        (8, "search", 99, None, None, "OAK"),
    ]
    columns = [
        column for column in schemas.SITE_REQUESTS.columns if column != "requested_at"
    ]
    descriptions = {"1": "Drafted early.", "2": "", "9": "Who?"}
    league = leagues.build_tiny_league() | {
        schemas.WEIGHT_MIXES: [
            {"mix_id": i, "query_string": query}
            for i, query in enumerate(query_strings, 1)
        ],
        schemas.SITE_REQUESTS: [dict(zip(columns, request)) for request in requests],
        schemas.SAVED_DESCRIPTIONS: [
            {"player_id": key, "description": text}
            for key, text in descriptions.items()
        ],
        schemas.WATCH_NAMES: [
            {"player_name": name} for name in ("CJ Oak", "CJ Oak", "ana simic", None)
        ],
    }
    return leagues.write_inputs(tmp_path_factory.mktemp("asked"), league)


@pytest.fixture(scope="module")
def troubled_folder(tmp_path_factory) -> str:
    """Write the tiny league with one example of each data quality issue that the audits detect."""
    league = leagues.build_tiny_league()
    first_pull = {"pulled_at": leagues.FIRST_PULL}
    later_pull = {"pulled_at": leagues.FIRST_PULL.replace(month=10)}
    for row in league[schemas.ADVANCED_FEED]:
        row["slug"] = {"1": "a01", "3": "c01"}.get(row["slug"], row["slug"])
    advanced_rows = [
        ("b02", "Bo Lee", "1998-99", None, False, 50, 503),
        ("b02", "Bo Lee", "1999-00", None, False, 50, 502),
        ("b09", "Bo Lee", "1995-96", None, False, None, None),
        ("g01", "Gil Hort", "1996-97", None, False, None, None),
        ("o02", "CJ Oak", "1997-98", None, False, None, None),
        ("t01", "Ty Moss", "1990-91", "RED", False, 10, 100),
        ("t01", "Ty Moss", "1990-91", "BLUE", False, 20, 200),
        ("t01", "Ty Moss", "1990-91", None, True, 31, 300),
    ]
    columns = (
        "slug",
        "name",
        "season",
        "team",
        "is_combined_totals",
        "games_played",
        "minutes_played",
    )
    league[schemas.ADVANCED_FEED] += [
        first_pull | dict(zip(columns, row)) for row in advanced_rows
    ]
    namesake = first_pull | {
        "player_id": 5,
        "player_name": "Bo Lee",
        "gp": 50,
        "mins": 10.0,
    }
    league[schemas.MODERN_PLAYER_FEED] += [
        namesake | {"season": season} for season in ("1998-99", "1999-00")
    ]
    league[schemas.LEGACY_STINT_FEED] += [
        league[schemas.LEGACY_STINT_FEED][0] | {"season": "1994-95"}
    ]
    red = league[schemas.LEGACY_STANDINGS_FEED][0]
    league[schemas.LEGACY_STANDINGS_FEED] = [
        red,
        red,
        red | later_pull,
        red | later_pull | {"team": None},
    ]
    return leagues.write_inputs(tmp_path_factory.mktemp("troubled"), league)


@pytest.mark.parametrize("name", QUERY_CASES | DIRTY_DATA_CASES)
def test_query_returns_expected_rows(spark, asked_folder, troubled_folder, name):
    statement, expected = (QUERY_CASES | DIRTY_DATA_CASES)[name]
    columns, _, condition = statement.partition(" WHERE ")
    result = all_queries()[name](
        spark, asked_folder if name in QUERY_CASES else troubled_folder
    )
    assert_same_rows(
        result.where(condition or "true").selectExpr(*columns.split(", ")),
        expected,
        tolerance=1e-6,
    )
