"""Views of the scores over time: streaks, longevity history, and leaders by season and team."""

from pyspark.sql import DataFrame

from careerrank.config import SEASON_SCORES, Weights
from careerrank.functions.scores import z_score
from careerrank.functions.seasons import start_year
from careerrank.models.ranking import ranking_order, composite, descending
from careerrank.operators.joins import aggregate, lookup
from careerrank.operators.keep import top_per_key
from careerrank.sources.scratch import materialize

# Each window partition has at most one row per season, however many ids were merged into the career.
_CAREER_BY_SEASON = "PARTITION BY canonical_player_id ORDER BY season"


def prime_streaks(primes: DataFrame) -> DataFrame:
    """Find each career's consecutive prime seasons. Gaps and islands: year minus row number is constant per streak."""
    seasons = primes.selectExpr("canonical_player_id", "season").distinct()
    runs = seasons.selectExpr(
        "*", f"{start_year('season')} - row_number() OVER ({_CAREER_BY_SEASON}) AS run"
    )
    streaks = aggregate(
        runs,
        ["canonical_player_id", "run"],
        streak_start="min(season)",
        streak_end="max(season)",
        seasons="int(count(*))",
    )
    return streaks.selectExpr(
        "* EXCEPT (run)",
        "row_number() OVER (PARTITION BY canonical_player_id ORDER BY seasons DESC, streak_start) = 1 AS is_longest",
    )


def longevity_history(primes: DataFrame) -> DataFrame:
    """Compute each career's point-in-time longevity score after each of its prime seasons.

    Retired careers are not forward-filled. Each prime season contributes a known delta to the number
    of careers, the sum of their prime season counts and the sum of squared counts. Running totals of
    these deltas give the exact mean and standard deviation as of each season.
    """
    prime_counts = aggregate(
        primes, ["canonical_player_id", "season"], added="count(*)"
    )
    prime_counts = materialize(
        prime_counts.selectExpr(
            "*", f"sum(added) OVER ({_CAREER_BY_SEASON}) AS primes_so_far"
        )
    )
    season_deltas = aggregate(
        prime_counts,
        ["season"],
        careers="count_if(primes_so_far = added)",
        total="sum(added)",
        squares="sum(CAST(added AS decimal(18, 0)) * (2 * primes_so_far - added))",
    )
    running_totals = [
        f"sum({measure}) OVER (ORDER BY season) AS {measure}"
        for measure in ("careers", "total", "squares")
    ]
    variance_numerator = (
        "double(careers * squares - CAST(total AS decimal(18, 0)) * total)"
    )
    moments = season_deltas.selectExpr("season", *running_totals).selectExpr(
        "season",
        "careers AS careers_so_far",
        "total / careers AS mean",
        f"sqrt(try_divide({variance_numerator}, double(careers) * (careers - 1))) AS deviation",
    )
    return lookup(prime_counts, moments, ["season"]).selectExpr(
        *("canonical_player_id", "season", "primes_so_far", "careers_so_far"),
        f"{z_score('primes_so_far', 'mean', 'deviation')} AS longevity_z",
    )


def season_leaders(
    scored_seasons: DataFrame, weights: Weights, size: int = 10
) -> DataFrame:
    """Return the top players of each season by the weighted mean of the three season scores."""
    with_composite = scored_seasons.where("peak_z IS NOT NULL").selectExpr(
        "*", f"{composite(weights, SEASON_SCORES)} AS composite"
    )
    return top_per_key(
        with_composite.where("composite IS NOT NULL"), ["season"], ranking_order(), size
    ).selectExpr(
        "season", "rank", "player_id", "player_name", *SEASON_SCORES, "composite"
    )


def team_leaders(career_impacts: DataFrame, size: int = 5) -> DataFrame:
    """Return the top careers for each team by total winning impact."""
    totals = aggregate(
        career_impacts,
        ["team_key", "canonical_player_id"],
        total_impact="sum(winning_impact_raw)",
        seasons="count(*)",
        first_season="min(season)",
        last_season="max(season)",
    )
    leaders = top_per_key(
        totals, ["team_key"], [descending("total_impact"), "canonical_player_id"], size
    )
    return leaders.selectExpr("team_key", "rank", "* EXCEPT (team_key, rank)")
