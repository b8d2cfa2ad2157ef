"""Peak, winning and era scores for player seasons.

``seasons`` always has one row per player and season, with team, games, minutes and advanced
metrics. It is read once for the moments and once for the scores, so pass a materialized table.
"""

from pyspark.sql import DataFrame

from careerrank.config import Calendar
from careerrank.functions.numbers import finite_or_null
from careerrank.functions.seasons import before_season
from careerrank.models.conform import current_rows, prefer_combined_row
from careerrank.operators.joins import aggregate, lookup
from careerrank.operators.standardize import Scale, moments
from careerrank.sources.schemas import ADVANCED_FEED

SEASON_IDENTITY = ("player_id", "player_name", "season")
ERA_METRICS = ("bpm", "ts_pct")
SCORED_METRICS = ("ws_per_48", "win_shares", *ERA_METRICS)


def meets_minutes_floor(minutes_floor: int | str) -> str:
    """Build the minimum-minutes predicate, using exact decimal arithmetic. Rates over few minutes are too noisy."""
    return f"games_played * min_per_game >= {minutes_floor}"


def has_peak(minutes_floor: int | str) -> str:
    return f"ws_per_48 IS NOT NULL AND {meets_minutes_floor(minutes_floor)}"


def has_era_score(minutes_floor: int) -> str:
    return f"bpm IS NOT NULL AND ts_pct IS NOT NULL AND {meets_minutes_floor(minutes_floor)}"


def peak_scale(seasons: DataFrame, minutes_floor: int) -> Scale:
    """Build the scale that standardizes win shares per 48 minutes across each season's qualified players."""
    return Scale(
        seasons,
        {"peak_z": f"IF({has_peak(minutes_floor)}, ws_per_48, NULL)"},
        by=["season"],
    )


def winning_scale(seasons: DataFrame, teams: DataFrame) -> Scale:
    """Build the per-season scale for winning impact. Win shares grow with minutes, so no minutes floor applies."""
    return Scale(
        winning_impacts(seasons, teams),
        {"winning_z": "winning_impact_raw"},
        by=["season"],
    )


def pooled_winning_scale(teams: DataFrame) -> Scale:
    """Derive ``winning_scale`` from ``team_totals`` alone, avoiding a join to the player seasons.

    Within a team, impacts are proportional to win shares and sum to the team's winning percentage.
    A season's total sum of squares is the within-team plus the between-team sum of squares.
    """
    teams = teams.where("win_pct IS NOT NULL AND team_win_shares != 0").select(
        "*", "shares.*"
    )
    means = aggregate(teams, ["season"], mean="double(sum(win_pct)) / sum(players)")
    within_variance = "variance * pow(double(win_pct) / double(team_win_shares), 2)"
    sum_of_squares = (
        f"sum(players * ({within_variance} + pow(double(win_pct) / players - mean, 2)))"
    )
    impact_bounds = f"{_winning_impact('lowest')}, {_winning_impact('highest')}"
    has_variance = f"min(least({impact_bounds})) < max(greatest({impact_bounds}))"
    stats = aggregate(
        lookup(teams, means.hint("broadcast"), ["season"]),
        ["season"],
        winning_z_mean="min(mean)",
        winning_z_sd=f"sqrt(try_divide({sum_of_squares}, sum(players) - 1)) * int({has_variance})",
    )
    return Scale.of_moments(stats, {"winning_z": "winning_impact_raw"}, by=["season"])


def era_scale(seasons: DataFrame, minutes_floor: int) -> Scale:
    """Build the scale that standardizes box plus-minus and true shooting across all qualified seasons."""
    is_qualified = has_era_score(minutes_floor)
    return Scale(
        seasons,
        {
            f"{metric}_z": f"IF({is_qualified}, {metric}, NULL)"
            for metric in ERA_METRICS
        },
    )


def team_totals(seasons: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each team season's exact total win shares, and its winning percentage where ``has_record`` is true.

    ``shares`` summarizes the players' win shares. A team's rows are scattered across tasks, so partial aggregates
    would be larger than the raw values and the rows are rebalanced first. A skewed team is still split across tasks.
    """
    valid_seasons = seasons.where("win_shares IS NOT NULL AND team_key IS NOT NULL")
    totals = aggregate(
        valid_seasons.select("team_key", "season", "win_shares").hint(
            "rebalance", "team_key", "season"
        ),
        ["team_key", "season"],
        team_win_shares="CAST(sum(win_shares) AS decimal(18, 2))",
        shares="""struct(count(*) AS players, var_pop(double(win_shares)) AS variance,
                         min(win_shares) AS lowest, max(win_shares) AS highest)""",
    )
    records = standings.selectExpr(
        "team_key", "season", "win_pct", "true AS has_record"
    )
    return totals.join(records, ["team_key", "season"], "left").fillna(
        {"has_record": False}
    )


def with_winning_impact(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each player's fraction of the team's win shares, weighted by the team's winning percentage."""
    impact = _winning_impact("win_shares")
    return lookup(seasons, teams, ["team_key", "season"]).selectExpr(
        "*", f"{impact} AS winning_impact_raw"
    )


def winning_impacts(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the seasons with a non-null winning impact."""
    return with_winning_impact(seasons.where("win_shares IS NOT NULL"), teams).where(
        "winning_impact_raw IS NOT NULL"
    )


def with_era_score(df: DataFrame, scale: Scale) -> DataFrame:
    """Add ``bpm_z``, ``ts_pct_z`` and their mean, ``era_score``, which is not standardized again."""
    return scale.score(df).selectExpr("*", "(bpm_z + ts_pct_z) / 2 AS era_score")


def with_peak_and_winning_scores(
    seasons: DataFrame, teams: DataFrame, peak: Scale, winning: Scale
) -> DataFrame:
    """Add the within-season scores ``peak_z`` and ``winning_z``, which are NULL for unscored rows.

    Applying the scales in sequence avoids joining separate score tables. Peak is scored first so
    that a prime-season filter can be pushed down below the join to ``teams``.
    """
    return winning.score(with_winning_impact(peak.score(seasons), teams))


def peak_scores(seasons: DataFrame, scale: Scale, minutes_floor: int) -> DataFrame:
    """Return the peak score of every qualified season."""
    return scale.score(seasons.where(has_peak(minutes_floor))).selectExpr(
        *SEASON_IDENTITY, "ws_per_48", "peak_z"
    )


def winning_scores(seasons: DataFrame, teams: DataFrame, scale: Scale) -> DataFrame:
    """Return the winning score of every season with win shares and a matching team in the standings."""
    impacts = with_winning_impact(seasons.where("win_shares IS NOT NULL"), teams).where(
        "has_record"
    )
    return scale.score(
        impacts.selectExpr(
            *SEASON_IDENTITY, "team_key", "team_win_shares", "winning_impact_raw"
        )
    )


def era_scores(seasons: DataFrame, scale: Scale, minutes_floor: int) -> DataFrame:
    """Return the era score and its two component z-scores for every qualified season."""
    scored = with_era_score(seasons.where(has_era_score(minutes_floor)), scale)
    return scored.selectExpr(*SEASON_IDENTITY, "bpm_z", "ts_pct_z", "era_score")


def baseline(seasons: DataFrame, min_games: int) -> DataFrame:
    """Return the reference population for scoring seasons outside the covered years."""
    return seasons.dropna(subset=list(ERA_METRICS)).where(
        f"games_played >= {min_games:d}"
    )


def baseline_moments(population: DataFrame) -> DataFrame:
    """Return a single row with the baseline's row count, means and standard deviations."""
    return moments(
        population, {metric: metric for metric in ERA_METRICS}, population="count(*)"
    )


def early_seasons(raw_advanced: DataFrame, calendar: Calendar) -> DataFrame:
    """Return box plus-minus and true shooting for each player season before the covered years."""
    current = current_rows(
        raw_advanced.where(before_season(calendar.first_season)), ADVANCED_FEED
    )
    return prefer_combined_row(current, person="slug").selectExpr(
        "slug",
        "name",
        "season",
        "box_plus_minus AS bpm",
        "true_shooting_percentage AS ts_pct",
    )


def score_against_baseline(df: DataFrame, population: DataFrame) -> DataFrame:
    """Replace ``bpm`` and ``ts_pct`` with an era score, using a scale fitted on ``population`` only."""
    scale = Scale(
        population, {f"{metric}_z": finite_or_null(metric) for metric in ERA_METRICS}
    )
    return with_era_score(df, scale).drop(*ERA_METRICS)


def _winning_impact(win_shares_col: str) -> str:
    """Build the impact expression. Scaling to integers and dividing once gives equal doubles for equal ratios."""
    return f"try_divide(double({win_shares_col} * win_pct * 100000), double(team_win_shares * 100000))"
