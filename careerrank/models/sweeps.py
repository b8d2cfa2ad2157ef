"""Sensitivity analysis for the prime threshold and the minutes floor. Each sweep evaluates all values in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careerrank.config import Weights
from careerrank.functions.literals import literal, literal_list
from careerrank.functions.scores import sample_stddev
from careerrank.models.careers import career_profiles, career_rollup, with_longevity
from careerrank.models.ranking import BOARD_SIZE, ranking_order, composite
from careerrank.models.scoring import has_peak
from careerrank.operators.joins import aggregate, lookup
from careerrank.operators.keep import top_per_key
from careerrank.operators.standardize import standardize
from careerrank.sources.scratch import materialize

PRIME_THRESHOLDS = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0)
MINUTES_FLOORS = (0, 250, 500, 1000, 1500)


def prime_threshold_sweep(
    career_seasons: DataFrame,
    names: DataFrame,
    weights: Weights,
    thresholds: Sequence[float] = PRIME_THRESHOLDS,
) -> DataFrame:
    """Return the leaderboard and career count for each prime-season threshold."""
    group_cols = ("threshold",)
    exploded = career_seasons.selectExpr(
        "*", f"explode(array({literal_list(thresholds)})) AS threshold"
    )
    prime_seasons = exploded.where("peak_z >= threshold")
    careers = materialize(career_rollup(prime_seasons, names, group_cols))
    profiles = career_profiles(with_longevity(careers, group_cols), group_cols)
    scored = profiles.selectExpr("*", f"{composite(weights)} AS composite").where(
        "composite IS NOT NULL"
    )
    leaderboards = top_per_key(scored, group_cols, ranking_order(), BOARD_SIZE)
    return lookup(
        leaderboards, aggregate(careers, group_cols, careers="count(*)"), group_cols
    ).selectExpr(
        "CAST(threshold AS decimal(3, 2)) AS threshold",
        *(
            "rank",
            "player_id",
            "player_name",
            "prime_season_count",
            "composite",
            "careers",
        ),
    )


def exposure_floor_sweep(
    seasons: DataFrame, prime_threshold: float, floors: Sequence[int] = MINUTES_FLOORS
) -> DataFrame:
    """Return the qualified player count, summary statistics and prime-season count per minutes floor and season."""
    group_cols = ["minutes_floor", "season"]
    qualified = seasons.selectExpr(
        "*", f"explode(array({literal_list(floors)})) AS minutes_floor"
    ).where(has_peak("minutes_floor"))
    return aggregate(
        standardize(qualified, {"peak_z": "ws_per_48"}, by=group_cols),
        group_cols,
        qualified="count(*)",
        mean_ws_per_48="avg(double(ws_per_48))",
        sd_ws_per_48=sample_stddev("ws_per_48"),
        primes=f"count_if(peak_z >= {literal(float(prime_threshold))})",
        top_peak_z="max(peak_z)",
    )
