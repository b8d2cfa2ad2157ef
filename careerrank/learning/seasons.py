"""Predictions about player seasons: a missing win rate, and next year's prime."""

import logging
import math

from pyspark.sql import DataFrame

from careerrank.config import Settings
from careerrank.functions.seasons import from_season, start_year
from careerrank.learning.fitting import (
    compute_test_error,
    with_estimate,
    with_probability,
)
from careerrank.models.careers import is_prime
from careerrank.models.scoring import meets_minutes_floor
from careerrank.models.staging import RATES
from careerrank.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_EVERY = 5
TEST_SEASONS = 5

BOX_SCORE_FEATURES = {
    "games": "games_played",
    **{f"{rate}_level": rate for rate in RATES},
    **{
        f"{rate}_pace": f"try_divide(double({rate}), min_per_game)"
        for rate in RATES
        if rate != "min_per_game"
    },
}

_PLAYER_YEAR_WINDOW = "PARTITION BY player_id ORDER BY year"
FORM_FEATURES = {
    "this_season": "peak_z",
    "last_three_seasons": f"avg(peak_z) OVER ({_PLAYER_YEAR_WINDOW} RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)",
    "career_so_far": f"avg(peak_z) OVER ({_PLAYER_YEAR_WINDOW})",
    "best_so_far": f"max(peak_z) OVER ({_PLAYER_YEAR_WINDOW})",
    "years_in": f"year - min(year) OVER ({_PLAYER_YEAR_WINDOW})",
}


def estimate_win_rates(enriched: DataFrame, minutes_floor: int) -> DataFrame:
    """Return each qualified season with an ``estimate`` of win shares per 48 minutes from box score features only.

    A high estimate flags an unmatched season that is worth fixing. It never replaces the observed value.
    """
    examples = enriched.where(meets_minutes_floor(minutes_floor)).selectExpr(
        *("player_id", "season", "ws_per_48"),
        f"""CASE WHEN ws_per_48 IS NULL THEN 'missing' WHEN {start_year("season")} % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'train' END AS split""",
        *(f"double({expr}) AS {name}" for name, expr in BOX_SCORE_FEATURES.items()),
    )
    scored = with_estimate(
        materialize(examples), list(BOX_SCORE_FEATURES), "ws_per_48"
    ).drop(*BOX_SCORE_FEATURES)
    num_rows, mse = compute_test_error(scored, "estimate", "ws_per_48")
    log.info(
        "Root mean squared error on %d test seasons: %s",
        num_rows,
        mse and math.sqrt(mse),
    )
    return scored


def forecast_next_prime(peak_scores: DataFrame, settings: Settings) -> DataFrame:
    """Return each scored modern season with the ``probability`` that the player's next season is prime.

    Features use only current and past seasons. The latest seasons with a known outcome are held out as the test set.
    """
    last_year = settings.calendar.last_year
    seasons = peak_scores.where(
        f"peak_z IS NOT NULL AND {from_season(settings.calendar.first_modern_season)}"
    )
    next_peak = f"max(peak_z) OVER ({_PLAYER_YEAR_WINDOW} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    examples = seasons.selectExpr("*", f"{start_year('season')} AS year").selectExpr(
        *("player_id", "season"),
        f"IF(year < {last_year}, ({is_prime(settings.prime_threshold, next_peak)}) IS TRUE, NULL) AS next_prime",
        f"""CASE WHEN year = {last_year} THEN 'forecast' WHEN year >= {last_year - TEST_SEASONS} THEN 'test'
                 ELSE 'train' END AS split""",
        *(f"{expr} AS {name}" for name, expr in FORM_FEATURES.items()),
    )
    scored = with_probability(
        materialize(examples), list(FORM_FEATURES), "next_prime"
    ).drop(*FORM_FEATURES)
    log.info(
        "Mean squared error on %d test seasons: %s",
        *compute_test_error(scored, "probability", "next_prime"),
    )
    return scored
