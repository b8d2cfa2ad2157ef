"""Train a classifier on manual reviews to predict which candidate pairs are the same player.

Name matching cannot distinguish players who share a name, so birth year and playing style are added as features.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from careerrank.functions.literals import literal
from careerrank.functions.numbers import finite_or_null
from careerrank.functions.seasons import start_year
from careerrank.learning.fitting import with_probability
from careerrank.models.conform import STINT_COUNTS, current_rows
from careerrank.models.linkage import ID_PAIR
from careerrank.operators.joins import aggregate, lookup
from careerrank.session import run_concurrently
from careerrank.sources.schemas import LEGACY_STINT_FEED, MODERN_PLAYER_FEED
from careerrank.sources.scratch import materialize

log = logging.getLogger(__name__)

STYLE_STATS = ("pts", "reb", "ast", "stl", "blk", "tov")
TEST_EVERY = 5
# No real stat reaches this per-minute rate; higher values are placeholders in the feed.
PLACEHOLDER_RATE = 5.0

FEATURES = {
    "years_apart": "log1p(year_gap)",
    "commonness": "ln(key_records)",
    "same_spelling": "int(spelled_alike)",
    "birth_mismatch": "log1p(abs(old_born - modern_born))",
    **{
        f"{stat}_mismatch": f"abs(sqrt(old_{stat}) - sqrt(modern_{stat}))"
        for stat in STYLE_STATS
    },
}


def train_link_classifier(
    pairs: DataFrame,
    legacy_pulls: DataFrame,
    modern_pulls: DataFrame,
    reviews: DataFrame,
    placeholder_rate: float = PLACEHOLDER_RATE,
) -> DataFrame:
    """Return every candidate ID pair with its manual ``label``, its ``split`` and its match ``probability``.

    Features use all of a candidate's seasons. Counts that are negative, non-finite or above
    ``placeholder_rate`` per minute are excluded from the style features, and the number excluded is logged.
    """
    candidates = aggregate(
        pairs,
        ID_PAIR,
        year_gap="min(year_gap)",
        key_records="min(key_records)",
        spelled_alike="any(name_old = name_modern)",
    )
    candidates = materialize(candidates)
    resolved_reviews = reviews.where("verdict IN ('same', 'different')")
    labels = aggregate(resolved_reviews, ID_PAIR, label="every(verdict = 'same')")
    extract_features = partial(_candidate_features, candidates, placeholder_rate)
    legacy, modern = run_concurrently(
        pairs.sparkSession,
        lambda: extract_features(
            current_rows(legacy_pulls, LEGACY_STINT_FEED).withColumnRenamed(
                "slug", "old_player_id"
            ),
            "old",
            minutes="minutes_played",
            counts={stat: STINT_COUNTS[f"{stat}_per_game"] for stat in STYLE_STATS},
        ),
        lambda: extract_features(
            current_rows(modern_pulls, MODERN_PLAYER_FEED).withColumnRenamed(
                "player_id", "modern_player_id"
            ),
            "modern",
            minutes=finite_or_null("gp * mins"),
            counts={stat: f"gp * {stat}" for stat in STYLE_STATS},
        ),
    )
    enriched = lookup(
        lookup(candidates.join(labels, list(ID_PAIR), "left"), legacy, ID_PAIR[:1]),
        modern,
        ID_PAIR[1:],
    )
    examples = enriched.selectExpr(
        *(*ID_PAIR, "label"),
        f"""CASE WHEN label IS NULL THEN 'unlabelled' WHEN modern_player_id % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'train' END AS split""",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )
    scored = with_probability(materialize(examples), list(FEATURES), "label").drop(
        *FEATURES
    )
    _log_test_auc(scored)
    return scored


def _candidate_features(
    candidates: DataFrame,
    max_rate: float,
    seasons: DataFrame,
    side: str,
    minutes: str,
    counts: Mapping[str, str],
) -> DataFrame:
    """Return the birth year inferred from age and the per-minute stat rates for each candidate on one ``side``."""

    def is_plausible(count_expr: str) -> str:
        return f"{finite_or_null(f'double({count_expr})')} BETWEEN 0 AND {literal(max_rate)} * double({minutes})"

    def per_minute_rate(count_expr: str) -> str:
        filter_clause = f"FILTER (WHERE {is_plausible(count_expr)})"
        return f"try_divide(sum({count_expr}) {filter_clause}, sum({minutes}) {filter_clause})"

    id_col = f"{side}_player_id"
    invalid_counts = (
        f"count_if({expr} IS NOT NULL AND ({is_plausible(expr)}) IS NOT TRUE)"
        for expr in counts.values()
    )
    features = aggregate(
        seasons.join(candidates.select(id_col).distinct(), id_col, "left_semi"),
        [id_col],
        left_out=" + ".join(invalid_counts),
        **{f"{side}_born": f"avg({start_year('season')} - bigint(age))"},
        **{f"{side}_{name}": per_minute_rate(expr) for name, expr in counts.items()},
    )
    features = materialize(features)
    log.info(
        "Left %d implausible %s counts out",
        features.selectExpr("sum(left_out)").first()[0] or 0,
        side,
    )
    return features.drop("left_out")


def _log_test_auc(scored: DataFrame) -> None:
    test_set = scored.where("split = 'test'").selectExpr(
        "double(label) AS label", "probability"
    )
    num_pairs, num_classes = test_set.selectExpr(
        "count(*)", "size(collect_set(label))"
    ).first()
    if num_classes < 2:
        log.warning(
            "The %d test pairs do not have both labels, so the classifier's quality is unknown",
            num_pairs,
        )
        return
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_set
    )
    log.info("Area under the ROC curve on %d test pairs: %.3f", num_pairs, auc)
