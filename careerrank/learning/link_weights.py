"""Estimate the linkage model's m and u probabilities without labels, using expectation maximisation (EM).

Pairs with the same levels in all three comparisons are interchangeable, and there are only twelve
such patterns. Spark derives each pattern's pair count from counts per name key, without generating
the pairs. The EM iterations then run on the driver over those twelve counts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from careerrank.config import LinkModel
from careerrank.models.linkage import by_gap_level
from careerrank.operators.joins import aggregate
from careerrank.sources.in_memory import create_small_df

ITERATIONS = 20
INITIAL_WEIGHT_CLOSE = 0.85
INITIAL_WEIGHT_FAR = 0.15

ComparisonPattern = tuple[str, ...]


def count_comparison_patterns(records: DataFrame, model: LinkModel) -> DataFrame:
    """Count the candidate ``pairs`` for each combination of ``gap``, ``spelling`` and ``rarity``."""

    def count_pairs_by_gap(*join_keys: str) -> DataFrame:
        counts = aggregate(
            records, ["side", *join_keys, "end_year"], records="count(*)"
        )
        legacy = counts.where("side = 'old'").selectExpr(
            *join_keys, "end_year AS year_old", "records AS old"
        )
        modern = counts.where("side = 'modern'").selectExpr(
            *join_keys, "end_year AS year_modern", "records AS modern"
        )
        return legacy.join(modern, list(join_keys)).selectExpr(
            "name_key",
            "abs(year_modern - year_old) AS year_gap",
            "old * modern AS pairs",
        )

    any_spelling = count_pairs_by_gap("name_key").selectExpr(
        "name_key", "year_gap", "pairs", "0 AS same"
    )
    same_spelling = count_pairs_by_gap("name_key", "player_name").selectExpr(
        "name_key", "year_gap", "0", "pairs"
    )
    combined = any_spelling.union(same_spelling)
    counts_by_key = aggregate(
        combined, ["name_key", "year_gap"], pairs="sum(pairs)", same="sum(same)"
    )
    patterns = counts_by_key.selectExpr(
        "*",
        "IF(sum(pairs) OVER (PARTITION BY name_key) = 1, 'unique', 'shared') AS rarity",
    ).selectExpr(
        f"{by_gap_level(model, lambda level: level.label)} AS gap",
        "rarity",
        "stack(2, 'same', same, 'differs', pairs - same) AS (spelling, pairs)",
    )
    return aggregate(patterns, ["gap", "spelling", "rarity"], pairs="sum(pairs)")


def estimate_link_weights(
    records: DataFrame, model: LinkModel, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate ``m`` and ``u`` per comparison level and the ``prior`` match probability, with add-one smoothing."""
    levels = {
        "gap": [level.label for level in model.gap_levels],
        "spelling": ["same", "differs"],
        "rarity": ["unique", "shared"],
    }
    counts = {
        tuple(pattern): num_pairs
        for *pattern, num_pairs in count_comparison_patterns(records, model).collect()
    }
    weights = {
        pattern: (
            INITIAL_WEIGHT_CLOSE if levels["gap"][0] in pattern else INITIAL_WEIGHT_FAR
        )
        for pattern in counts
    }
    for _ in range(iterations):
        matches = {
            pattern: num_pairs * weights[pattern]
            for pattern, num_pairs in counts.items()
        }
        non_matches = {
            pattern: num_pairs * (1 - weights[pattern])
            for pattern, num_pairs in counts.items()
        }
        prior = (sum(matches.values()) + 1) / (sum(counts.values()) + 2)
        m, u = _level_probabilities(matches, levels), _level_probabilities(
            non_matches, levels
        )
        for pattern in counts:
            joint_prob = prior * math.prod(m[level] for level in pattern)
            weights[pattern] = joint_prob / (
                joint_prob + (1 - prior) * math.prod(u[level] for level in pattern)
            )
    return create_small_df(
        records.sparkSession,
        comparison=[
            comparison for comparison, labels in levels.items() for _ in labels
        ],
        level=list(m),
        m=list(m.values()),
        u=list(u.values()),
        prior=[prior] * len(m),
    )


def _level_probabilities(
    counts: Mapping[ComparisonPattern, float], levels: Mapping[str, list[str]]
) -> dict[str, float]:
    total = sum(counts.values())
    return {
        level: (sum(count for pattern, count in counts.items() if level in pattern) + 1)
        / (total + len(labels))
        for labels in levels.values()
        for level in labels
    }
