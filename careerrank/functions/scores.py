"""SQL expressions for computing scores from metrics and assigning tiers."""

from collections.abc import Mapping

from careerrank.functions.literals import literal


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, or NULL if the standard deviation is 0 or NULL."""
    return f"try_divide(double({value}) - {mean}, double({stddev}))"


def sample_stddev(value: str) -> str:
    """Build a sample standard deviation aggregate that is exactly 0 when all values are equal.

    Merging partial aggregates can leave a floating-point error near 1e-17, which would look like real variation.
    """
    return f"stddev_samp(double({value})) * int(min({value}) < max({value}))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is NULL unless each input has at least two distinct values."""
    return f"try_divide(covar_samp({x}, {y}), {sample_stddev(x)} * {sample_stddev(y)})"


def weighted_mean(weights: Mapping[str, str]) -> str:
    """Average the non-null scores using non-negative weights. The result is NULL if their total weight is 0."""
    weighted_sum = " + ".join(
        f"coalesce({weight} * {score}, 0)" for score, weight in weights.items()
    )
    total_weight = " + ".join(
        f"IF({score} IS NULL, 0, {weight})" for score, weight in weights.items()
    )
    return f"try_divide({weighted_sum}, {total_weight})"


def tier(score: str, lower_bounds: Mapping[str, float], default_label: str) -> str:
    """Map a score to the highest tier whose lower bound it meets, or to ``default_label``."""
    sorted_bounds = sorted(lower_bounds.items(), key=lambda item: -item[1])
    when_clauses = " ".join(
        f"WHEN {score} >= {literal(bound)} THEN {literal(label)}"
        for label, bound in sorted_bounds
    )
    return f"CASE {when_clauses} ELSE {literal(default_label)} END"
