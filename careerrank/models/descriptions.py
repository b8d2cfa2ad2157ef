"""Putting a career's numbers into words: tiers, template descriptions and prompts."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from careerrank.config import CAREER_SCORES
from careerrank.functions.literals import literal
from careerrank.functions.numbers import format_two_decimals
from careerrank.functions.scores import tier

# Tier labels mapped to their minimum scores.
SCORE_TIERS = {"elite": 3.0, "strong": 1.5}
LONGEVITY_TIERS = {"long": 3.0, "durable": 1.0}

TIERS = {
    "peak_tier": tier("peak_z", SCORE_TIERS, "solid"),
    "winning_tier": tier("winning_z", SCORE_TIERS, "solid"),
    "era_tier": tier("era_score", SCORE_TIERS, "solid"),
    "longevity_tier": tier("longevity_z", LONGEVITY_TIERS, "short"),
}

# Supported template placeholders and the SQL expressions that format them.
FIELDS = {
    "player_name": "coalesce(player_name, player_id)",
    "prime_span_start": "prime_span_start",
    "prime_span_end": "prime_span_end",
    "prime_season_count": "string(prime_season_count)",
    **{
        score: format_two_decimals(score, missing="not enough data")
        for score in CAREER_SCORES
    },
    **TIERS,
}

DESCRIPTION_TEMPLATE = (
    "During a {prime_season_count}-season prime ({prime_span_start} to {prime_span_end}), {player_name} had "
    "{peak_tier} peak dominance (z={peak_z}) and {winning_tier} winning impact (z={winning_z}). Against all of "
    "history their efficiency was {era_tier} (z={era_score}), over a {longevity_tier} run."
)
PROMPT_TEMPLATE = (
    "Describe this career in 2-3 sentences, from these numbers only. Player: {player_name}; "
    "prime: {prime_span_start} to {prime_span_end}; elite seasons: {prime_season_count}; peak: {peak_z}; "
    "winning: {winning_z}; era: {era_score}; longevity: {longevity_z}"
)

# Maximum drift in a score before a description generated from it is considered stale.
SCORE_TOLERANCE = 0.1
_FACTS = ("player_name", "prime_span_start", "prime_span_end", "prime_season_count")


def render_template(template: str) -> Column:
    """Compile a template into a single ``concat`` over profile columns. Braces in values are treated as literals."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field is not None:
            if field not in FIELDS:
                raise ValueError(
                    f"Unknown template field {field!r}; choose from {', '.join(FIELDS)}."
                )
            parts.append(expr(FIELDS[field]))
    return concat(*parts)


def assign_tiers(profiles: DataFrame) -> DataFrame:
    """Return the four tier labels for each career. A null score gets the lowest tier."""
    return profiles.selectExpr(
        "player_id",
        "player_name",
        *(f"{label} AS {name}" for name, label in TIERS.items()),
    )


def template_descriptions(
    profiles: DataFrame, template: str = DESCRIPTION_TEMPLATE
) -> DataFrame:
    """Render a description for each career from a template, without a language model."""
    return profiles.select("player_id", render_template(template).alias("description"))


def pending_descriptions(profiles: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the careers with no stored description. An empty description counts as present."""
    return profiles.join(descriptions.selectExpr("player_id"), "player_id", "left_anti")


def find_missing_or_stale_descriptions(
    profiles: DataFrame, descriptions: DataFrame, tolerance: float
) -> DataFrame:
    """Return the careers whose description is missing or stale, with the next zero-based ``revision``.

    ``descriptions`` include a snapshot of the profile each was generated from. A description is stale if the
    name, prime span or prime season count has changed, or if a score has changed to or from null or drifted by
    more than ``tolerance``. Drift is measured from the snapshot, so small changes accumulate. An imported
    description has no snapshot and is never stale.
    """
    snapshots = descriptions.selectExpr(
        "player_id", f"struct(revision, {', '.join((*_FACTS, *CAREER_SCORES))}) AS old"
    )
    change_conditions = [f"NOT {column} <=> old.{column}" for column in _FACTS] + [
        f"coalesce(abs({score} - old.{score}) > {literal(float(tolerance))}, NOT {score} <=> old.{score})"
        for score in CAREER_SCORES
    ]
    return (
        profiles.join(snapshots, "player_id", "left")
        .where(
            f"old IS NULL OR old.prime_season_count IS NOT NULL AND ({' OR '.join(change_conditions)})"
        )
        .selectExpr(*profiles.columns, "coalesce(old.revision + 1, 0) AS revision")
    )


def refresh_statuses(
    descriptions: DataFrame, profiles: DataFrame, first_run: int
) -> DataFrame:
    """Classify each stored description as orphaned, or as kept, added or rewritten from ``first_run`` onwards."""
    careers = profiles.selectExpr("player_id", "true AS is_career")
    return descriptions.join(careers, "player_id", "left").selectExpr(
        *("player_id", "description"),
        f"""CASE WHEN is_career IS NULL THEN 'orphaned' WHEN run < {first_run:d} THEN 'kept'
                 WHEN revision = 0 THEN 'added' ELSE 'rewritten' END AS status""",
    )


def build_prompts(profiles: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Render the text generation prompt for each career."""
    return profiles.select("player_id", render_template(template).alias("prompt"))
