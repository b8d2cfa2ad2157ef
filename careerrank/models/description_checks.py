"""Checking stored descriptions: whom they belong to, what they must not mention, and whether they are true."""

from pyspark.sql import DataFrame

from careerrank.functions.literals import literal_list
from careerrank.functions.text import normalize_ascii_words
from careerrank.models.claims import (
    Vocabulary,
    false_claims,
    outside_facts,
    unchecked_sentences,
)
from careerrank.operators.containment import phrase_join
from careerrank.operators.joins import aggregate, lookup
from careerrank.sources.scratch import materialize

# Words that refer to facts the scores do not cover, in alphabetical order.
BANNED_WORDS = ("award", "awards", "draft", "drafted")

# The typographic minus, apostrophe and non-breaking space, and their ASCII equivalents.
_TYPOGRAPHY_REPLACEMENTS = ("−’\xa0", "-' ")

_WORDS = f"array_remove(split({normalize_ascii_words('description')}, ' '), '')"


def audit_descriptions(descriptions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Label each stored description with its player name, or flag it as orphaned if it has no profile."""
    careers = profiles.selectExpr("player_id", "player_name", "true AS is_career")
    return descriptions.join(careers, "player_id", "left").selectExpr(
        "player_id",
        "IF(is_career, player_name, concat('(unknown id: ', player_id, ')')) AS label",
        "is_career IS NOT NULL AS known",
        "description",
    )


def rule_check(
    descriptions: DataFrame, teams: DataFrame, key: str = "player_id"
) -> DataFrame:
    """Find whole-word matches of banned words and ``teams.team`` values in each description."""
    tokenized = descriptions.selectExpr(key, f"{_WORDS} AS words")
    team_names = (
        teams.selectExpr("team")
        .distinct()
        .selectExpr("team", f"{normalize_ascii_words('team')} AS phrase")
    )
    mentions = phrase_join(
        tokenized, key, materialize(team_names).where("phrase != ''")
    )
    mentioned_teams = aggregate(
        mentions, [key], teams_named="sort_array(collect_set(team))"
    )
    word_checks = tokenized.selectExpr(
        key,
        "size(words) AS word_count",
        f"array_intersect(array({literal_list(BANNED_WORDS)}), words) AS banned_words",
    )
    return word_checks.join(mentioned_teams, key, "left").selectExpr(
        *word_checks.columns,
        "coalesce(teams_named, array()) AS teams_named",
        "word_count > 0 AND size(banned_words) = 0 AND teams_named IS NULL AS passes",
    )


def fact_check(
    descriptions: DataFrame,
    profiles: DataFrame,
    teams: DataFrame,
    key: str = "player_id",
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Check each career description for claims that contradict the current scores and for external facts.

    ``key`` uniquely identifies a description. The player's own name is not parsed as a claim. A description
    with any violation, or with no words, has ``rewrite`` set to true and a ``verdict`` of ``rewrite``. Otherwise
    the verdict is ``confirmed``, or ``unchecked`` if some sentences need manual review.
    """
    masked_text = "replace(lower(description), IF(contains(player_name, ' '), lower(player_name), ''), 'they')"
    checked = (
        lookup(descriptions, profiles, ["player_id"], "inner")
        .selectExpr(
            "*",
            f"translate({masked_text}, {literal_list(_TYPOGRAPHY_REPLACEMENTS)}) AS text",
        )
        .selectExpr(
            *dict.fromkeys([key, "player_id", "player_name"]),
            f"{false_claims('text', vocabulary)} AS false_claims",
            f"{unchecked_sentences('text', vocabulary)} AS unchecked",
            f"{outside_facts('text', vocabulary)} AS topics",
        )
    )
    return checked.join(rule_check(descriptions, teams, key), key).selectExpr(
        *checked.columns[:-2],
        "array_distinct(concat(banned_words, topics, teams_named)) AS outside_facts",
        "size(false_claims) + size(topics) > 0 OR NOT passes AS rewrite",
        "unchecked",
        "CASE WHEN rewrite THEN 'rewrite' WHEN size(unchecked) > 0 THEN 'unchecked' ELSE 'confirmed' END AS verdict",
    )


def verdict_shares(check_results: DataFrame) -> DataFrame:
    """Return the count (``texts``) and ``share`` of each verdict in the ``fact_check`` results."""
    return aggregate(check_results, ["verdict"], texts="count(*)").selectExpr(
        "*", "texts / sum(texts) OVER () AS share"
    )
