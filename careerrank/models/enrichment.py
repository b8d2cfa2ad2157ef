"""Attaching the archive's advanced metrics to player seasons, and finding where that goes wrong."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, row_number

from careerrank.config import Calendar
from careerrank.functions.seasons import from_season
from careerrank.models.staging import RATES
from careerrank.operators.edit_distance import fuzzy_join_unmatched
from careerrank.operators.joins import (
    aggregate,
    repartition_for_sort,
    count_rows_per_key,
    lookup,
    tiled_join,
)
from careerrank.session import run_concurrently
from careerrank.sources.scratch import materialize

METRICS = ("per", "ts_pct", "usg_pct", "win_shares", "ws_per_48", "bpm", "vorp")
_NAME_JOIN_KEYS = ("season", "player_name_key")


def attach_advanced(
    totals: DataFrame,
    advanced: DataFrame,
    calendar: Calendar,
    metrics: Sequence[str] = METRICS,
    num_rows: int = 0,
) -> DataFrame:
    """Add ``metrics`` from one advanced row of the same season to each row of ``totals``.

    Legacy rows join on the archive's slug. Modern rows have no shared id and join on the name key. If
    several spellings match, an exact match is preferred, otherwise the first in sort order. ``advanced`` is
    unique by spelling and season, so a key's candidates fit in one row however many players share the name.

    Each side is shuffled and sorted once. The task count is derived from ``num_rows``, the estimated row count
    of both sides combined. Players sharing a name and season go to one task, and each joins to that single row.
    """
    is_modern = from_season(calendar.first_modern_season)
    keyed_advanced = advanced.where(
        f"IF({is_modern}, player_name, slug) IS NOT NULL"
    ).selectExpr(
        f"IF({is_modern}, player_name_key, slug) AS _match",
        "season",
        "player_name",
        *metrics,
    )
    candidates = _collect_lines_by_match_key(
        _repartition_by_match_key(
            keyed_advanced, "coalesce(lower(player_name), '')", num_rows
        ),
        metrics,
    )
    keyed_totals = totals.selectExpr(
        "*", f"IF({is_modern}, player_name_key, string(player_id)) AS _match"
    )
    keyed_totals = _repartition_by_match_key(
        keyed_totals,
        f"IF({is_modern}, lower(player_name), string(player_id))",
        num_rows,
    )
    best_match = (
        "_lines[int(greatest(array_position(_lines.player_name, player_name), 1)) - 1]"
    )
    return (
        keyed_totals.join(candidates, ["_match", "season"], "left")
        .selectExpr(*totals.columns, f"{best_match} AS _line")
        .selectExpr(*totals.columns, *(f"_line.{metric}" for metric in metrics))
    )


def enrich_seasons(
    totals: DataFrame, advanced: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return every player season with its box-score rates and, where a match exists, its advanced metrics."""
    return attach_advanced(totals, advanced, calendar).selectExpr(
        *("player_id", "player_name", "season"),
        f"IF({from_season(calendar.first_modern_season)}, team_key, NULL) AS team_id",
        *("games_played", *RATES, *METRICS),
    )


def provider_disagreements(
    totals: DataFrame, advanced: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the player seasons whose games or minutes differ from their matched advanced row.

    Minutes per game are rounded to one decimal place, so the tolerance is 0.05 minutes per game played.
    """
    renames = {"games_played": "advanced_games", "minutes_played": "advanced_minutes"}
    matched = attach_advanced(
        totals,
        advanced.withColumnsRenamed(renames),
        calendar,
        ["slug", *renames.values()],
    )
    minutes = "games_played * min_per_game"
    return matched.selectExpr(
        *(
            "player_id",
            "player_name",
            "season",
            "slug",
            "games_played",
            "advanced_games",
        ),
        f"{minutes} AS minutes",
        "advanced_minutes",
        "(games_played != advanced_games) IS TRUE AS games_differ",
        f"(abs({minutes} - advanced_minutes) > abs(0.05 * games_played)) IS TRUE AS minutes_differ",
    ).where("games_differ OR minutes_differ")


def name_join_collisions(
    modern: DataFrame, advanced: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return all pairs for name keys that are not one-to-one in a season, flagging selected matches as ``chosen``."""
    modern, advanced = _get_names_per_side(modern, advanced)
    candidates = advanced.selectExpr(
        "*", "advanced_name AS player_name", "advanced_name AS chosen_name"
    )
    matched = attach_advanced(modern, candidates, calendar, ["chosen_name"])
    key_counts = materialize(
        count_rows_per_key(modern, advanced, _NAME_JOIN_KEYS).where(
            "left_rows * right_rows > 1"
        )
    )
    return tiled_join(matched, advanced, _NAME_JOIN_KEYS, key_counts).selectExpr(
        *(*_NAME_JOIN_KEYS, "player_id", "player_name", "slug", "advanced_name"),
        "left_rows AS modern_rows",
        "right_rows AS advanced_rows",
        "advanced_name <=> chosen_name AS chosen",
    )


def near_name_matches(modern: DataFrame, advanced: DataFrame) -> DataFrame:
    """Find likely typos by fuzzy matching the name keys of unmatched modern and advanced rows within a season."""
    pairs = fuzzy_join_unmatched(
        *_get_names_per_side(modern, advanced), "player_name_key", ["season"]
    )
    return pairs.selectExpr(
        "season", "player_id", "player_name", "slug", "advanced_name", "distance"
    )


def propose_name_fixes(near_matches: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Propose new name fixes for ids whose fuzzy matches all point to one slug and have no competing match."""
    near_matches = materialize(near_matches)
    match_counts = aggregate(
        near_matches, ["advanced_name", "season"], claimants="count(*)"
    )
    proposals = aggregate(
        lookup(near_matches, match_counts, ["advanced_name", "season"]),
        ["player_id"],
        corrected_name="max_by(advanced_name, struct(season, advanced_name))",
        slug="min(slug)",
        unmatched_seasons="count(DISTINCT season)",
        undisputed="min(slug) = max(slug) AND max(claimants) = 1",
    )
    return (
        proposals.where("undisputed")
        .drop("undisputed")
        .join(name_fixes, "player_id", "left_anti")
    )


def _repartition_by_match_key(
    df: DataFrame, default_key: str, num_rows: int
) -> DataFrame:
    """Repartition by ``_match`` and season. Keys equal to ``default_key`` are recomputed to reduce shuffle size."""
    compact = df.selectExpr(
        "* EXCEPT (_match)", f"IF(_match = {default_key}, NULL, _match) AS _unusual"
    )
    match_key = expr(f"coalesce(_unusual, {default_key})")
    return (
        repartition_for_sort(compact, num_rows, match_key, "season")
        .withColumn("_match", match_key)
        .drop("_unusual")
    )


def _collect_lines_by_match_key(
    advanced: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Collect the rows of each match key and season into ``_lines``, sorted by name.

    Uses a window rather than ``groupBy`` so that the output stays sorted for the join.
    """
    record = expr(
        f"struct(player_name IS NULL AS nameless, player_name, {', '.join(metrics)})"
    )
    window = Window.partitionBy("_match", "season").orderBy("player_name")
    records = collect_list(record).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = advanced.select(
        "_match",
        "season",
        records.alias("_lines"),
        row_number().over(window).alias("_place"),
    )
    return numbered.where("_place = 1").selectExpr(
        "_match", "season", "sort_array(_lines) AS _lines"
    )


def _get_names_per_side(modern: DataFrame, advanced: DataFrame) -> list[DataFrame]:
    """Materialize the ids, names and join keys of both sides, excluding rows with a null name."""
    has_name = "player_name IS NOT NULL"
    return run_concurrently(
        modern.sparkSession,
        lambda: materialize(
            modern.where(has_name).selectExpr(
                *_NAME_JOIN_KEYS, "player_id", "player_name"
            )
        ),
        lambda: materialize(
            advanced.where(has_name).selectExpr(
                *_NAME_JOIN_KEYS, "slug", "player_name AS advanced_name"
            )
        ),
    )
