"""Normalize the raw tables of both eras to a common schema: shared column names, fixed decimals, string keys."""

from pyspark.sql import DataFrame

from careerrank.functions.numbers import to_decimal
from careerrank.functions.text import name_key
from careerrank.models.conform import MODERN_PLAYER_COLUMNS, STINT_COUNTS
from careerrank.operators.joins import union_all

RATES = tuple(STINT_COUNTS)

# Staged metric name -> (raw column, decimal precision, decimal scale).
ADVANCED_METRICS = {
    "per": ("player_efficiency_rating", 6, 2),
    "ts_pct": ("true_shooting_percentage", 5, 3),
    "usg_pct": ("usage_percentage", 6, 3),
    "ows": ("offensive_win_shares", 6, 2),
    "dws": ("defensive_win_shares", 6, 2),
    "win_shares": ("win_shares", 6, 2),
    "ws_per_48": ("win_shares_per_48_minutes", 6, 3),
    "obpm": ("offensive_box_plus_minus", 6, 2),
    "dbpm": ("defensive_box_plus_minus", 6, 2),
    "bpm": ("box_plus_minus", 6, 2),
    "vorp": ("value_over_replacement_player", 6, 2),
}


def name_keys(*name_dfs: DataFrame) -> DataFrame:
    """Return each distinct non-null ``name`` in the single-column inputs, with its ``name_key``."""
    names = union_all(df.toDF("name") for df in name_dfs).dropna().distinct()
    return names.selectExpr("name", f"{name_key('name')} AS name_key")


def apply_overrides(
    df: DataFrame, key: str, column: str, overrides: DataFrame
) -> DataFrame:
    """Replace ``column`` for the keys in ``overrides``, which must have one value per key."""
    select_exprs = [
        f"coalesce(_fix, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return df.join(overrides.toDF(key, "_fix"), key, "left").selectExpr(*select_exprs)


def stage_modern_totals(raw: DataFrame, name_overrides: DataFrame) -> DataFrame:
    """Stage modern season totals, correcting known bad names before deriving the name key."""
    corrected = apply_overrides(
        raw,
        "player_id",
        "player_name",
        name_overrides.select("player_id", "corrected_name"),
    )
    return corrected.selectExpr(
        "player_id",
        *_name_and_key("player_name"),
        "season",
        "team_id",
        "gp AS games_played",
        *(
            f"{to_decimal(source, 5, 1)} AS {rate}"
            for source, rate in zip(MODERN_PLAYER_COLUMNS, RATES)
        ),
    )


def stage_legacy_totals(raw: DataFrame) -> DataFrame:
    """Stage legacy season totals in the modern column layout, using the slug as the player id."""
    return raw.selectExpr(
        "slug AS player_id",
        *_name_and_key("name"),
        "season",
        "team AS team_name",
        "try_cast(games_played AS int) AS games_played",
        *(f"{to_decimal(rate, 5, 1)} AS {rate}" for rate in RATES),
    )


def stage_advanced(raw: DataFrame) -> DataFrame:
    """Cast advanced metrics to decimals and rename them to their abbreviations."""
    return raw.selectExpr(
        "slug",
        *_name_and_key("name"),
        *("season", "team", "positions", "age", "games_played", "minutes_played"),
        *(
            f"{to_decimal(*spec)} AS {metric}"
            for metric, spec in ADVANCED_METRICS.items()
        ),
    )


def stage_standings(raw: DataFrame) -> DataFrame:
    """Stage either era's standings, keyed by ``team_id`` or ``team_name``, with ``win_pct`` cast to a decimal."""
    records = raw.withColumnRenamed("team", "team_name")
    return records.selectExpr(
        "* EXCEPT (win_pct)", f"{to_decimal('win_pct', 5, 3)} AS win_pct"
    )


def stage_crosswalk(raw: DataFrame) -> DataFrame:
    """Stage the crosswalk with both ids as strings. Low-probability and duplicate matches are retained."""
    return raw.selectExpr(
        "old_player_id",
        "string(modern_player_id) AS modern_player_id",
        f"{to_decimal('match_probability', 6, 5)} AS match_probability",
        "manually_reviewed",
    )


def union_totals(modern: DataFrame, legacy: DataFrame) -> DataFrame:
    """The staged player seasons of both eras. Someone who played in both still has two ids."""

    def with_string_keys(staged: DataFrame, team_col: str) -> DataFrame:
        return staged.selectExpr(
            "string(player_id) AS player_id",
            *("player_name", "player_name_key", "season"),
            f"string({team_col}) AS team_key",
            *("games_played", *RATES),
        )

    return with_string_keys(modern, "team_id").union(
        with_string_keys(legacy, "team_name")
    )


def union_standings(raw_modern: DataFrame, raw_legacy: DataFrame) -> DataFrame:
    """Stage and union the standings of both eras."""
    return union_all(
        stage_standings(raw).selectExpr(
            f"string({team_col}) AS team_key", f"* EXCEPT ({team_col})"
        )
        for raw, team_col in ((raw_modern, "team_id"), (raw_legacy, "team_name"))
    )


def _name_and_key(name_col: str) -> list[str]:
    return [f"{name_col} AS player_name", f"{name_key(name_col)} AS player_name_key"]
