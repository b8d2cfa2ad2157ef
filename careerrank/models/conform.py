"""Conform provider feeds to the raw table schemas, keeping the latest record for each key."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from careerrank.config import Calendar
from careerrank.functions.numbers import nan_to_null
from careerrank.functions.seasons import in_seasons
from careerrank.operators.joins import aggregate
from careerrank.operators.keep import first_per_key
from careerrank.operators.rivals import merge_duplicates, deduplicate_by_rules
from careerrank.sources import schemas
from careerrank.sources.schemas import Feed, Table

# Raw table column names mapped to the modern provider's column names.
MODERN_PLAYER_COLUMNS = {
    "mp_pg": "mins",
    "pts_pg": "pts",
    "reb_pg": "reb",
    "ast_pg": "ast",
    "stl_pg": "stl",
    "blk_pg": "blk",
    "tov_pg": "tov",
}
MODERN_STANDINGS_COLUMNS = {"team_id": "teamid", "win_pct": "winpct"}

# Legacy per-game rates mapped to the stint counts they are derived from.
STINT_COUNTS = {
    "min_per_game": "minutes_played",
    "pts_per_game": "points",
    "reb_per_game": "bigint(offensive_rebounds) + defensive_rebounds",
    "ast_per_game": "assists",
    "stl_per_game": "steals",
    "blk_per_game": "blocks",
    "tov_per_game": "turnovers",
}
_SEASON_SUMS = {"games": "games_played"} | {
    f"{rate}_sum": count for rate, count in STINT_COUNTS.items()
}


def filter_expected_seasons(
    rows: DataFrame, feed: Feed, calendar: Calendar
) -> DataFrame:
    """Filter rows to the seasons sourced from this feed."""
    return rows.where(in_seasons(calendar.seasons(feed.era)))


def current_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the entire most recently pulled row for each key, dropping exact duplicates."""
    return first_per_key(rows, feed.key, [desc("pulled_at")])


def deduplicate_pulls(
    pulls: DataFrame, feed: Feed, partition: str | None = None
) -> DataFrame:
    """Apply ``current_rows`` to stored pulls, shuffling only the keys that were pulled more than once."""
    return deduplicate_by_rules(
        pulls, {feed.key: partial(current_rows, feed=feed)}, partition
    )


def conform_columns(rows: DataFrame, table: Table, **source_exprs: str) -> DataFrame:
    """Select each column of ``table`` from ``source_exprs``, or else by name, converting NaN to NULL."""

    def conform_column(column: str, data_type: str) -> str:
        source = source_exprs.get(column, column)
        return f"{nan_to_null(source) if data_type == 'double' else source} AS {column}"

    return rows.selectExpr(
        *(
            conform_column(column, data_type)
            for column, data_type in table.types.items()
        )
    )


def modern_totals(pulls: DataFrame, partition: str | None = None) -> DataFrame:
    """Return one row of per-game stats per modern player and season."""
    current = deduplicate_pulls(pulls, schemas.MODERN_PLAYER_FEED, partition)
    return conform_columns(current, schemas.RAW_MODERN_TOTALS, **MODERN_PLAYER_COLUMNS)


def modern_standings(pulls: DataFrame) -> DataFrame:
    """Return one row per modern team and season, with the provider's winning percentage."""
    current = current_rows(pulls, schemas.MODERN_STANDINGS_FEED)
    return conform_columns(
        current, schemas.RAW_MODERN_STANDINGS, **MODERN_STANDINGS_COLUMNS
    )


def legacy_standings(pulls: DataFrame) -> DataFrame:
    """Return one row per legacy team and season, with a derived winning percentage."""
    current = current_rows(pulls, schemas.LEGACY_STANDINGS_FEED)
    return conform_columns(
        current,
        schemas.RAW_LEGACY_STANDINGS,
        win_pct="try_divide(wins, bigint(wins) + losses)",
    )


def legacy_totals(pulls: DataFrame, partition: str | None = None) -> DataFrame:
    """Return one row of per-game stats per legacy player and season.

    Only player seasons with multiple stints or pulls are shuffled. A single shuffle covers the
    deduplication, the rollup and the write.
    """
    key = schemas.RAW_LEGACY_TOTALS.key

    def deduplicate_and_rollup(stints: DataFrame) -> DataFrame:
        repartitioned = (
            stints.repartitionByRange(partition, *key)
            if partition
            else stints.repartition(*key)
        )
        return rollup_stints(current_rows(repartitioned, schemas.LEGACY_STINT_FEED))

    return merge_duplicates(
        pulls, key, deduplicate_and_rollup, _rollup_single_stints, partition
    )


def rollup_stints(stints: DataFrame) -> DataFrame:
    """Aggregate stints into per-game rates per player and season, keeping the team with the most games."""
    most_games_first = (
        "struct(games_played IS NULL, -bigint(games_played), team IS NULL, team)"
    )
    sums = aggregate(
        stints,
        schemas.RAW_LEGACY_TOTALS.key,
        main_stint=f"min_by(struct(name, team), {most_games_first})",
        **{name: f"coalesce(sum({count}), 0)" for name, count in _SEASON_SUMS.items()},
    )
    return _to_per_game_rates(sums.select("*", "main_stint.*"))


def _rollup_single_stints(stints: DataFrame) -> DataFrame:
    """Compute the ``rollup_stints`` result for single-stint seasons, without aggregating."""
    sums = (
        f"coalesce(bigint({count}), 0) AS {name}"
        for name, count in _SEASON_SUMS.items()
    )
    return _to_per_game_rates(stints.selectExpr("*", *sums))


def _to_per_game_rates(sums: DataFrame) -> DataFrame:
    rates = {rate: f"try_divide({rate}_sum, games)" for rate in STINT_COUNTS}
    return conform_columns(
        sums, schemas.RAW_LEGACY_TOTALS, games_played="games", **rates
    )


def advanced_line_priority() -> list[Column]:
    """Return the sort order for deduplicating advanced stats: a traded player's combined row, then most games."""
    return [
        desc("is_combined_totals"),
        desc("games_played"),
        asc("slug"),
        asc_nulls_last("team"),
    ]


def prefer_combined_row(lines: DataFrame, person: str = "name") -> DataFrame:
    """Deduplicate current advanced stats to one row per ``person`` and season.

    The default key is the name because the modern provider is joined by name, even though this drops
    other players with the same name.
    """
    return first_per_key(lines, [person, "season"], advanced_line_priority())


def advanced_stats(pulls: DataFrame, partition: str | None = None) -> DataFrame:
    """Return one row of advanced metrics per name and season, with positions as a comma-separated string."""
    feed = schemas.ADVANCED_FEED
    dedup_rules = {
        feed.key: partial(current_rows, feed=feed),
        schemas.RAW_ADVANCED_STATS.key: prefer_combined_row,
    }
    deduplicated = deduplicate_by_rules(pulls, dedup_rules, partition)
    positions = "IF(array_max(positions) IS NULL, NULL, array_join(positions, ','))"
    return conform_columns(
        deduplicated, schemas.RAW_ADVANCED_STATS, positions=positions
    )


@dataclass(frozen=True)
class LoadSpec:
    """Defines how a feed is loaded into its raw table.

    A raw row aggregated from several feed rows cannot be recomputed without them, so they are stored in ``parts``.
    For a partitioned table, ``conform`` also takes the partition column of the upcoming write.
    """

    feed: Feed
    table: Table
    conform: Callable[..., DataFrame]
    parts: Table | None = None

    def rows(self, pulls: DataFrame, calendar: Calendar) -> DataFrame:
        return self.conform(filter_expected_seasons(pulls, self.feed, calendar))

    def contents(self, pulls: DataFrame, calendar: Calendar) -> dict[Table, DataFrame]:
        """Return a DataFrame for each target table, partitioned so that writing it needs no further shuffle."""
        pulls = filter_expected_seasons(pulls, self.feed, calendar)
        partition = self.table.partition
        parts = (
            {self.parts: deduplicate_pulls(pulls, self.feed, self.parts.partition)}
            if self.parts
            else {}
        )
        return parts | {
            self.table: (
                self.conform(pulls, partition) if partition else self.conform(pulls)
            )
        }


MODERN_TOTALS = LoadSpec(
    schemas.MODERN_PLAYER_FEED, schemas.RAW_MODERN_TOTALS, modern_totals
)
MODERN_STANDINGS = LoadSpec(
    schemas.MODERN_STANDINGS_FEED, schemas.RAW_MODERN_STANDINGS, modern_standings
)
LEGACY_TOTALS = LoadSpec(
    schemas.LEGACY_STINT_FEED,
    schemas.RAW_LEGACY_TOTALS,
    legacy_totals,
    schemas.CURRENT_STINTS,
)
LEGACY_STANDINGS = LoadSpec(
    schemas.LEGACY_STANDINGS_FEED, schemas.RAW_LEGACY_STANDINGS, legacy_standings
)
ADVANCED_STATS = LoadSpec(
    schemas.ADVANCED_FEED, schemas.RAW_ADVANCED_STATS, advanced_stats
)
LEGACY_LOADS = (LEGACY_TOTALS, LEGACY_STANDINGS)
LOADS = (MODERN_TOTALS, MODERN_STANDINGS, *LEGACY_LOADS, ADVANCED_STATS)
