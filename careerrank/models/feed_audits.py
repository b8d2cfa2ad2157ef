"""Data quality checks on the raw feeds, before any downstream transformation."""

from datetime import datetime

from pyspark.sql import DataFrame

from careerrank.config import Calendar
from careerrank.functions.literals import literal
from careerrank.functions.seasons import in_seasons, pulled_before, utc_date
from careerrank.models.conform import prefer_combined_row
from careerrank.operators.joins import aggregate, lookup
from careerrank.sources.schemas import Feed

# 2^14 hashes per sketch: exact up to 16,384 values, and a standard error of 0.8% beyond.
SKETCH_BITS = 14


def feed_quality(
    pulls: DataFrame, feed: Feed, calendar: Calendar, first_load_end: datetime
) -> DataFrame:
    """Count a feed's current, duplicate and superseded rows per season, plus late keys and missing teams."""
    missing_team_condition = f"{feed.team_column} IS NULL"
    if "is_combined_totals" in feed.columns:
        missing_team_condition += " AND NOT is_combined_totals"
    version_stats = aggregate(
        pulls,
        [*feed.key, "pulled_at"],
        deliveries="count(*)",
        teamless=f"count_if({missing_team_condition})",
    )
    key_stats = aggregate(
        version_stats,
        feed.key,
        deliveries="sum(deliveries)",
        teamless="sum(teamless)",
        versions="count(*)",
        on_time=f"any({pulled_before(first_load_end)})",
    )
    season_stats = aggregate(
        key_stats,
        ["season"],
        row_count="sum(deliveries)",
        current_rows="count(*)",
        copies="sum(deliveries - versions)",
        superseded="sum(versions - 1)",
        late_keys="count_if(NOT on_time)",
        teamless_rows="sum(teamless)",
    )
    is_expected_season = in_seasons(calendar.seasons(feed.era))
    return season_stats.selectExpr(
        f"{literal(feed.name)} AS feed", "*", f"{is_expected_season} AS expected"
    )


def combined_line_reconciliation(lines: DataFrame) -> DataFrame:
    """Reconcile each traded player's combined season totals against the sum of the current team lines."""
    season_totals = aggregate(
        lines,
        ["slug", "season"],
        team_lines="count_if(NOT is_combined_totals)",
        team_games="sum(games_played) FILTER (WHERE NOT is_combined_totals)",
        team_minutes="sum(minutes_played) FILTER (WHERE NOT is_combined_totals)",
        combined_games="max(games_played) FILTER (WHERE is_combined_totals)",
        combined_minutes="max(minutes_played) FILTER (WHERE is_combined_totals)",
        has_combined="any(is_combined_totals)",
    )
    return season_totals.where("has_combined OR team_lines > 1").selectExpr(
        "* EXCEPT (has_combined)",
        """CASE WHEN NOT has_combined THEN 'no_combined_line'
                WHEN team_lines = 0 THEN 'no_team_lines'
                WHEN team_games + team_minutes + combined_games + combined_minutes IS NULL THEN 'incomplete'
                WHEN team_games != combined_games OR team_minutes != combined_minutes THEN 'mismatch'
                ELSE 'ok' END AS status""",
    )


def lost_namesakes(lines: DataFrame) -> DataFrame:
    """Find players whose current lines are dropped because another slug has the same name that season."""
    deduplicated = prefer_combined_row(lines).selectExpr(
        "name", "season", "slug AS kept_slug"
    )
    dropped = lookup(lines, deduplicated, ["name", "season"]).where("slug != kept_slug")
    return aggregate(
        dropped, ["slug", "season", "name", "kept_slug"], dropped_lines="count(*)"
    )


def distinct_players(
    pulls: DataFrame, feed: Feed, id_column: str, name_column: str
) -> DataFrame:
    """Estimate a feed's distinct ids and names, per season and overall (the row with a NULL season).

    Each row is sketched once, and the per-season sketches are merged for the overall row. A theta
    sketch keeps the smallest hashes, so row order and duplicates do not affect the estimates.
    """
    columns_by_kind = {"ids": id_column, "names": name_column}
    sketch_exprs = {
        kind: f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        for kind, column in columns_by_kind.items()
    }
    season_sketches = aggregate(pulls, ["season"], row_count="count(*)", **sketch_exprs)
    estimates = aggregate(
        season_sketches.selectExpr(
            "explode(array(season, NULL)) AS season", "* EXCEPT (season)"
        ),
        ["season"],
        row_count="sum(row_count)",
        **{
            f"distinct_{kind}": f"theta_sketch_estimate(theta_union_agg({kind}, {SKETCH_BITS}))"
            for kind in columns_by_kind
        },
    )
    return estimates.selectExpr(f"{literal(feed.name)} AS feed", "*")


def count_line_deliveries(pulls: DataFrame, feed: Feed) -> DataFrame:
    """Count how often each version of each key was ``delivered``, and add its UTC pull date."""
    version_counts = aggregate(pulls, [*feed.key, "pulled_at"], delivered="count(*)")
    return version_counts.selectExpr("*", f"{utc_date('pulled_at')} AS pull_day")


def daily_arrivals(deliveries: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_line_deliveries`` by pull day and season."""
    return aggregate(
        deliveries,
        ["pull_day", "season"],
        delivered="sum(delivered)",
        distinct_lines="count(*)",
        first_pull="min(pulled_at)",
        last_pull="max(pulled_at)",
    )
