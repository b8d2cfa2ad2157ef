"""Schemas and keys for all tables read from storage."""

from dataclasses import dataclass

from careerrank.config import Era


@dataclass(frozen=True)
class Table:
    """A table definition. ``schema`` is DDL with ``", "`` between columns, and ``key`` identifies a row.

    Partitioning costs a shuffle on every write, so only incrementally updated tables are partitioned.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True, kw_only=True)
class Feed(Table):
    """A table holding every delivery of a provider's extract, with one version per key and ``pulled_at``."""

    era: Era
    team_column: str


MODERN_PLAYER_FEED = Feed(
    "modern_player_feed",
    "player_id bigint, player_name string, season string, team_id bigint, team_abbreviation string, "
    "age int, gp int, mins double, pts double, reb double, ast double, stl double, blk double, "
    "tov double, pulled_at timestamp",
    key=("player_id", "season"),
    era=Era.MODERN,
    team_column="team_id",
)
MODERN_STANDINGS_FEED = Feed(
    "modern_standings_feed",
    "teamid bigint, season string, teamcity string, teamname string, conference string, wins int, "
    "losses int, winpct double, pulled_at timestamp",
    key=("teamid", "season"),
    era=Era.MODERN,
    team_column="teamid",
)
LEGACY_STINT_FEED = Feed(
    "legacy_stint_feed",
    "slug string, name string, season string, team string, age int, games_played int, "
    "minutes_played int, points int, offensive_rebounds int, defensive_rebounds int, assists int, "
    "steals int, blocks int, turnovers int, pulled_at timestamp",
    key=("slug", "season", "team"),
    era=Era.LEGACY,
    team_column="team",
)
LEGACY_STANDINGS_FEED = Feed(
    "legacy_standings_feed",
    "team string, season string, wins int, losses int, pulled_at timestamp",
    key=("team", "season"),
    era=Era.LEGACY,
    team_column="team",
)
_ADVANCED_MEASURES = (
    "age int, games_played int, minutes_played int, player_efficiency_rating double, "
    "true_shooting_percentage double, usage_percentage double, offensive_win_shares double, "
    "defensive_win_shares double, win_shares double, win_shares_per_48_minutes double, "
    "offensive_box_plus_minus double, defensive_box_plus_minus double, box_plus_minus double, "
    "value_over_replacement_player double"
)
ADVANCED_FEED = Feed(
    "advanced_feed",
    f"slug string, name string, season string, team string, positions array<string>, {_ADVANCED_MEASURES}, "
    "is_combined_totals boolean, pulled_at timestamp",
    key=("slug", "season", "team", "is_combined_totals"),
    era=Era.BOTH,
    team_column="team",
)
FEEDS = (
    MODERN_PLAYER_FEED,
    MODERN_STANDINGS_FEED,
    LEGACY_STINT_FEED,
    LEGACY_STANDINGS_FEED,
    ADVANCED_FEED,
)

NAME_FIXES = Table("name_fixes", "player_id bigint, corrected_name string")
LINK_REVIEWS = Table(
    "link_reviews",
    "review_id bigint, old_player_id string, modern_player_id bigint, name_old string, verdict string, "
    "remark string, reviewed_at timestamp",
)
SAVED_DESCRIPTIONS = Table("saved_descriptions", "player_id string, description string")
DESCRIPTION_DRAFTS = Table(
    "description_drafts", "draft_id bigint, player_id string, description string"
)
WEIGHT_MIXES = Table("weight_mixes", "mix_id bigint, query_string string")
SITE_REQUESTS = Table(
    "site_requests",
    "request_id bigint, requested_at timestamp, kind string, mix_id bigint, player_id string, "
    "opponent_id string, search_term string",
    key=("request_id",),
)
WATCH_NAMES = Table("watch_names", "player_name string")
FALLBACK_CSV_LINES = Table(
    "fallback_csv_lines", "line_id bigint, file_name string, line_text string"
)

_MODERN_MEASURES = (
    "gp int, mp_pg double, pts_pg double, reb_pg double, ast_pg double, stl_pg double, blk_pg double, "
    "tov_pg double"
)
RAW_MODERN_TOTALS = Table(
    "raw_player_season_totals",
    f"player_id bigint, player_name string, season string, team_id bigint, {_MODERN_MEASURES}, "
    "pulled_at timestamp",
    key=("player_id", "season"),
    partition="season",
)
RAW_MODERN_STANDINGS = Table(
    "raw_team_season_records",
    "team_id bigint, season string, wins int, losses int, win_pct double",
    key=("team_id", "season"),
)
RAW_LEGACY_TOTALS = Table(
    "raw_player_basic_totals_old",
    "slug string, name string, season string, team string, games_played bigint, min_per_game double, "
    "pts_per_game double, reb_per_game double, ast_per_game double, stl_per_game double, "
    "blk_per_game double, tov_per_game double",
    key=("slug", "season"),
    partition="season",
)
RAW_LEGACY_STANDINGS = Table(
    "raw_team_standings_old",
    "team string, season string, wins int, losses int, win_pct double",
    key=("team", "season"),
)
RAW_ADVANCED_STATS = Table(
    "raw_player_advanced_stats",
    f"slug string, name string, season string, team string, positions string, {_ADVANCED_MEASURES}",
    key=("name", "season"),
    partition="season",
)
CURRENT_STINTS = Table(
    "current_legacy_stints",
    LEGACY_STINT_FEED.schema,
    LEGACY_STINT_FEED.key,
    partition="season",
)

FALLBACK_RECORD = Table(
    "fallback_record",
    f"player_id bigint, player_name string, season string, team_id string, {_MODERN_MEASURES}",
)
FALLBACK_TOTALS = Table(
    "fallback_season_totals", f"file_name string, {FALLBACK_RECORD.schema}"
)
FALLBACK_QUARANTINE = Table(
    "fallback_quarantine", "file_name string, line_text string, problem string"
)

CROSSWALK = Table(
    "player_career_crosswalk",
    "old_player_id string, modern_player_id bigint, name_old string, name_modern string, year_old int, "
    "year_modern int, match_probability double, manually_reviewed boolean",
    key=("old_player_id", "modern_player_id", "name_old", "name_modern"),
)
DOUBTFUL_LINKS = Table("doubtful_links", CROSSWALK.schema)

_FOUR_SCORES = "peak_z double, winning_z double, era_score double, longevity_z double"
SEASON_FACT = Table(
    "season_fact",
    f"player_id string, player_name string, season string, canonical_player_id string, {_FOUR_SCORES}",
)
OWN_SEASON_SCORES = Table(
    "own_season_scores",
    "player_id string, player_name string, season string, games_played int, min_per_game decimal(5,1), "
    "bpm decimal(6,2), ts_pct decimal(5,3), peak_z double, winning_z double",
    partition="season",
)
SEASON_EXPORT = Table(
    "season_scores",
    f"player_id string, player_name string, season string, {_FOUR_SCORES}",
)
CAREER_PROFILES = Table(
    "career_profiles",
    "player_id string, player_name string, prime_span_start string, prime_span_end string, "
    f"prime_season_count bigint, {_FOUR_SCORES}",
)
CAREER_EXPORT = Table("career_scores", CAREER_PROFILES.schema)
DESCRIPTION_ATTEMPTS = Table(
    "description_attempts",
    f"{CAREER_PROFILES.schema}, description string, error string, revision int, run int, outcome string",
    partition="outcome",
)

PEAK_SCORES = Table(
    "peak_scores",
    "player_id string, player_name string, season string, ws_per_48 decimal(6,3), peak_z double",
    partition="season",
)
STREAMED_LINES = Table(
    "streamed_advanced_lines",
    "slug string, name string, season string, team string, games_played int, win_shares_per_48_minutes double, "
    "is_combined_totals boolean, pulled_at timestamp",
    key=ADVANCED_FEED.key,
    partition="season",
)
LINE_DELIVERIES = Table(
    "advanced_line_deliveries",
    "slug string, season string, team string, is_combined_totals boolean, pulled_at timestamp, delivered bigint, "
    "last_batch bigint, pull_day date",
    key=(*ADVANCED_FEED.key, "pulled_at"),
    partition="pull_day",
)
FEED_ARRIVALS = Table(
    "feed_arrivals",
    "pull_day date, season string, delivered bigint, distinct_lines bigint, first_pull timestamp, "
    "last_pull timestamp, pull_month string",
    key=("pull_day", "season"),
    partition="pull_month",
)
DETAIL_ANSWERS = Table(
    "detail_answers",
    "request_id bigint, requested_at timestamp, player_id string, player_name string, span_label string, "
    f"composite double, {_FOUR_SCORES}, description string",
)
