"""SQL expressions for seasons and pull timestamps. Labels such as ``1999-00`` sort chronologically as strings."""

from collections.abc import Sequence
from datetime import datetime

from careerrank.functions.literals import literal, literal_list


def start_year(season: str) -> str:
    return f"try_cast(left({season}, 4) AS int)"


def end_year(season: str) -> str:
    return f"({start_year(season)} + 1)"


def in_seasons(seasons: Sequence[str]) -> str:
    return f"season IN ({literal_list(seasons)})" if seasons else "false"


def before_season(season: str) -> str:
    return f"season < {literal(season)}"


def from_season(season: str) -> str:
    return f"season >= {literal(season)}"


def pulled_before(cutoff: datetime) -> str:
    return f"pulled_at < TIMESTAMP {literal(cutoff.isoformat())}"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
