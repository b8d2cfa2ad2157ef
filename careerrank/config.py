"""Immutable configuration for scoring, record linkage and ranking."""

from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from enum import Enum

SEASON_SCORES = ("peak_z", "winning_z", "era_score")
CAREER_SCORES = (*SEASON_SCORES, "longevity_z")


def season_label(start_year: int) -> str:
    """Return the season label for a start year, e.g. ``1999-00`` for 1999."""
    return f"{start_year}-{(start_year + 1) % 100:02d}"


class Era(Enum):
    """The range of seasons that a feed is expected to cover."""

    LEGACY = "legacy"
    MODERN = "modern"
    BOTH = "both"


@dataclass(frozen=True)
class Calendar:
    """The covered seasons by start year. The provider changes at ``first_modern_year``."""

    first_year: int = 1973
    first_modern_year: int = 1996
    last_year: int = 2025

    def seasons(self, era: Era = Era.BOTH) -> list[str]:
        first_year = self.first_modern_year if era is Era.MODERN else self.first_year
        last_year = self.first_modern_year - 1 if era is Era.LEGACY else self.last_year
        return [season_label(year) for year in range(first_year, last_year + 1)]

    @property
    def first_season(self) -> str:
        return season_label(self.first_year)

    @property
    def first_modern_season(self) -> str:
        return season_label(self.first_modern_year)

    @property
    def last_season(self) -> str:
        return season_label(self.last_year)


@dataclass(frozen=True)
class Weights:
    """Relative weights of the career scores. Only the proportions matter."""

    peak: float = 35.0
    winning: float = 30.0
    era: float = 20.0
    longevity: float = 15.0

    def by_score(self) -> dict[str, float]:
        """Return the weights keyed by score column, clamping negative values to 0."""
        return {
            score: max(float(weight), 0.0)
            for score, weight in zip(CAREER_SCORES, astuple(self))
        }


@dataclass(frozen=True)
class GapLevel:
    """A year-gap comparison level with its probability among matches (m) and non-matches (u)."""

    label: str
    max_years: int | None
    m: float
    u: float


@dataclass(frozen=True)
class LinkModel:
    """Fellegi-Sunter parameters for linking player records across providers."""

    last_seen_since: str = "1992-93"
    first_seen_until: str = "2000-01"
    prior: float = 0.6
    name_m: float = 0.95
    gap_levels: tuple[GapLevel, ...] = (
        GapLevel("0-1", 1, m=0.85, u=0.3),
        GapLevel("2-3", 3, m=0.002, u=0.3),
        GapLevel("4+", None, m=0.0003, u=0.4),
    )
    confident_from: float = 0.95
    doubtful_below: float = 0.80


@dataclass(frozen=True)
class Settings:
    """Configuration for a full build.

    A season needs at least ``minutes_floor`` minutes for a peak or era score, and a peak score of at least
    ``prime_threshold`` to count as prime. Seasons outside the calendar are scored against a baseline of seasons
    with at least ``baseline_games`` games. Pulls at or after ``first_load_end`` count as late-arriving.
    """

    calendar: Calendar = Calendar()
    weights: Weights = Weights()
    linking: LinkModel = LinkModel()
    minutes_floor: int = 500
    prime_threshold: float = 1.0
    baseline_games: int = 20
    first_load_end: datetime = datetime(2026, 9, 1, tzinfo=UTC)


DEFAULTS = Settings()
