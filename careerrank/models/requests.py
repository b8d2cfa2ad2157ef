"""Process user requests in bulk against the career profiles. Searches also accept a persisted n-gram index."""

from pyspark.sql import DataFrame

from careerrank.config import CAREER_SCORES, Weights
from careerrank.functions.literals import literal
from careerrank.functions.text import normalize_search_text, trim_whitespace
from careerrank.models.mixes import WEIGHT_COLUMNS, row_composite, with_weights
from careerrank.models.ranking import (
    BOARD_COLUMNS,
    BOARD_SIZE,
    descending,
    term_leaderboards,
)
from careerrank.operators.containment import substring_join
from careerrank.operators.gram_index import GramIndex
from careerrank.operators.joins import lookup
from careerrank.operators.keep import top_per_key
from careerrank.operators.numbering import number_rows
from careerrank.sources.scratch import materialize

OPPONENT_SUGGESTIONS = 8
SEARCH_TEXT = "search_text"
TERM_EXPR = f"{trim_whitespace(normalize_search_text('search_term'))} AS term"

_SPAN_LABEL = (
    "concat('Prime: ', prime_span_start, ' – ', prime_span_end, "
    "' (', prime_season_count, IF(prime_season_count = 1, ' season)', ' seasons)'))"
)


def get_requests_by_kind(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return deduplicated requests of one kind, with their id and the given columns. Supports streaming input."""
    return (
        requests.where(f"kind = {literal(kind)}")
        .selectExpr("request_id", *columns)
        .distinct()
    )


def search_leaderboards(
    requests: DataFrame,
    profiles: DataFrame | GramIndex,
    mixes: DataFrame,
    defaults: Weights,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """For each search, return the top careers whose name contains the term. Identical searches are computed once."""
    searches = with_weights(
        get_requests_by_kind(requests, "search", "mix_id", "search_term"),
        mixes,
        defaults,
    )
    searches = materialize(
        searches.selectExpr("request_id", TERM_EXPR, *WEIGHT_COLUMNS)
    )
    boards = term_leaderboards(
        materialize(_name_matches(profiles, searches, *CAREER_SCORES)), searches, size
    )
    return lookup(searches, boards, ["term", *WEIGHT_COLUMNS], "inner").selectExpr(
        "request_id", *BOARD_COLUMNS
    )


def opponent_search(
    requests: DataFrame,
    profiles: DataFrame | GramIndex,
    size: int = OPPONENT_SUGGESTIONS,
) -> DataFrame:
    """Return autocomplete suggestions for opponents by peak score, excluding the user's selected player.

    Each term is ranked once, with one extra match in case the selected player is among the results.
    """
    searches = get_requests_by_kind(requests, "opponent", "player_id", "search_term")
    searches = materialize(
        searches.selectExpr("request_id", "player_id AS picked_id", TERM_EXPR).where(
            "term != ''"
        )
    )
    top_matches = top_per_key(
        _name_matches(profiles, searches, "peak_z"),
        ["term"],
        [descending("peak_z"), "player_id"],
        size + 1,
        "term_rank",
    )
    opponents = lookup(searches, top_matches, ["term"], "inner").where(
        "NOT player_id <=> picked_id"
    )
    return top_per_key(opponents, ["request_id"], ["term_rank"], size).selectExpr(
        "request_id",
        "rank",
        "player_id AS opponent_id",
        "player_name AS opponent_name",
        "peak_z",
    )


def career_details(
    requests: DataFrame,
    profiles: DataFrame,
    descriptions: DataFrame,
    mixes: DataFrame,
    defaults: Weights,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Return scores, span label and description per detail request. ``carry`` lists pass-through request columns."""
    detail_requests = with_weights(
        get_requests_by_kind(requests, "detail", "mix_id", "player_id", *carry),
        mixes,
        defaults,
    )
    enriched_profiles = profiles.join(
        descriptions.selectExpr("player_id", "description"), "player_id", "left"
    )
    return lookup(
        detail_requests, enriched_profiles, ["player_id"], "inner"
    ).selectExpr(
        *("request_id", *carry, "player_id", "player_name"),
        f"{_SPAN_LABEL} AS span_label",
        f"{row_composite()} AS composite",
        *CAREER_SCORES,
        "nullif(description, '') AS description",
    )


def head_to_head(
    requests: DataFrame, profiles: DataFrame, mixes: DataFrame, defaults: Weights
) -> DataFrame:
    """Compare two different careers per request, returning one row for the composite and one for each score."""
    compare_requests = get_requests_by_kind(
        requests, "compare", "mix_id", "player_id", "opponent_id"
    ).where("player_id != opponent_id")
    comparisons = with_weights(compare_requests, mixes, defaults)
    for side in ("player", "opponent"):
        side_profiles = profiles.selectExpr(
            f"player_id AS {side}_id",
            f"player_name AS {side}_name",
            f"concat(prime_span_start, ' to ', prime_span_end) AS {side}_span",
            *(f"{score} AS {side}_{score}" for score in CAREER_SCORES),
        )
        comparisons = lookup(comparisons, side_profiles, [f"{side}_id"], "inner")
    stack_rows = [
        f"'composite', {row_composite('player_')}, {row_composite('opponent_')}",
        *(f"'{score}', player_{score}, opponent_{score}" for score in CAREER_SCORES),
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (dimension, player_value, opponent_value)"
    return comparisons.selectExpr("*", unpivot_expr).selectExpr(
        "request_id",
        "dimension",
        *(
            f"{side}_{field}"
            for side in ("player", "opponent")
            for field in ("id", "name", "span", "value")
        ),
    )


def random_careers(
    requests: DataFrame, profiles: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample one career uniformly for each surprise request. Deterministic for a given seed and request id."""
    indexed_profiles = number_rows(
        profiles.selectExpr("player_id", "player_name"), ["player_id"], "ticket"
    )
    index_expr = f"pmod(xxhash64({seed:d}L, request_id), {max(indexed_profiles.count(), 1)}) + 1 AS ticket"
    indexed_requests = get_requests_by_kind(requests, "surprise").selectExpr(
        "request_id", index_expr
    )
    return lookup(indexed_requests, indexed_profiles, ["ticket"], "inner").drop(
        "ticket"
    )


def with_search_text(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "*", f"{normalize_search_text('player_name')} AS {SEARCH_TEXT}"
    )


def _name_matches(
    profiles: DataFrame | GramIndex, searches: DataFrame, *scores: str
) -> DataFrame:
    """Return one row per career and distinct search ``term`` that its name contains."""
    terms = searches.selectExpr("term").distinct()
    if isinstance(profiles, GramIndex):
        matches = profiles.matches(terms)
    else:
        matches = substring_join(with_search_text(profiles), SEARCH_TEXT, terms)
    return matches.select("player_id", "player_name", *scores, "term")
