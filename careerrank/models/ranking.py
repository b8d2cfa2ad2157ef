"""Rank career profiles by the weighted mean of their four scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from careerrank.config import CAREER_SCORES, Weights
from careerrank.functions.literals import literal
from careerrank.functions.numbers import rounded_sort_key
from careerrank.functions.scores import weighted_mean
from careerrank.functions.text import normalize_search_text, trim_whitespace
from careerrank.models.mixes import WEIGHT_COLUMNS, row_composite
from careerrank.operators.dominance import skyband
from careerrank.operators.joins import (
    aggregate,
    lookup,
    shared_key_counts,
    repartition_for_fanout,
    tiled_join,
    cross_join_variants,
)
from careerrank.operators.keep import top_overall, top_per_key
from careerrank.operators.neighbours import nearest_neighbours
from careerrank.operators.numbering import number_rows
from careerrank.sources.scratch import materialize

BOARD_SIZE = 100
BOARD_COLUMNS = ("rank", "player_id", "player_name", "composite")
SIMILAR_CAREERS = 5

_CUTOFF_SAMPLE_SIZE = 1000
_POPULARITY_THRESHOLD = 4


def composite(weights: Weights, scores: Sequence[str] = CAREER_SCORES) -> str:
    """Return SQL for the weighted mean of a row's non-null ``scores``, so a missing score carries no penalty."""
    weight_by_score = weights.by_score()
    return weighted_mean({score: literal(weight_by_score[score]) for score in scores})


def descending(score: str) -> Column:
    return desc(F.expr(rounded_sort_key(score)))


def ranking_order() -> list[Column | str]:
    """Return the deterministic sort order for rankings: composite, then peak, then id."""
    return [descending("composite"), descending("peak_z"), "player_id"]


def search_names(profiles: DataFrame, term: str) -> DataFrame:
    """Return careers whose name contains the trimmed term, ignoring case but not accents."""
    normalized_term = trim_whitespace(normalize_search_text("_term"))
    with_term = profiles.withColumn("_term", lit(term))
    return with_term.where(
        f"contains({normalize_search_text('player_name')}, {normalized_term})"
    ).drop("_term")


def leaderboard(
    profiles: DataFrame, weights: Weights, term: str = "", size: int = BOARD_SIZE
) -> DataFrame:
    """Return the top careers for ``weights``. With a search term, only matching careers are ranked."""
    matches = search_names(profiles, term) if term else profiles
    scored = matches.selectExpr("*", f"{composite(weights)} AS composite").where(
        "composite IS NOT NULL"
    )
    return top_overall(scored, ranking_order(), size)


def rank_all(profiles: DataFrame, weights: Weights) -> DataFrame:
    """Return every career with its composite score and exact global rank."""
    scores_used = " + ".join(f"int({score} IS NOT NULL)" for score in CAREER_SCORES)
    scored = profiles.selectExpr(
        "*", f"{composite(weights)} AS composite", f"{scores_used} AS scores_used"
    )
    return number_rows(
        scored,
        ranking_order(),
        "rank",
        keep=["player_id", "player_name", "composite", "scores_used"],
    )


def mix_leaderboards(
    profiles: DataFrame, mixes: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Build a leaderboard for every mix. Mixes with identical weights are ranked once."""
    boards = materialize(mixes.selectExpr(*WEIGHT_COLUMNS).distinct())
    cutoff_sample = profiles.orderBy(*_equal_weight_order()).limit(_CUTOFF_SAMPLE_SIZE)
    boards = materialize(
        _with_score_cutoffs(boards, cross_join_variants(cutoff_sample, boards), size)
    )
    ranked = _top_entries_per_board(
        cross_join_variants(profiles, boards), WEIGHT_COLUMNS, size
    )
    return lookup(mixes, ranked, WEIGHT_COLUMNS, "inner").selectExpr(
        "mix_id", *BOARD_COLUMNS
    )


def term_leaderboards(
    matches: DataFrame, searches: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Build a leaderboard from ``matches`` for each distinct combination of term and weights in ``searches``."""
    boards = searches.selectExpr("term", *WEIGHT_COLUMNS).distinct()
    term_counts = shared_key_counts(matches, boards, ["term"])
    hot_terms = term_counts.where(
        f"left_rows > {_CUTOFF_SAMPLE_SIZE} AND right_rows >= {_POPULARITY_THRESHOLD}"
    )
    cutoff_sample = top_per_key(
        lookup(matches, hot_terms, ["term"], "left_semi"),
        ["term"],
        _equal_weight_order(),
        _CUTOFF_SAMPLE_SIZE,
    )
    with_cutoffs = materialize(
        _with_score_cutoffs(
            boards,
            lookup(
                repartition_for_fanout(boards),
                cutoff_sample.drop("rank"),
                ["term"],
                "inner",
            ),
            size,
        )
    )
    min_cutoffs = aggregate(
        with_cutoffs, ["term"], lowest_floor="min(coalesce(floor, double('-inf')))"
    )
    # A career's highest score is an upper bound on any weighted mean. The + 1 below allows for rounding error.
    max_score = rounded_sort_key(f"greatest({', '.join(CAREER_SCORES)})")
    candidates = (
        lookup(matches, min_cutoffs, ["term"], "inner")
        .where(f"{max_score} + 1 >= lowest_floor")
        .drop("lowest_floor")
    )
    return _top_entries_per_board(
        tiled_join(candidates, with_cutoffs, ["term"], term_counts),
        boards.columns,
        size,
    )


def rank_stability(profiles: DataFrame, mixes: DataFrame) -> DataFrame:
    """Summarize each career's exact rank across all mixes. Mixes with identical weights are ranked once."""
    boards = aggregate(mixes, WEIGHT_COLUMNS, board="min(mix_id)", mixes="count(*)")
    entries = _with_row_composite(cross_join_variants(profiles, materialize(boards)))
    ranks = number_rows(
        entries,
        ranking_order(),
        "rank",
        within=["board"],
        keep=["board", "mixes", "player_id"],
    )
    rank_stats = aggregate(
        ranks,
        ["player_id"],
        mixes_ranked="sum(mixes)",
        best_rank="min(rank)",
        worst_rank="max(rank)",
        mean_rank="sum(rank * mixes) / sum(mixes)",
        top_100_count="sum(IF(rank <= 100, mixes, 0))",
    )
    return profiles.selectExpr("player_id", "player_name").join(rank_stats, "player_id")


def rank_changes(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Compare two results of ``rank_all`` and classify each career's change in rank."""
    old = old_ranking.selectExpr(
        "player_id", "rank AS old_rank", "composite AS old_composite"
    )
    new = new_ranking.selectExpr(
        "player_id", "rank AS new_rank", "composite AS new_composite"
    )
    return old.join(new, "player_id", "full").selectExpr(
        *("player_id", "old_rank", "new_rank", "old_composite", "new_composite"),
        """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
                ELSE 'same' END AS movement""",
    )


def filter_fully_scored(profiles: DataFrame) -> DataFrame:
    return profiles.dropna(subset=list(CAREER_SCORES))


def find_leaderboard_candidates(
    profiles: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Return the k-skyband: the only fully scored careers that can reach a leaderboard with positive weights."""
    axes = {f"{score}_axis": rounded_sort_key(score) for score in CAREER_SCORES}
    points = filter_fully_scored(profiles).selectExpr(
        "player_id",
        "player_name",
        *CAREER_SCORES,
        *(f"{expr} AS {axis}" for axis, expr in axes.items()),
    )
    return skyband(points, list(axes), size).selectExpr(
        "player_id", "player_name", *CAREER_SCORES, "int(dominated_by) AS dominated_by"
    )


def similar_careers(profiles: DataFrame, k: int = SIMILAR_CAREERS) -> DataFrame:
    """Find the ``k`` nearest neighbours of each fully scored career by its four scores."""
    neighbours = nearest_neighbours(
        filter_fully_scored(profiles), "player_id", CAREER_SCORES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def _with_score_cutoffs(
    boards: DataFrame, sample_entries: DataFrame, size: int
) -> DataFrame:
    """Add a cutoff (``floor``) to each leaderboard: the score at rank ``size`` in a sample of top careers.

    This is a lower bound on the scores in the final leaderboard, so most entries can be pruned as
    they are generated instead of being sorted once per leaderboard.
    """
    ranked = top_per_key(
        _with_row_composite(sample_entries), boards.columns, ranking_order(), size
    )
    cutoffs = ranked.where(f"rank = {size:d}").selectExpr(
        *boards.columns, f"{rounded_sort_key('composite')} AS floor"
    )
    return lookup(boards, cutoffs, boards.columns)


def _top_entries_per_board(
    entries: DataFrame, board_keys: Sequence[str], size: int
) -> DataFrame:
    candidates = _with_row_composite(entries).where(
        f"floor IS NULL OR {rounded_sort_key('composite')} >= floor"
    )
    return top_per_key(candidates, board_keys, ranking_order(), size).selectExpr(
        *board_keys, *BOARD_COLUMNS
    )


def _with_row_composite(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("*", f"{row_composite()} AS composite").where(
        "composite IS NOT NULL"
    )


def _equal_weight_order() -> list[Column | str]:
    return [desc(F.expr(composite(Weights(1, 1, 1, 1)))), "player_id"]
