"""Data quality audits: join coverage, score distributions, and player lists for manual review."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from careerrank.config import CAREER_SCORES, SEASON_SCORES
from careerrank.functions.literals import literal_list
from careerrank.functions.scores import correlation, sample_stddev
from careerrank.models.ranking import descending
from careerrank.operators.joins import aggregate, lookup
from careerrank.operators.keep import top_overall
from careerrank.operators.numbering import number_rows
from careerrank.sources.in_memory import create_small_df
from careerrank.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
QUANTILE_ACCURACY = 10_000
NAMES_PER_CHUNK = 100

_FACT_KEY = ("season", "player_id", "canonical_player_id")


def coverage_by_season(enriched: DataFrame, metric: str) -> DataFrame:
    """Return per-season match counts for ``metric`` and the sorted player names of the unmatched rows.

    Names are aggregated to counts before the shuffle and expanded only in the result. Each season's list
    is a single array, so use ``unmatched_name_chunks`` for seasons with millions of unmatched rows.
    """
    name_counts = aggregate(
        enriched.selectExpr(
            "season", metric, f"IF({metric} IS NULL, player_name, NULL) AS name"
        ),
        ["season", "name"],
        seasons="count(*)",
        found=f"count({metric})",
    )
    coverage = aggregate(
        name_counts,
        ["season"],
        total="sum(seasons)",
        matched="sum(found)",
        unmatched="sum(seasons - found)",
        names="sort_array(collect_list(struct(name, seasons)) FILTER (WHERE name IS NOT NULL))",
    )
    return coverage.selectExpr(
        "* EXCEPT (names)",
        "flatten(transform(names, n -> array_repeat(n.name, int(n.seasons)))) AS unmatched_names",
    )


def unmatched_name_chunks(
    enriched: DataFrame, metric: str, size: int = NAMES_PER_CHUNK
) -> DataFrame:
    """Like ``coverage_by_season``, but split each season's list into rows of up to ``size`` names.

    Concatenating them in ``chunk`` order (1-based) gives the full list. A season with no unmatched names gets one
    empty chunk. Names are numbered with a range sort, so even a skewed season or name is collected chunk by chunk.
    """
    df = materialize(
        enriched.selectExpr(
            "season", "player_name", "player_id", f"{metric} IS NOT NULL AS found"
        )
    )
    missing = df.where("NOT found AND player_name IS NOT NULL")
    numbered = number_rows(
        missing,
        ["player_name", "player_id"],
        "place",
        ["season"],
        keep=["season", "player_name"],
    )
    chunks = aggregate(
        numbered.selectExpr("*", f"(place - 1) DIV {size:d} + 1 AS chunk"),
        ["season", "chunk"],
        names="sort_array(collect_list(player_name))",
    )
    coverage = aggregate(
        df,
        ["season"],
        total="count(*)",
        matched="count_if(found)",
        unmatched="count_if(NOT found)",
    )
    joined = lookup(chunks, coverage, ["season"]).selectExpr(
        *coverage.columns, "chunk", "names AS unmatched_names"
    )
    seasons_without_chunks = coverage.join(
        missing.select("season").distinct(), "season", "left_anti"
    )
    return joined.union(seasons_without_chunks.selectExpr("*", "1L", "array()"))


def match_rates(enriched: DataFrame, metric: str) -> DataFrame:
    """Return the fraction of rows with a non-null ``metric``, per season and overall (season ``all``)."""
    by_season = aggregate(
        enriched, ["season"], total="count(*)", matched=f"count({metric})"
    )
    overall = by_season.selectExpr(
        "'all'", "coalesce(sum(total), 0)", "coalesce(sum(matched), 0)"
    )
    return by_season.union(overall).selectExpr(
        "*", "try_divide(matched, total) AS match_rate"
    )


def unmatched_rows(enriched: DataFrame, metric: str) -> DataFrame:
    """Return the rows where ``metric`` is NULL, numbered by player name within each season."""
    missing = materialize(
        enriched.where(f"{metric} IS NULL").selectExpr(
            "season", "player_id", "player_name"
        )
    )
    numbered = number_rows(
        missing,
        [asc_nulls_last("player_name"), "player_id"],
        "list_position",
        within=["season"],
    )
    return numbered.selectExpr("season", "list_position", "player_id", "player_name")


def filter_watched_names(seasons: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the seasons whose player name exactly matches a name on the watchlist."""
    return lookup(
        seasons,
        watchlist.selectExpr("player_name").dropna().distinct(),
        ["player_name"],
        "left_semi",
    )


def season_history(fact: DataFrame) -> DataFrame:
    """Return all seasons for each player name, numbered chronologically."""
    numbered = number_rows(
        materialize(fact), _FACT_KEY, "list_position", within=["player_name"]
    )
    return numbered.selectExpr(
        "player_name", "list_position", *_FACT_KEY, *SEASON_SCORES, "longevity_z"
    )


def best_seasons(fact: DataFrame) -> DataFrame:
    """Rank the scored seasons for each player name by descending peak score."""
    scored = materialize(
        fact.where("peak_z IS NOT NULL").selectExpr("player_name", *_FACT_KEY, "peak_z")
    )
    ranked = number_rows(
        scored, [descending("peak_z"), *_FACT_KEY], "rank", within=["player_name"]
    )
    return ranked.selectExpr("player_name", "int(rank) AS rank", *_FACT_KEY, "peak_z")


def top_longevity(
    seasons: DataFrame, longevity: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top names by longevity, listing each spelling separately. ``longevity`` is keyed by ``player_id``."""
    name_scores = (
        seasons.join(longevity, "player_id")
        .selectExpr("player_name", "longevity_z")
        .distinct()
    )
    scored = name_scores.where("longevity_z IS NOT NULL")
    return top_overall(
        scored, [desc("longevity_z"), asc_nulls_last("player_name")], size
    )


def score_correlations(profiles: DataFrame) -> DataFrame:
    """Compute moments and Pearson and Spearman correlations for each score pair, over careers with both scores.

    Ranks are exact, and ties get their average rank. Ranking uses a range sort, so a value shared by
    most careers does not send all of them to one task.
    """
    pairs = list(combinations(CAREER_SCORES, 2))
    stack_args = ", ".join(
        f"{index}, round({a}, 9), round({b}, 9)" for index, (a, b) in enumerate(pairs)
    )
    scored = materialize(
        profiles.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        ).dropna()
    )
    unpivoted = scored.selectExpr("pair", "stack(2, 'a', a, 'b', b) AS (side, value)")
    # Row numbers are global, so each side's ranks have a constant offset. This does not affect the correlation.
    numbered = number_rows(unpivoted, unpivoted.columns, "position")
    ranks = aggregate(
        numbered, unpivoted.columns, rank="(min(position) + max(position)) / 2"
    )
    for side in ("a", "b"):
        side_ranks = ranks.where(f"side = '{side}'").selectExpr(
            "pair", f"value AS {side}", f"rank AS rank_{side}"
        )
        scored = lookup(scored, side_ranks, ["pair", side])
    stats = aggregate(
        scored,
        ["pair"],
        careers="count(*)",
        mean_a="avg(a)",
        mean_b="avg(b)",
        sd_a=sample_stddev("a"),
        sd_b=sample_stddev("b"),
        pearson=correlation("a", "b"),
        spearman=correlation("rank_a", "rank_b"),
    )
    names_a, names_b = zip(*pairs)
    pair_labels = create_small_df(
        profiles.sparkSession, pair=range(len(pairs)), score_a=names_a, score_b=names_b
    )
    return pair_labels.join(stats, "pair", "left").fillna({"careers": 0}).drop("pair")


def score_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate upper quantiles of each season score, per season and overall (season ``all``)."""
    probabilities = f"array({literal_list(QUANTILES.values())})"
    summaries = ", ".join(
        f"struct('{score}' AS score, count({score}) AS value_count, "
        f"percentile_approx({score}, {probabilities}, {QUANTILE_ACCURACY}) AS quantiles)"
        for score in SEASON_SCORES
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    with_overall = scored.selectExpr(
        "explode(array(season, 'all')) AS season", *SEASON_SCORES
    )
    return (
        aggregate(with_overall, ["season"], summaries=f"array({summaries})")
        .selectExpr("season", "inline(summaries)")
        .where("value_count > 0")
        .selectExpr("score", "season", "value_count", *quantile_exprs)
    )
