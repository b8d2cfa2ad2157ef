"""Record linkage between legacy and modern player ids, based on name frequency and year gap.

The model is that of Fellegi and Sunter, "A Theory for Record Linkage" (1969), with fixed parameters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from careerrank.config import GapLevel, LinkModel, Settings
from careerrank.functions.literals import literal
from careerrank.functions.numbers import rounded_sort_key
from careerrank.functions.seasons import before_season, end_year, start_year
from careerrank.functions.text import name_key
from careerrank.operators.components import with_component
from careerrank.operators.joins import aggregate, lookup, shared_key_counts, tiled_join
from careerrank.operators.matching import greedy_matching
from careerrank.operators.numbering import number_rows
from careerrank.operators.overlaps import count_partners
from careerrank.sources.schemas import CROSSWALK
from careerrank.sources.scratch import materialize

ID_PAIR = ("old_player_id", "modern_player_id")

_YEAR_GAP = "abs(year_modern - year_old) AS year_gap"
_UNPIVOT_IDS = "stack(2, 'old', old_player_id, 'modern', string(modern_player_id)) AS (side, player_id)"


def in_link_window(model: LinkModel) -> str:
    """Return a SQL predicate for seasons within the linkage window around the provider cutover."""
    return f"season BETWEEN {literal(model.last_seen_since)} AND {literal(model.first_seen_until)}"


def select_boundary_seasons(totals: DataFrame, settings: Settings) -> DataFrame:
    """The named player seasons around the change of provider, with their ``side`` of it."""
    side_expr = f"IF({before_season(settings.calendar.first_modern_season)}, 'old', 'modern') AS side"
    return totals.selectExpr(side_expr, "player_id", "player_name", "season").where(
        f"player_name IS NOT NULL AND {in_link_window(settings.linking)}"
    )


def boundary_records(totals: DataFrame, settings: Settings) -> DataFrame:
    """Build one record per id and name variant, with the year it was last seen (old) or first seen (modern)."""
    spans = aggregate(
        select_boundary_seasons(totals, settings),
        ["side", "player_id", "player_name"],
        first="min(season)",
        last="max(season)",
    )
    nearest_season = "IF(side = 'old', last, first)"
    return spans.selectExpr(
        "* EXCEPT (first, last)",
        f"{name_key('player_name')} AS name_key",
        f"{end_year(nearest_season)} AS end_year",
    )


def term_frequencies(records: DataFrame) -> DataFrame:
    """Compute the record count, term frequency and number of candidate ``pairs`` for each name key."""
    key_counts = aggregate(
        records,
        ["name_key"],
        old_records="count_if(side = 'old')",
        key_records="count(*)",
    )
    return key_counts.withColumn(
        "all_records", records.selectExpr("count(*)").scalar()
    ).selectExpr(
        *("name_key", "key_records"),
        "key_records / all_records AS term_frequency",
        "old_records * (key_records - old_records) AS pairs",
    )


def split_by_side(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into old and modern, renaming columns to match the pair schema."""
    old = records.where("side = 'old'").selectExpr(
        "name_key",
        "player_id AS old_player_id",
        "player_name AS name_old",
        "end_year AS year_old",
    )
    modern = records.where("side = 'modern'").selectExpr(
        "name_key",
        "try_cast(player_id AS bigint) AS modern_player_id",
        "player_name AS name_modern",
        "end_year AS year_modern",
    )
    return old, modern


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair old and modern records by blocking on name key, and add the key's term frequency."""
    old, modern = split_by_side(records)
    pairs = tiled_join(
        old, modern, ["name_key"], shared_key_counts(old, modern, ["name_key"])
    )
    return pairs.withColumn(
        "all_records", records.selectExpr("count(*)").scalar()
    ).selectExpr(
        *(*CROSSWALK.key, "year_old", "year_modern", "name_key"),
        "left_rows + right_rows AS key_records",
        "(left_rows + right_rows) / all_records AS term_frequency",
        _YEAR_GAP,
    )


def build_name_pools(
    records: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Represent the crosswalk as the entries and members of an ``Identity``, with one pool per name key.

    The crosswalk grows quadratically for common names, whereas these tables are linear in the record count.
    """
    pools_by_id = aggregate(
        records, ["side", "player_id"], pools="sort_array(collect_set(name_key))"
    )
    exploded = pools_by_id.selectExpr("*", "posexplode(pools) AS (place, pool)")
    members = exploded.where("side = 'modern'").selectExpr(
        "pool", "player_id AS canonical_player_id", "pools"
    )
    entries = exploded.where("side = 'old'").selectExpr(
        "player_id", "pool", "slice(pools, 1, place) AS earlier_pools"
    )
    rejected = _get_rejected_id_pairs(reviews).join(
        split_by_side(records)[1], "modern_player_id"
    )
    rejected = aggregate(
        rejected,
        ["old_player_id", "name_key"],
        rejected="collect_set(string(modern_player_id))",
    )
    return (
        entries.join(
            rejected.toDF("player_id", "pool", "rejected"),
            ["player_id", "pool"],
            "left",
        ),
        members,
    )


def partner_values(
    values: DataFrame, column: str, records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each old ``player_id``, look up the distinct ``column`` values of its linked modern ids in ``values``.

    Avoids generating candidate pairs: a value is kept if its name key matches outnumber those rejected in review.
    """
    old, modern = (
        df.select("name_key", id_column).distinct()
        for df, id_column in zip(split_by_side(records), ID_PAIR)
    )
    modern_values = modern.join(
        values.select("player_id", column), expr("player_id = string(modern_player_id)")
    )
    candidate_counts = lookup(
        old,
        aggregate(modern_values, ["name_key", column], partners="count(*)"),
        ["name_key"],
        "inner",
    )
    rejected = _find_rejected_record_pairs(old, modern_values, reviews).selectExpr(
        "name_key", "old_player_id", column, "-1 AS partners"
    )
    net_counts = aggregate(
        candidate_counts.unionByName(rejected),
        ["old_player_id", column],
        partners="sum(partners)",
    )
    return net_counts.where("partners > 0").selectExpr(
        "old_player_id AS player_id", column
    )


def partner_counts(records: DataFrame, reviews: DataFrame, side: str) -> DataFrame:
    """Count the crosswalk ``partners`` of each linked ``player_id`` on one ``side``, without generating pairs."""
    this_side, other_side = (
        records.where(f"side {operator} {literal(side)}") for operator in ("=", "!=")
    )
    candidate_counts = count_partners(
        *(
            df.selectExpr("player_id AS id", "name_key AS pool")
            for df in (this_side, other_side)
        )
    )
    rejected = (
        _find_rejected_record_pairs(*split_by_side(records), reviews)
        .select(*ID_PAIR)
        .distinct()
        .selectExpr(_UNPIVOT_IDS)
    )
    deltas = candidate_counts.union(
        rejected.where(f"side = {literal(side)}").selectExpr("player_id", "-1")
    )
    return aggregate(
        deltas.toDF("player_id", "change"), ["player_id"], partners="sum(change)"
    ).where("partners > 0")


def by_gap_level(model: LinkModel, get_value: Callable[[GapLevel], str | float]) -> str:
    """Build a SQL CASE expression that maps ``year_gap`` to the value for its gap level."""
    *bounded_levels, last_level = model.gap_levels
    cases = " ".join(
        f"WHEN year_gap <= {level.max_years:d} THEN {literal(get_value(level))}"
        for level in bounded_levels
    )
    return f"CASE {cases} ELSE {literal(get_value(last_level))} END"


def score_pairs(pairs: DataFrame, model: LinkModel) -> DataFrame:
    """Add ``match_probability``. A rare name raises the prior odds, and years out of the league lower them."""
    odds_factors = [
        literal(model.prior / (1 - model.prior)),
        f"({literal(model.name_m)} / term_frequency)",
        by_gap_level(model, lambda level: level.m / level.u),
    ]
    with_odds = pairs.selectExpr("*", f"{' * '.join(odds_factors)} AS odds")
    return with_odds.selectExpr(
        "* EXCEPT (odds)", "odds / (1 + odds) AS match_probability"
    )


def exclude_pairs(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Remove the pairs of ids that any review found to be different people."""
    return pairs.join(_get_rejected_id_pairs(reviews), list(ID_PAIR), "left_anti")


def flag_reviewed(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``manually_reviewed``: whether a review confirmed a link under the pair's old name."""
    confirmed = (
        reviews.where("verdict = 'same'")
        .selectExpr("name_old", "true AS confirmed")
        .distinct()
    )
    flagged = lookup(pairs, confirmed, ["name_old"])
    return flagged.selectExpr(
        "* EXCEPT (confirmed)", "confirmed IS NOT NULL AS manually_reviewed"
    )


def apply_reviews(scored_pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply manual reviews to the scored pairs. There is no probability threshold, so an id may keep several links."""
    return flag_reviewed(exclude_pairs(scored_pairs, reviews), reviews).selectExpr(
        *CROSSWALK.columns
    )


def link_counts(records: DataFrame, reviews: DataFrame, model: LinkModel) -> DataFrame:
    """Score ``pairs`` counts derived from totals per name key and year. The counts sum to the crosswalk's size."""
    old, modern = split_by_side(records)
    old_counts = aggregate(old, ["name_key", "year_old"], old="count(*)")
    modern_counts = aggregate(modern, ["name_key", "year_modern"], modern="count(*)")
    candidate_counts = old_counts.join(modern_counts, "name_key").selectExpr(
        "name_key", _YEAR_GAP, "old * modern AS pairs"
    )
    pair_counts = candidate_counts.union(
        _find_rejected_record_pairs(old, modern, reviews).selectExpr(
            "name_key", _YEAR_GAP, "-1"
        )
    )
    return score_pairs(
        lookup(pair_counts, term_frequencies(records).drop("pairs"), ["name_key"]),
        model,
    )


def confidence_bands(pair_counts: DataFrame, model: LinkModel) -> DataFrame:
    """Return one row with the number of ``pairs`` in total and at high, medium and low confidence."""
    is_confident = f"match_probability >= {literal(model.confident_from)}"
    band_conditions = {
        "total_pairs": "true",
        "high": is_confident,
        "medium": f"NOT ({is_confident} OR {_is_doubtful(model)})",
        "low": _is_doubtful(model),
    }
    return pair_counts.selectExpr(
        *(
            f"coalesce(sum(IF({condition}, pairs, 0)), 0) AS {name}"
            for name, condition in band_conditions.items()
        )
    )


def doubtful_links(links: DataFrame, model: LinkModel) -> DataFrame:
    return links.where(_is_doubtful(model))


def worst_link_order() -> list[Column | str]:
    return [_probability_order().asc(), *CROSSWALK.key]


def review_queue(links: DataFrame, model: LinkModel) -> DataFrame:
    """Assign each low-confidence link a ``queue_position``, lowest match probability first."""
    queue = number_rows(
        materialize(doubtful_links(links, model)), worst_link_order(), "queue_position"
    )
    return queue.selectExpr("queue_position", *links.columns)


def gap_histogram(totals: DataFrame, settings: Settings) -> DataFrame:
    """Count names by the gap between their last legacy season and first modern season."""
    first_modern_year = start_year("min(IF(side = 'modern', season, NULL))")
    last_old_year = start_year("max(IF(side = 'old', season, NULL))")
    gaps = aggregate(
        select_boundary_seasons(totals, settings),
        ["player_name"],
        gap=f"{first_modern_year} - {last_old_year}",
    )
    return aggregate(gaps.where("gap IS NOT NULL"), ["gap"], name_count="count(*)")


def id_pairs(links: DataFrame) -> DataFrame:
    """Deduplicate links by id pair, keeping the highest match probability across name variants."""
    return aggregate(links, ID_PAIR, match_probability="max(match_probability)")


def spanning_links(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return a subset of the crosswalk with the same connected components, linear in the record count.

    An id that no review has rejected links to every id on the other side of its name key. With one
    such hub on each side, the hubs' edges connect all of the key's ids. Only keys missing a hub
    fall back to generating all candidate pairs.
    """
    rejected_ids = _get_rejected_id_pairs(reviews).selectExpr(_UNPIVOT_IDS).distinct()
    hubs = aggregate(
        records.join(rejected_ids, ["side", "player_id"], "left_anti"),
        ["name_key"],
        old_hub="min(player_id) FILTER (WHERE side = 'old')",
        modern_hub="min(player_id) FILTER (WHERE side = 'modern')",
    )
    with_hubs = materialize(lookup(records, hubs.dropna(), ["name_key"]))
    hub_edges = with_hubs.where("old_hub IS NOT NULL").selectExpr(
        "IF(side = 'old', player_id, old_hub) AS old_player_id",
        "bigint(IF(side = 'old', modern_hub, player_id)) AS modern_player_id",
    )
    return hub_edges.union(
        exclude_pairs(
            candidate_pairs(with_hubs.where("old_hub IS NULL")), reviews
        ).selectExpr(*ID_PAIR)
    )


def identity_clusters(links: DataFrame) -> DataFrame:
    """Assign each linked id to its connected component, flagging clusters that are not one-to-one."""
    edges = with_component(
        materialize(links.selectExpr(*ID_PAIR).distinct()), *ID_PAIR, "cluster_id"
    )
    members = edges.selectExpr(_UNPIVOT_IDS, "cluster_id").distinct()
    sizes = aggregate(
        members,
        ["cluster_id"],
        old_ids="count_if(side = 'old')",
        modern_ids="count_if(side = 'modern')",
    )
    return lookup(members, sizes, ["cluster_id"]).selectExpr(
        "*", "old_ids > 1 OR modern_ids > 1 AS ambiguous"
    )


def one_to_one_links(
    records: DataFrame, reviews: DataFrame, model: LinkModel
) -> DataFrame:
    """Greedily match ids one-to-one, highest probability first, so that no season counts for two careers.

    Modern records with the same name key and year are equally likely matches for an old record, so
    they are pooled. Old records are scored against pools, and only accepted pairs are generated.
    """
    old, modern = split_by_side(records)
    pool_expr = "concat_ws(' ', year_modern, name_key) AS pool"
    pools = (
        modern.select("name_key", "year_modern")
        .distinct()
        .join(term_frequencies(records), "name_key")
    )
    scored = score_pairs(
        lookup(old, pools, ["name_key"], "inner").selectExpr("*", _YEAR_GAP), model
    )
    candidates = scored.withColumn("tier", _probability_order()).selectExpr(
        "old_player_id AS bidder", pool_expr, "tier", "match_probability AS weight"
    )
    members = modern.selectExpr(pool_expr, "modern_player_id AS member")
    matched = greedy_matching(
        candidates, members, _get_rejected_id_pairs(reviews).toDF("bidder", "member")
    )
    return matched.toDF(*ID_PAIR, "match_probability")


def _find_rejected_record_pairs(
    old: DataFrame, modern: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return record pairs that share a name key and whose id pair was rejected in review."""
    return (
        _get_rejected_id_pairs(reviews)
        .join(old, "old_player_id")
        .join(modern, ["modern_player_id", "name_key"])
    )


def _get_rejected_id_pairs(reviews: DataFrame) -> DataFrame:
    return reviews.where("verdict = 'different'").selectExpr(*ID_PAIR).distinct()


def _is_doubtful(model: LinkModel) -> str:
    return f"match_probability < {literal(model.doubtful_below)}"


def _probability_order() -> Column:
    return expr(rounded_sort_key("match_probability", places=12))
