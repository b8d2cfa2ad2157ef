"""Audits of the crosswalk, which relies only on exact name key matches."""

from functools import partial

from pyspark.sql import DataFrame

from careerrank.models.linkage import ID_PAIR, split_by_side, partner_counts
from careerrank.operators.edit_distance import fuzzy_join_unmatched
from careerrank.operators.joins import aggregate, lookup, union_all
from careerrank.session import run_concurrently
from careerrank.sources.schemas import CROSSWALK
from careerrank.sources.scratch import materialize


def near_name_links(records: DataFrame) -> DataFrame:
    """Fuzzy-join unmatched old and modern records on name key to find careers that a typo may have split."""
    return fuzzy_join_unmatched(*split_by_side(records), "name_key").selectExpr(
        *CROSSWALK.key, "year_modern - year_old AS year_gap", "distance"
    )


def slug_evidence(modern: DataFrame, advanced: DataFrame) -> DataFrame:
    """Count the ``seasons`` in which each modern id matches each slug's advanced metrics.

    The archive keeps a player's slug after the provider cutover, so this evidence is independent
    of the linkage model. Names shared by several players in a season are ambiguous and excluded.
    """
    join_keys = ["player_name_key", "season"]

    def select_unambiguous_ids(df: DataFrame, id_column: str, alias: str) -> DataFrame:
        name_counts = aggregate(
            df, join_keys, bearers="count(*)", **{alias: f"min({id_column})"}
        )
        return name_counts.where("bearers = 1").drop("bearers")

    matched = select_unambiguous_ids(modern, "player_id", "modern_player_id").join(
        select_unambiguous_ids(advanced, "slug", "old_player_id"), join_keys
    )
    return aggregate(matched, ID_PAIR, seasons="count(*)")


def verify_links(links: DataFrame, evidence: DataFrame, legacy: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each linked id pair and to each unlinked pair that the evidence supports.

    A link is ``confirmed`` if most of the modern id's matched seasons are under its slug,
    ``contradicted`` if it has matched seasons but none under that slug, and otherwise ``unclear``.
    A legacy slug with most of those seasons but no link is ``missed``.
    """
    evidence = materialize(evidence)
    legacy_ids = legacy.selectExpr("player_id AS old_player_id").distinct()
    pairs = (
        links.selectExpr(*ID_PAIR, "true AS linked")
        .distinct()
        .join(
            lookup(evidence, legacy_ids, ["old_player_id"], "left_semi"),
            list(ID_PAIR),
            "full",
        )
    )
    totals = aggregate(evidence, ["modern_player_id"], matched_seasons="sum(seasons)")
    pair_stats = lookup(pairs, totals, ["modern_player_id"]).fillna(
        {"seasons": 0, "matched_seasons": 0, "linked": False}
    )
    has_majority = "2 * seasons > matched_seasons"
    return pair_stats.where(f"linked OR {has_majority}").selectExpr(
        *(*ID_PAIR, "seasons AS seasons_under_slug", "matched_seasons"),
        f"""CASE WHEN NOT linked THEN 'missed' WHEN {has_majority} THEN 'confirmed'
                 WHEN seasons = 0 AND matched_seasons > 0 THEN 'contradicted' ELSE 'unclear' END AS verdict""",
    )


def link_fanout(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each linked ``player_id`` with its ``side`` and the number of ids it links to (``partners``)."""
    sides = ("old", "modern")
    counts = run_concurrently(
        records.sparkSession,
        *(partial(partner_counts, records, reviews, side) for side in sides),
    )
    return union_all(
        df.selectExpr(f"'{side}' AS side", "*") for side, df in zip(sides, counts)
    )


def count_rows_per_step(
    seasons: DataFrame, primes: DataFrame, records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """How many rows each step from player seasons to careers has, without building those that a crowded name blows up.

    A season counts once for each partner of its id, or once without any. A career is an id with a prime and
    no partner, or a modern id that is the partner of an id with a prime.
    """
    prime_ids = primes.select("player_id").distinct()
    prime_records = records.where("side = 'old'").join(
        prime_ids, "player_id", "left_semi"
    )
    old_link_counts, modern_prime_link_counts = run_concurrently(
        records.sparkSession,
        lambda: materialize(partner_counts(records, reviews, "old")),
        lambda: partner_counts(
            records.where("side = 'modern'").unionByName(prime_records),
            reviews,
            "modern",
        ),
    )
    careers = (
        prime_ids.join(old_link_counts, "player_id", "left_anti")
        .union(modern_prime_link_counts.select("player_id"))
        .distinct()
    )
    steps = {
        "player_seasons": (seasons, "1"),
        "links": (old_link_counts, "partners"),
        "season_fact": (
            lookup(seasons, old_link_counts, ["player_id"]),
            "coalesce(partners, 1)",
        ),
        "prime_seasons": (
            lookup(primes, old_link_counts, ["player_id"]),
            "coalesce(partners, 1)",
        ),
        "careers": (careers, "1"),
    }
    return union_all(
        df.selectExpr(
            f"'{table_name}' AS table_name",
            f"coalesce(sum({fanout_expr}), 0) AS row_count",
        )
        for table_name, (df, fanout_expr) in steps.items()
    )
