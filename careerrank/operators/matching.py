"""Greedy one-to-one matching in a bipartite graph, without materializing its edges.

A bid connects a bidder to every member of a pool, so the cost scales with the number of bids plus
members rather than with their product.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first
from pyspark.sql.pandas.types import to_arrow_schema

from careerrank.operators.components import with_component
from careerrank.operators.joins import aggregate, lookup, union_all
from careerrank.operators.numbering import number_rows
from careerrank.session import register_module_by_value
from careerrank.sources.scratch import IterationMaterializer, materialize

register_module_by_value(__name__)

ROWS_PER_PASS = 1_000_000
_RESULT_COLUMNS = ("bidder", "member", "weight")
_MATCH_BATCH_SIZE = 10_000


def greedy_matching(
    bids: DataFrame,
    members: DataFrame,
    excluded_pairs: DataFrame,
    rows_per_pass: int = ROWS_PER_PASS,
) -> DataFrame:
    """Match edges greedily in order of tier (descending), bidder and member, skipping already matched endpoints.

    ``bids`` has ``bidder``, ``pool``, ``tier`` and ``weight``, ``members`` has ``pool`` and ``member``,
    and ``excluded_pairs`` lists the ``bidder`` and ``member`` pairs that must not match. Returns ``bidder``,
    ``member`` and the highest ``weight`` among the bids connecting them in the matched tier.

    Connected components are independent, so they are processed in parallel. A component with more than
    ``rows_per_pass`` rows is processed in batches rather than in a single task: its highest-priority bids
    are resolved, and the remainder carries over to the next pass. The result is exact either way.
    A tier with more bidders than that, forming simple queues for the same pools, is matched with a join instead.
    """
    materializer = IterationMaterializer()
    match_dfs = []
    df = materializer.store(
        bids.unionByName(members.distinct(), allowMissingColumns=True)
    )
    pool_edges = df.selectExpr("*", "struct(bidder, member) AS end")
    df = materializer.store(
        _filter_active_pools(
            with_component(pool_edges, "end", "pool", "component").drop("end")
        )
    )
    while (
        not aggregate(df, ["component"], size="count(*)")
        .where(f"size > {rows_per_pass:d}")
        .isEmpty()
    ):
        if (
            queue_result := _match_queues(df, excluded_pairs, rows_per_pass)
        ) is not None:
            matches, remaining = queue_result
        else:
            batch, remaining = _split_next_batch(df, excluded_pairs, rows_per_pass)
            matches = _match_components(batch, excluded_pairs)
        match_dfs.append(materialize(matches))
        unmatched = (
            remaining.dropna(subset=side).join(
                match_dfs[-1].select(side), side, "left_anti"
            )
            for side in _RESULT_COLUMNS[:2]
        )
        df = materializer.store(_filter_active_pools(union_all(unmatched)))
    return union_all([*match_dfs, _match_components(df, excluded_pairs)])


def _filter_active_pools(df: DataFrame) -> DataFrame:
    """Keep the rows whose pool has both bids and members."""
    active_pools = aggregate(
        df, ["pool"], contested="count(bidder) > 0 AND count(member) > 0"
    ).where("contested")
    return lookup(df, active_pools, ["pool"], "left_semi")


def _match_queues(
    df: DataFrame, excluded_pairs: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame] | None:
    """Match the top tiers that have more than ``batch_size`` bidders and consist of independent queues.

    Bidders with the same pools form a queue. If no member is shared between queues or excluded for one of
    its queue's bidders, the n-th bidder of a queue matches its n-th member. Returns the matches and the
    remaining rows (all other bids and all members), or ``None`` if no tier qualifies.
    """
    tier_key = ["component", "tier"]
    queue_key = ["component", "pools"]
    bids = df.where("bidder IS NOT NULL")
    members = df.where("member IS NOT NULL")
    top_tier_bids = lookup(
        bids, aggregate(bids, ["component"], tier="max(tier)"), tier_key, "left_semi"
    )
    best_bids = aggregate(
        top_tier_bids, [*tier_key, "bidder", "pool"], weight="max(weight)"
    )
    bid_groups = aggregate(
        best_bids,
        [*tier_key, "bidder"],
        offers="sort_array(collect_list(struct(pool, weight)))",
    )
    oversized_tiers = materialize(
        aggregate(bid_groups, tier_key, size="count(*)")
        .where(f"size > {batch_size:d}")
        .select(*tier_key)
    )
    if oversized_tiers.isEmpty():
        return None
    bid_groups = materialize(
        lookup(bid_groups, oversized_tiers, tier_key, "left_semi").selectExpr(
            "*", "offers.pool AS pools"
        )
    )
    pool_queues = (
        bid_groups.select("pools")
        .distinct()
        .selectExpr("pools", "explode(pools) AS pool")
    )
    pool_queues = aggregate(
        pool_queues, ["pool"], pools="min(pools)", queues="count(*)"
    )
    queue_members = materialize(
        aggregate(
            lookup(members, pool_queues, ["pool"], "inner"),
            ["component", "member"],
            pools="min(pools)",
            own_pools="collect_list(pool)",
            shared="max(queues) > 1 OR min(pools) != max(pools)",
        )
    )
    queue_exclusions = excluded_pairs.join(bid_groups, "bidder").join(
        queue_members, [*queue_key, "member"]
    )
    conflicts = union_all(
        part.select("component")
        for part in (queue_members.where("shared"), queue_exclusions)
    ).distinct()
    eligible_tiers = materialize(
        oversized_tiers.join(conflicts, "component", "left_anti")
    )
    if eligible_tiers.isEmpty():
        return None
    ranked_bidders, ranked_members = (
        number_rows(
            lookup(
                side_df, eligible_tiers.select("component"), ["component"], "left_semi"
            ),
            [id_col],
            "place",
            within=queue_key,
        )
        for side_df, id_col in ((bid_groups, "bidder"), (queue_members, "member"))
    )
    weight_expr = "array_max(filter(offers, offer -> array_contains(own_pools, offer.pool)).weight) AS weight"
    matches = ranked_bidders.join(ranked_members, [*queue_key, "place"]).selectExpr(
        "bidder", "member", weight_expr
    )
    return matches, union_all(
        [lookup(bids, eligible_tiers, tier_key, "left_anti"), members]
    )


def _split_next_batch(
    df: DataFrame, excluded_pairs: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the next batch to match and the remaining rows (all other bids and all members).

    The batch holds each component's first ``batch_size`` bid groups and their candidate members. A bid group
    is one bidder's bids in one tier. It only skips members that are matched by earlier groups or excluded
    for its bidder, which bounds the number of candidates needed per pool.
    """
    group_key = ["component", "tier", "bidder"]
    bids = df.where("bidder IS NOT NULL")
    members = df.where("member IS NOT NULL")
    bid_groups = number_rows(
        bids.select(*group_key).distinct(),
        [desc("tier"), "bidder"],
        "place",
        within=["component"],
    )
    batch_keys = bid_groups.where(f"place <= {batch_size:d}").select(*group_key)
    batch_bids = bids.join(batch_keys, group_key, "left_semi")
    max_exclusions = (
        aggregate(excluded_pairs, ["bidder"], size="count(*)")
        .selectExpr("max(size)")
        .first()[0]
        or 0
    )
    pool_members = lookup(
        members, batch_bids.select("pool").distinct(), ["pool"], "left_semi"
    )
    candidates = number_rows(pool_members, ["member"], "place", within=["pool"]).where(
        f"place <= {batch_size + max_exclusions:d}"
    )
    return union_all([batch_bids, candidates.drop("place")]), union_all(
        [bids.join(batch_keys, group_key, "left_anti"), members]
    )


def _match_components(df: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
    result_schema = df.select(*_RESULT_COLUMNS).schema
    arrow_schema = to_arrow_schema(result_schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        matches = (
            match
            for _, component in groupby(sorted_rows, itemgetter(0))
            for match in _match_component(component)
        )
        while chunk := list(islice(matches, _MATCH_BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    component_exclusions = excluded_pairs.join(
        df.select("bidder", "component").distinct(), "bidder"
    )
    return (
        df.unionByName(component_exclusions, allowMissingColumns=True)
        .select("component", "tier", "bidder", "pool", "member", "weight")
        .repartition("component")
        .sortWithinPartitions("component", desc_nulls_first("tier"), "bidder", "member")
        .mapInArrow(match_partition, result_schema)
    )


def _match_component(component: Iterable[tuple]) -> Iterator[tuple]:
    """Match each bidder to its smallest available member. Members and excluded pairs have no tier and sort first."""
    queues = defaultdict(deque)
    excluded_pairs = set()
    matched_members = set()
    matched_bidders = set()

    def find_first_available(queue: deque, bidder) -> Iterator:
        while queue and queue[0] in matched_members:
            queue.popleft()
        return islice(
            (
                member
                for member in queue
                if member not in matched_members
                and (bidder, member) not in excluded_pairs
            ),
            1,
        )

    for (tier, bidder), rows in groupby(component, itemgetter(1, 2)):
        if bidder is None:
            for *_, pool, member, _ in rows:
                queues[pool].append(member)
        elif tier is None:
            excluded_pairs.update((bidder, member) for *_, member, _ in rows)
        elif bidder not in matched_bidders:
            candidates = [
                (member, -weight)
                for *_, pool, _, weight in rows
                for member in find_first_available(queues[pool], bidder)
            ]
            if candidates:
                member, cost = min(candidates)
                matched_members.add(member)
                matched_bidders.add(bidder)
                yield bidder, member, -cost
