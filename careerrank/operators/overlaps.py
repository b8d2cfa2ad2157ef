"""Distinct partner counts across overlapping pools, without materializing the pairs."""

from pyspark.sql import DataFrame

from careerrank.operators.joins import aggregate, lookup, shared_key_counts
from careerrank.sources.scratch import materialize

_GROUP_KEY = ["pool", "busier"]


def count_partners(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct members sharing a ``pool`` with each query ``id`` as ``partners``, omitting IDs with none.

    Pools are ordered by descending pair count, and each pair is counted only in the first pool it shares.
    That depends only on each ID's preceding pools (``busier``), so the IDs in a pool are grouped by that list
    and only the groups are joined. The largest pool has one group, regardless of its IDs' other pools, and the
    next has at most two, so the cost of a hot pool scales with its row count rather than its pair count.
    """
    pool_counts = shared_key_counts(queries, members, ["pool"])

    def with_preceding_pools(df: DataFrame) -> DataFrame:
        sorted_pools_expr = "sort_array(collect_set(struct(-double(left_rows) * right_rows, pool))).pool"
        pools_by_id = aggregate(
            lookup(df, pool_counts, ["pool"], "inner"), ["id"], pools=sorted_pools_expr
        )
        exploded = pools_by_id.selectExpr("*", "posexplode(pools) AS (place, pool)")
        return exploded.selectExpr("id", "pool", "slice(pools, 1, place) AS busier")

    query_pools = materialize(with_preceding_pools(queries))
    member_counts = aggregate(
        with_preceding_pools(members), _GROUP_KEY, members="count(*)"
    ).withColumnRenamed("busier", "theirs")
    group_pairs = lookup(
        query_pools.select(*_GROUP_KEY).distinct(), member_counts, ["pool"], "inner"
    )
    partner_counts = aggregate(
        group_pairs.where("NOT arrays_overlap(busier, theirs)"),
        _GROUP_KEY,
        partners="sum(members)",
    )
    return aggregate(
        lookup(query_pools, partner_counts, _GROUP_KEY, "inner"),
        ["id"],
        partners="sum(partners)",
    )
