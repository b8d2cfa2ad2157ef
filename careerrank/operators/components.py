"""Connected components."""

from pyspark.sql import DataFrame

from careerrank.operators.joins import aggregate, lookup
from careerrank.sources.scratch import IterationMaterializer


def with_component(edges: DataFrame, left: str, right: str, out_col: str) -> DataFrame:
    """Label each edge of a bipartite graph with the smallest ``right`` id in its connected component.

    Each left node is first replaced by edges between its neighbors, so isolated pairs skip the iterative step.
    ``edges`` is read several times.
    """
    min_neighbors = aggregate(edges, [left], low=f"min({right})")
    right_edges = (
        lookup(edges, min_neighbors, [left])
        .selectExpr(f"{right} AS high", "low")
        .where("high > low")
    )
    roots = contract_to_stars(right_edges).selectExpr(
        f"high AS {right}", "low AS _centre"
    )
    return lookup(edges, roots, [right]).selectExpr(
        "* EXCEPT (_centre)", f"coalesce(_centre, {right}) AS {out_col}"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce ``high`` -> ``low`` edges to one edge from each node to the smallest node in its component.

    Alternates large-star and small-star operations (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The number of iterations grows logarithmically with component size.
    """
    materializer = IterationMaterializer()
    edges = materializer.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor, or to the node itself if none is smaller."""
    min_neighbors = aggregate(edges, ["high"], smallest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return (
        lookup(edges, min_neighbors, ["low"])
        .selectExpr("high", "coalesce(smallest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = aggregate(edges, ["high"], smallest="min(low)")
    star = lookup(edges, min_neighbors, ["high"]).selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )
    return star.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        aggregate(endpoints, ["node"], unsettled="any(points_down) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )
