"""Exact k-nearest-neighbour search in low-dimensional space.

The space is split at quantiles until no cell exceeds a fixed number of points. Searching a query
point's own cell gives a radius that bounds the distance to its true neighbours. The query is then
routed to every cell within that radius, usually one or two.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from careerrank.functions.literals import literal_list
from careerrank.operators.joins import (
    aggregate,
    lookup,
    repartition_for_fanout,
    union_all,
)
from careerrank.operators.keep import top_per_key
from careerrank.session import register_module_by_value
from careerrank.sources.scratch import IterationMaterializer, materialize

register_module_by_value(__name__)

CELL_POINTS = 2048
_QUERIES_PER_CELL_POINT = 16
_CUTS_PER_SPLIT = 7
_QUERY_BATCH_SIZE = 256
_RADIUS_MARGIN = 1 + 1e-9


def nearest_neighbours(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    k: int,
    max_cell_size: int = CELL_POINTS,
) -> DataFrame:
    """Return the ``k`` nearest other rows for each string ``key``, as ``rank``, ``neighbour`` and ``distance``.

    Distance is Euclidean over ``feature_cols``, which must be non-null. Rows with identical coordinates share
    one query, and only ``k + 1`` of them are needed as candidate neighbours. ``df`` is read twice.
    """
    num_candidates = k + 1
    points = df.selectExpr(
        f"{key} AS id",
        f"array({', '.join(f'double({column})' for column in feature_cols)}) AS point",
    )
    representatives = top_per_key(points, ["point"], ["id"], num_candidates, "copy")
    cells, levels = _partition_into_cells(
        representatives, len(feature_cols), max(max_cell_size, num_candidates)
    )
    queries = materialize(_route_to_cells(_search_radii(cells, num_candidates), levels))
    candidates = _search_cells(
        queries, cells, num_candidates, _QUERIES_PER_CELL_POINT * max_cell_size
    )
    nearest = top_per_key(
        candidates, ["visitor"], ["distance", "neighbour"], num_candidates
    )
    neighbours_by_query = aggregate(
        nearest,
        ["visitor"],
        nearest="sort_array(collect_list(struct(distance, neighbour)))",
    )
    neighbours_by_point = neighbours_by_query.join(
        cells.selectExpr("id AS visitor", "point"), "visitor"
    ).drop("visitor")
    return (
        lookup(points, neighbours_by_point, ["point"])
        .selectExpr(
            "id",
            f"posexplode(slice(filter(nearest, n -> n.neighbour != id), 1, {k:d})) AS (place, n)",
        )
        .selectExpr(f"id AS {key}", "place + 1 AS rank", "n.neighbour", "n.distance")
    )


def _partition_into_cells(
    points: DataFrame, dimensions: int, max_cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned ``cell``, and the splits made at each level.

    ``reach`` is the diagonal of the parent cell's bounding box. It bounds the search radius when a
    point's own cell has too few points. Only points in oversized cells continue to the next level,
    so a single dense region does not cause all other points to be sketched and written again.
    """
    materializer = IterationMaterializer()
    levels = []
    leaf_cells = []
    cells = materializer.store(
        points.selectExpr("*", "'' AS cell", "double('inf') AS reach")
    )
    while not (
        splits := materialize(_plan_splits(cells, dimensions, max_cell_size))
    ).isEmpty():
        if levels:
            leaf_cells.append(materialize(lookup(cells, splits, ["cell"], "left_anti")))
        levels.append(splits)
        child_cells = lookup(cells, splits, ["cell"], "inner").selectExpr(
            "id",
            "point",
            "copy",
            f"concat_ws('/', cell, {_child_cell_index('point[axis]')}) AS cell",
            "diagonal AS reach",
        )
        cells = materializer.store(child_cells)
    return union_all([cells, *leaf_cells]), levels


def _plan_splits(cells: DataFrame, dimensions: int, max_cell_size: int) -> DataFrame:
    """Choose the highest-variance ``axis`` and its ``cuts`` per oversized cell. At least one cut separates points."""
    quantiles = literal_list(
        (i + 1) / (_CUTS_PER_SPLIT + 1) for i in range(_CUTS_PER_SPLIT)
    )
    coords = [f"point[{axis}]" for axis in range(dimensions)]
    axis_stats = [
        f"struct(min({coord}) < max({coord}) AS varies, stddev({coord}) AS width, {axis} AS axis, "
        f"min({coord}) AS low, max({coord}) AS high, "
        f"array_append(percentile_approx({coord}, array({quantiles}), 200), avg({coord})) AS cuts)"
        for axis, coord in enumerate(coords)
    ]
    squared_diagonal = " + ".join(
        f"pow(max({coord}) - min({coord}), 2)" for coord in coords
    )
    interior_cuts = "array_distinct(filter(widest.cuts, cut -> cut >= widest.low AND cut < widest.high))"
    return (
        aggregate(
            cells,
            ["cell"],
            size="count(*)",
            widest=f"array_max(array({', '.join(axis_stats)}))",
            diagonal=f"sqrt({squared_diagonal})",
        )
        .where(f"size > {max_cell_size:d}")
        .selectExpr(
            "cell", "diagonal", "widest.axis", "widest.low", f"{interior_cuts} AS cuts"
        )
        .selectExpr(
            "cell", "diagonal", "axis", "IF(size(cuts) = 0, array(low), cuts) AS cuts"
        )
    )


def _child_cell_index(coord: str) -> str:
    """Build the SQL expression for a coordinate's child cell index, which is NULL if the cell was not split."""
    return f"array_size(filter(cuts, cut -> cut < {coord}))"


def _search_radii(cells: DataFrame, num_candidates: int) -> DataFrame:
    """Return one query (``visitor``) per distinct point, with a ``radius`` covering at least ``num_candidates`` points."""

    def compute_radii(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = cell_pdf[cell_pdf["copy"] == 1]
        radius = query_pdf["reach"].to_numpy()
        if len(cell_pdf) >= num_candidates:
            radius = _find_nearest_targets(
                query_pdf["point"], cell_pdf["point"], num_candidates
            )[1].max(axis=1)
        return pd.DataFrame(
            {
                "visitor": query_pdf["id"],
                "point": query_pdf["point"],
                "radius": radius * _RADIUS_MARGIN,
            }
        )

    schema = "visitor string, point array<double>, radius double"
    return (
        repartition_for_fanout(cells, "cell")
        .groupBy("cell")
        .applyInPandas(compute_radii, schema)
    )


def _route_to_cells(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Route each query down the split tree to every child cell within its search radius."""
    queries = queries.selectExpr("*", "'' AS cell")
    children = f"sequence({_child_cell_index('point[axis] - radius')}, {_child_cell_index('point[axis] + radius')})"
    for splits in levels:
        queries = (
            lookup(queries, splits, ["cell"])
            .selectExpr(
                "visitor",
                "point",
                "radius",
                "cell",
                f"explode_outer({children}) AS child",
            )
            .selectExpr(
                "visitor", "point", "radius", "concat_ws('/', cell, child) AS cell"
            )
        )
    return queries


def _search_cells(
    queries: DataFrame, cells: DataFrame, num_candidates: int, bucket_size: int
) -> DataFrame:
    """Find each query's nearest points in every cell it was routed to. Hot cells are salted into multiple buckets."""

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or cell_pdf.empty:
            return pd.DataFrame(columns=["visitor", "neighbour", "distance"])
        indices, distances = _find_nearest_targets(
            query_pdf["point"], cell_pdf["point"], min(num_candidates, len(cell_pdf))
        )
        query_idx, candidate_idx = np.nonzero(
            distances <= query_pdf["radius"].to_numpy()[:, None]
        )
        return pd.DataFrame(
            {
                "visitor": query_pdf["visitor"].to_numpy()[query_idx],
                "neighbour": cell_pdf["id"].to_numpy()[
                    indices[query_idx, candidate_idx]
                ],
                "distance": distances[query_idx, candidate_idx],
            }
        )

    bucket_counts = aggregate(
        queries, ["cell"], parties=f"ceil(count(*) / {bucket_size:d})"
    )
    salted_key = ("cell", "party")
    salted_queries = lookup(queries, bucket_counts, ["cell"]).selectExpr(
        "*", "pmod(xxhash64(visitor), parties) AS party"
    )
    targets = lookup(cells, bucket_counts, ["cell"], "inner").selectExpr(
        "cell", "id", "point", "explode(sequence(0, parties - 1)) AS party"
    )
    cogrouped = (
        repartition_for_fanout(salted_queries, *salted_key)
        .groupBy(*salted_key)
        .cogroup(repartition_for_fanout(targets, *salted_key).groupBy(*salted_key))
    )
    return cogrouped.applyInPandas(
        search_cell, "visitor string, neighbour string, distance double"
    )


def _find_nearest_targets(
    queries: pd.Series, targets: pd.Series, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest targets for each query, unsorted."""
    queries = np.stack(queries.to_numpy())
    target_coords = np.stack(targets.to_numpy(), axis=1)
    indices, distances = [], []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        squared_distances = sum(
            np.square(batch[:, axis, None] - coords)
            for axis, coords in enumerate(target_coords)
        )
        indices.append(np.argpartition(squared_distances, k - 1, axis=1)[:, :k].copy())
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, indices[-1], axis=1))
        )
    return np.concatenate(indices), np.concatenate(distances)
