"""Compute the k-skyband: the points dominated by fewer than k others, with exact dominator counts.

Every dominator of a skyband point is also in the skyband, and every point outside it is dominated by
at least k skyband points. A point can therefore be pruned once it has k dominators, and counting
among the remaining points gives the same membership and counts as counting among all points.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from careerrank.operators.joins import aggregate, lookup
from careerrank.session import register_module_by_value
from careerrank.sources.scratch import IterationMaterializer

register_module_by_value(__name__)

LEADERS_PER_PASS = 20_000
_COMPARISON_BATCH_SIZE = 256


def skyband(
    df: DataFrame,
    axes: Sequence[str],
    limit: int,
    leaders_per_pass: int = LEADERS_PER_PASS,
) -> DataFrame:
    """Return the rows dominated by fewer than ``limit`` rows, with the dominator count as ``dominated_by``.

    A row dominates another if it is at least as high on all non-null ``axes`` and higher on at least one.

    A point can only be dominated by one with a higher coordinate sum. Each pass broadcasts the pending points
    with the highest sums (the leaders), finalizing their counts, and every pending point counts its dominators
    among them without a shuffle. The first few hundred leaders prune nearly all points, so the number of passes
    depends on the size of the skyband, not on the input's size or partitioning. ``df`` is read twice.
    """
    axes = list(axes)
    materializer = IterationMaterializer()
    sort_order = [desc(expr(" + ".join(axes))), *map(desc, axes)]
    points = aggregate(df, axes, copies="count(*)").selectExpr(
        "*", "0L AS dominated_by", "false AS settled"
    )
    points = materializer.store(points)
    has_more = True
    while has_more:
        pending = points.where("NOT settled")
        leaders = (
            pending.orderBy(*sort_order).limit(leaders_per_pass).toArrow().to_pandas()
        )
        retained = pending.mapInPandas(
            partial(_prune_dominated, leaders, axes, limit), points.schema
        )
        points = materializer.store(points.where("settled").union(retained))
        has_more = len(leaders) == leaders_per_pass
    return lookup(df, points.select(*axes, "dominated_by"), axes, "inner")


def _prune_dominated(
    leaders: pd.DataFrame, axes: list[str], limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Add the dominators among ``leaders`` to each point's count, and drop points whose count reaches ``limit``."""
    leader_coords = leaders[axes].to_numpy()
    weights = leaders["copies"].to_numpy()
    index = leaders.set_index(axes).index
    for points in batches:
        coords = points[axes].to_numpy()
        is_leader = points.set_index(axes).index.isin(index)
        # A leader weakly dominates itself, so subtract its own row count up front.
        counts = np.array(points["dominated_by"] - is_leader * points["copies"])
        active_idx = np.arange(len(points))
        for start in range(0, len(leader_coords), _COMPARISON_BATCH_SIZE):
            chunk = slice(start, start + _COMPARISON_BATCH_SIZE)
            counts[active_idx] += _count_weak_dominators(
                coords[active_idx], leader_coords[chunk], weights[chunk]
            )
            active_idx = active_idx[counts[active_idx] < limit]
        yield points.assign(dominated_by=counts, settled=is_leader).iloc[active_idx]


def _count_weak_dominators(
    points: np.ndarray, candidates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each point, sum the weights (row counts) of the candidates that are at least as high on every axis."""
    weakly_dominated = np.ones((len(points), len(candidates)), dtype=bool)
    for axis in range(points.shape[1]):
        weakly_dominated &= candidates[:, axis] >= points[:, axis, None]
    return np.einsum("ij,j->i", weakly_dominated, weights)
