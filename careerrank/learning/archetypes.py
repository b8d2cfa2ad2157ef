"""Cluster careers into archetypes based on their four scores."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from careerrank.config import CAREER_SCORES
from careerrank.models.ranking import filter_fully_scored
from careerrank.operators.joins import aggregate
from careerrank.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_ARCHETYPES = 6


def cluster_careers(
    profiles: DataFrame, k: int = NUM_ARCHETYPES, seed: int = 0
) -> DataFrame:
    """Return each fully scored career's k-means ``archetype`` and its ``distance`` from the cluster centroid."""
    points = filter_fully_scored(profiles).select(
        "player_id",
        *CAREER_SCORES,
        array_to_vector(array(*CAREER_SCORES)).alias("features"),
    )
    k = points.select(*CAREER_SCORES).distinct().limit(k).count()
    if k < 2:
        return points.selectExpr("player_id", "0 AS archetype", "double(0) AS distance")
    # Fitting fails if initialisation finds fewer than k centroids, and each step may find just one outlier.
    model = KMeans(
        k=k, initSteps=k, seed=seed, tol=0.01, predictionCol="archetype"
    ).fit(points)
    assignments = materialize(model.transform(points).drop("features"))

    mean_exprs = {f"mean_{score}": f"avg({score})" for score in CAREER_SCORES}
    centroids = aggregate(
        assignments, ["archetype"], careers="count(*)", **mean_exprs
    ).toArrow()
    for centroid in centroids.to_pylist():
        log.info(
            "%s", ", ".join(f"{name} {value:g}" for name, value in centroid.items())
        )
    squared_distance = " + ".join(
        f"pow({score} - mean_{score}, 2)" for score in CAREER_SCORES
    )
    return assignments.join(
        profiles.sparkSession.createDataFrame(centroids), "archetype"
    ).selectExpr("player_id", "archetype", f"sqrt({squared_distance}) AS distance")
