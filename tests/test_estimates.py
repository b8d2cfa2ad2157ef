"""Tests for model accuracy on held-out data and for the error bounds of sketches and random sampling."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from careerrank.config import CAREER_SCORES, DEFAULTS
from careerrank.learning.fitting import with_estimate, with_probability
from careerrank.learning.link_classifier import train_link_classifier
from careerrank.learning.seasons import forecast_next_prime
from careerrank.models.feed_audits import distinct_players
from careerrank.models.requests import random_careers
from careerrank.models.score_audits import QUANTILES
from careerrank.plans.build import Build
from careerrank.queries import audits, careers, links, rankings, scores
from careerrank.sources.schemas import (
    ADVANCED_FEED,
    LEGACY_STINT_FEED,
    MODERN_PLAYER_FEED,
)
from tests.support import assert_same_rows, create_df

EXAMPLES_SCHEMA = "id int, x double, label boolean, split string"


def load_score_vectors(sql_tables, folder: str) -> dict[str, np.ndarray]:
    rows = sql_tables(folder).rows(
        f"SELECT player_id, {', '.join(CAREER_SCORES)} FROM export_career_scores"
    )
    return {
        player_id: np.array(vector) for player_id, *vector in rows if None not in vector
    }


def compute_relative_mse(pdf, label_col: str, prediction_col: str) -> float:
    """Return the test-set mean squared error relative to a baseline that predicts the training mean."""
    train, test = (pdf[pdf.split == split] for split in ("train", "test"))
    y_true = test[label_col].astype(float)
    return ((test[prediction_col] - y_true) ** 2).mean() / (
        (train[label_col].astype(float).mean() - y_true) ** 2
    ).mean()


def parse_reported_metric(reports: pytest.LogCaptureFixture, label: str) -> float:
    return float(re.search(rf"{label}: (\S+)", reports.text)[1])


@pytest.mark.parametrize("inputs", ["messy_folder", "sample_folder"])
def test_link_classifier_scores_every_candidate(
    spark, sql_tables, request, reports, inputs
):
    folder = request.getfixturevalue(inputs)
    result = links.learn_link_classifier(spark, folder)
    sql_tables(folder).assert_matches(
        result.where("probability BETWEEN 0 AND 1").drop("probability"),
        """SELECT old_player_id, modern_player_id,
                  CASE WHEN bool_or(verdict = 'different') THEN false WHEN bool_or(verdict = 'same') THEN true END
                      AS label,
                  CASE WHEN label IS NULL THEN 'unlabelled' WHEN modern_player_id % 5 = 0 THEN 'test' ELSE 'train' END
                      AS split
           FROM score_candidate_pairs LEFT JOIN link_reviews USING (old_player_id, modern_player_id) GROUP BY 1, 2""",
    )
    if inputs == "sample_folder":
        test = result.where("split = 'test'").toPandas()
        positive_probs = test.probability[test.label].to_numpy()
        negative_probs = test.probability[~test.label].to_numpy()
        auc = (positive_probs[:, None] > negative_probs).mean()
        assert auc >= 0.88
        assert parse_reported_metric(
            reports, f"on {len(test)} test pairs"
        ) == pytest.approx(auc, abs=1e-3)


def test_link_classifier_uses_seasons_far_from_provider_cutover(spark, messy, reports):
    build = Build.from_folder(spark, messy.folder)
    modern_feed = messy.read(MODERN_PLAYER_FEED)
    perturbed_feed = modern_feed.withColumn(
        "age", expr("IF(season = '2024-25', age + player_id % 20, age)")
    )
    baseline_rows, perturbed_rows = (
        train_link_classifier(
            build.candidate_pairs, messy.read(LEGACY_STINT_FEED), feed, build.reviews
        ).collect()
        for feed in (modern_feed, perturbed_feed)
    )
    assert (
        max(
            abs(a.probability - b.probability)
            for a, b in zip(sorted(baseline_rows), sorted(perturbed_rows), strict=True)
        )
        > 1e-3
    )
    assert re.search(r"Left [1-9]\d* implausible modern counts out", reports.text)


def test_no_feature_is_clipped(spark):
    rows = [
        *((n, n, n > 9, "train") for n in range(20)),
        (98, 1e4, None, "test"),
        (99, 1e5, None, "test"),
    ]
    outlier, larger_outlier = sorted(
        with_estimate(create_df(spark, EXAMPLES_SCHEMA, rows), ["x"], "label")
        .where("id > 90")
        .collect()
    )
    assert outlier.estimate < larger_outlier.estimate


def test_win_rate_estimates_outperform_mean_baseline(
    spark, sql_tables, sample_folder, reports
):
    result = scores.estimate_missing_win_rates(spark, sample_folder)
    sql_tables(sample_folder).assert_matches(
        result.where("abs(estimate) < 1").drop("estimate"),
        """SELECT player_id, season, ws_per_48,
                  CASE WHEN ws_per_48 IS NULL THEN 'missing' WHEN season[4] IN ('0', '5') THEN 'test' ELSE 'train' END
                      AS split
           FROM enrich_seasons WHERE games_played * min_per_game >= 500""",
    )
    assert (
        math.sqrt(compute_relative_mse(result.toPandas(), "ws_per_48", "estimate"))
        <= 0.65
    )
    rmse = (
        result.where("split = 'test'")
        .selectExpr("sqrt(avg(pow(estimate - ws_per_48, 2)))")
        .first()[0]
    )
    assert parse_reported_metric(reports, "test seasons") == pytest.approx(rmse)


def test_prime_forecasts_outperform_base_rate(
    spark, sql_tables, sample_folder, reports
):
    result = scores.forecast_next_prime(spark, sample_folder)
    sql_tables(sample_folder).assert_matches(
        result.where("probability BETWEEN 0 AND 1").drop("probability"),
        """SELECT now.player_id, now.season,
                  if(now.season = '2025-26', NULL, coalesce(later.peak_z >= 1, false)) AS next_prime,
                  CASE WHEN now.season <= '2019-20' THEN 'train' WHEN now.season < '2025-26' THEN 'test'
                       ELSE 'forecast' END AS split
           FROM peak_scores AS now LEFT JOIN peak_scores AS later
               ON later.player_id = now.player_id AND later.season[:4]::INT = now.season[:4]::INT + 1
           WHERE now.peak_z IS NOT NULL AND now.season >= '1996-97'""",
    )
    assert compute_relative_mse(result.toPandas(), "next_prime", "probability") <= 0.9
    brier_score = (
        result.where("split = 'test'")
        .selectExpr("avg(pow(probability - int(next_prime), 2))")
        .first()[0]
    )
    assert parse_reported_metric(reports, "test seasons") == pytest.approx(brier_score)


def test_forecasts_do_not_leak_future_data(spark, sample_folder):
    peak_scores = Build.from_folder(spark, sample_folder).peak_scores
    with_future, without_future = (
        forecast_next_prime(history, DEFAULTS)
        .where("season = '2021-22'")
        .drop("next_prime")
        for history in (peak_scores, peak_scores.where("season <= '2021-22'"))
    )
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("fit", [with_probability, with_estimate])
def test_holdout_labels_do_not_leak_into_training(spark, fit):
    train = [(n, None if n == 3 else n, n > 9, "train") for n in range(20)]
    with_true_label, with_false_label = (
        fit(
            create_df(spark, EXAMPLES_SCHEMA, [*train, (99, 1e6, label, "test")]),
            ["x"],
            "label",
        ).drop("label")
        for label in (True, False)
    )
    assert_same_rows(with_true_label, with_false_label)


def test_handles_single_class_or_empty_training_set(spark):
    single_class_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(1, 1.0, True, "train"), (2, 2.0, True, "train"), (3, 3.0, False, "test")],
    )
    assert {
        row.probability
        for row in with_probability(single_class_df, ["x"], "label").collect()
    } == {0.5}
    assert (
        with_estimate(single_class_df.where("split = 'test'"), ["x"], "label")
        .first()
        .estimate
        is None
    )


def test_archetypes_are_tight_clusters(spark, sql_tables, sample_folder, reports):
    vectors_by_player = load_score_vectors(sql_tables, sample_folder)
    result = careers.career_archetypes(spark, sample_folder).toPandas()
    assert sorted(result.player_id) == sorted(vectors_by_player)
    assert set(result.archetype) == set(range(6))
    vectors = np.stack([vectors_by_player[player_id] for player_id in result.player_id])
    centroids = np.stack(
        [vectors[result.archetype == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(vectors)), result.archetype]
    )
    assert (distances.argmin(axis=1) == result.archetype).mean() >= 0.9
    assert (result.distance**2).sum() <= 0.35 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    for cluster, size in result.archetype.value_counts().items():
        assert (
            f"archetype {cluster}, careers {size}, mean_peak_z {centroids[cluster][0]:g}"
            in reports.text
        )


def test_similar_careers_are_exact_nearest_neighbors(spark, sql_tables, sample_folder):
    vectors_by_player = load_score_vectors(sql_tables, sample_folder)
    vectors = np.stack(list(vectors_by_player.values()))
    expected = [
        (player_id, rank, float(distance))
        for player_id, vector in vectors_by_player.items()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6], start=1
        )
    ]
    assert_same_rows(
        rankings.similar_careers(spark, sample_folder).drop("similar_id"), expected
    )


@pytest.mark.parametrize("query", [careers.career_archetypes, rankings.similar_careers])
def test_handles_two_careers_or_empty_input(spark, tiny_folder, empty_folder, query):
    assert (query(spark, tiny_folder).count(), query(spark, empty_folder).count()) == (
        2,
        0,
    )


@pytest.mark.parametrize("inputs", ["messy_folder", "sample_folder", "empty_folder"])
def test_quantiles_are_within_rank_error_bounds(spark, sql_tables, request, inputs):
    folder = request.getfixturevalue(inputs)
    values_by_group = defaultdict(list)
    unpivot_sql = "UNPIVOT (SELECT season, peak_z, winning_z, era_score FROM season_scores) ON COLUMNS(* EXCLUDE season)"
    for season, score, value in sql_tables(folder).rows(unpivot_sql):
        values_by_group[score, season].append(value)
        values_by_group[score, "all"].append(value)
    result = audits.approx_score_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:3] for row in result),
        [(*group, len(values)) for group, values in values_by_group.items()],
    )
    for row in result:
        sorted_values = sorted(values_by_group[row.score, row.season])
        size = row.value_count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.0005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.0005) * size) + 1, size)
            assert (
                sorted_values[min_rank - 1] - 1e-9
                <= row[name]
                <= sorted_values[max_rank - 1] + 1e-9
            )


@pytest.mark.parametrize("inputs", ["messy_folder", "empty_folder"])
def test_small_distinct_counts_are_exact(spark, sql_tables, request, inputs):
    folder = request.getfixturevalue(inputs)
    sql_tables(folder).assert_matches(
        audits.approx_distinct_players(spark, folder),
        """SELECT feed, season, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
                  count(DISTINCT name) AS distinct_names
           FROM (SELECT 'advanced_feed' AS feed, season, slug AS id, name FROM advanced_feed
                 UNION ALL SELECT 'legacy_stint_feed', season, slug, name FROM legacy_stint_feed
                 UNION ALL SELECT 'modern_player_feed', season, player_id::VARCHAR, player_name FROM modern_player_feed)
           GROUP BY feed, ROLLUP (season)""",
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed = spark.range(200_000).selectExpr(
        "string(id % 2) AS season", "string(id) AS slug", "string(NULL) AS name"
    )
    counts, counts_with_duplicates = (
        distinct_players(df, ADVANCED_FEED, "slug", "name").drop("row_count").collect()
        for df in (feed.coalesce(1), feed.union(feed).repartition(5))
    )
    assert_same_rows(counts, counts_with_duplicates)
    for row in counts:
        assert row.distinct_ids == pytest.approx(
            100_000 if row.season else 200_000, rel=0.05
        )
        assert row.distinct_names == 0


def test_sampling_is_uniform_and_deterministic(spark):
    profiles = spark.range(10).selectExpr(
        "string(id) AS player_id", "'Someone' AS player_name"
    )
    requests = spark.range(5000).selectExpr("id AS request_id", "'surprise' AS kind")
    samples = random_careers(requests, profiles).collect()
    counts = Counter(sample.player_id for sample in samples)
    assert len(counts) == 10
    assert all(abs(count - 500) <= 2 + 5 * math.sqrt(450) for count in counts.values())
    assert_same_rows(
        random_careers(
            requests.union(requests).repartition(3), profiles.repartition(4)
        ),
        samples,
    )
    assert sorted(random_careers(requests, profiles, seed=1).collect()) != sorted(
        samples
    )
    assert random_careers(requests, profiles.limit(0)).isEmpty()


def test_every_surprise_request_gets_one_career(spark, sql_tables, messy_folder):
    samples = rankings.random_careers(spark, messy_folder).collect()
    tables = sql_tables(messy_folder)
    request_ids = tables.rows(
        "SELECT DISTINCT request_id FROM site_requests WHERE kind = 'surprise'"
    )
    assert_same_rows((sample[:1] for sample in samples), request_ids)
    assert {sample[1:] for sample in samples} <= set(
        tables.rows("SELECT player_id, player_name FROM export_career_scores")
    )
