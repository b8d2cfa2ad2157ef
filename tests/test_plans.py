"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re
from collections import Counter

import pytest

from careerrank.config import DEFAULTS
from careerrank.models import conform, linkage, ranking
from careerrank.models.careers import Identity
from careerrank.operators.joins import aggregate, broadcast_if_small, lookup
from careerrank.plans.build import Build
from careerrank.sources import files, scratch
from tests.support import executed_plan, create_df


@pytest.fixture
def skew_at_small_sizes(configure):
    """Lower the AQE skew join thresholds to kilobytes and disable automatic broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.mark.usefixtures("skew_at_small_sizes")
def test_lookup_splits_hot_key_across_tasks(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup(df, aggregate(df, ["key"], size="count(*)"), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.usefixtures("skew_at_small_sizes")
def test_identity_join_splits_hot_id_across_tasks(spark):
    links_df = spark.range(30_000).selectExpr(
        "IF(id < 20000, 'hot', string(id)) AS player_id",
        "md5(string(id)) AS canonical_player_id",
    )
    seasons_df = create_df(
        spark,
        "player_id string, season string",
        [("hot", "a"), ("hot", "b"), ("unlinked", "a")],
    )
    rows = (
        Identity.of_links(links_df)
        .attach(seasons_df)
        .selectExpr("struct(*) AS pair", "spark_partition_id()")
        .collect()
    )
    pairs, partition_ids = zip(*rows)
    assert (
        len(set(pairs)) == len(pairs) == 40_001
        and ("unlinked", "a", "unlinked") in pairs
    )
    assert max(Counter(partition_ids).values()) < len(pairs) / 3


def test_duplicates_are_dropped_before_shuffle(spark, messy_folder):
    plan = executed_plan(
        Build.from_folder(spark, messy_folder).raw(conform.ADVANCED_STATS)
    )
    assert (
        len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_linkage_prunes_columns_and_pushes_down_season_filter(spark, configure, messy):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(linkage.boundary_records(Build(messy).totals, DEFAULTS))
    feed_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "_feed" in line
    ]
    assert len(feed_scans) == 2
    for scan in feed_scans:
        assert "GreaterThanOrEqual(season,1992-93)" in scan
        assert not re.search("pts|points", scan.partition("ReadSchema")[2])


def test_season_filter_is_pushed_down_to_all_feeds_and_seasons_are_joined_once(
    spark, configure, messy
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = executed_plan(
        Build(messy).enriched_seasons.where("season BETWEEN '1995-96' AND '1996-97'")
    )
    feed_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "_feed" in line
    ]
    assert len(feed_scans) == 3 and all(
        "GreaterThanOrEqual(season,1995-96)" in scan for scan in feed_scans
    )
    assert len(re.findall(r"Join.*_match", plan)) == 1
    assert plan.count("Exchange") <= 9


def test_season_scoring_does_not_shuffle(spark, configure, messy):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build = Build(messy)
    for scores_df in (build.peak_scores, build.era_scores):
        assert not re.search(r"(?<!Broadcast)Exchange|Window", executed_plan(scores_df))


def test_leaderboard_uses_top_k_without_shuffle(spark, messy_folder):
    plan = executed_plan(
        ranking.leaderboard(
            Build.from_folder(spark, messy_folder).profiles, DEFAULTS.weights
        )
    )
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "max_bytes, strategy", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, strategy):
    assert strategy in executed_plan(
        spark.range(9).join(broadcast_if_small(spark.range(50), max_bytes), "id")
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_checkpoint_folder(spark)
    written_files = scratch.materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in written_files
    )


def test_iteration_materializer_keeps_only_latest_iteration(spark):
    materializer = scratch.IterationMaterializer()
    first_df = materializer.store(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = materializer.store(first_df.where("id > 0"))
    assert second_df.count() == 2 and not any(
        files.exists(spark, path) for path in first_files
    )
