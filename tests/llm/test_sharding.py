"""Tests for shard assignment against a plain sort."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from careerrank.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, executed_plan


def assert_sharded(rows: list, num_shards: int, tolerance: float) -> None:
    """Assert that slots are contiguous and each shard boundary is within ``tolerance`` bytes of its target offset."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    offsets = list(
        accumulate(sum(row.size for row in shard_rows) for shard_rows in rows_by_shard)
    )
    assert offsets == pytest.approx(
        [offsets[-1] * (i + 1) / num_shards for i in range(num_shards)], abs=tolerance
    )


def test_sample_shards_are_balanced(spark, sample_folder, sample_rows):
    rows = queries.balanced_shards(spark, sample_folder).collect()
    encoded = [(row[0], row[1].encode()) for row in sample_rows]
    assert_same_rows(
        (row[:3] for row in rows),
        [(i, len(text) + 1, zlib.crc32(text)) for i, text in encoded],
    )
    groups = Counter((row.text_crc32, row.size) for row in rows)
    assert_sharded(
        rows,
        queries.NUM_SHARDS,
        max(size * count for (_, size), count in groups.items()) / 2,
    )
    assert len({(row.text_crc32, row.size, row.shard) for row in rows}) == len(groups)


@pytest.mark.parametrize("partitions", ["8", "60"])
def test_groups_smaller_than_a_shard_are_not_split_at_zero_tolerance(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    docs = documents(
        spark, [(n, "heavy" if n % 3 == 0 else f"{n % 11:05}") for n in range(3300)]
    )
    rows = sharding.assign_shards(docs, 7, tolerance=0).collect()
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text in shard_counts if shard_counts[text] > 1] == ["heavy"]
    assert_sharded(rows, 7, 200 * 6 / 2)


def test_only_groups_larger_than_a_shard_are_split(spark):
    docs = documents(
        spark,
        [(n, "hot text" if n % 3 == 0 else f"text {n % 1000}") for n in range(6000)],
    )
    sharded_df = sharding.assign_shards(docs, 7, tolerance=0.05)
    rows = sharded_df.collect()
    shards_by_text = defaultdict(set)
    assert_sharded(rows, 7, 0.05 * sum(row.size for row in rows) / 7)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    assert executed_plan(sharded_df).partition("Initial Plan")[0].count("Exchange") == 1


def test_slots_follow_key_order_regardless_of_partition_count(spark, configure):
    ids = [
        -(2**63),
        *range(-200, 200),
        *(7**power for power in range(3, 22)),
        2**63 - 1,
    ]
    docs = documents(spark, [(doc_id, "x" * (doc_id % 40)) for doc_id in ids])
    results = []
    for partitions in ("8", "40"):
        configure({"spark.sql.shuffle.partitions": partitions})
        rows = sharding.assign_shards(docs, 3, tolerance=0, key=col("doc_id")).collect()
        results.append(sorted(rows, key=lambda row: (row.shard, row.slot)))
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0]] == ids
    assert_sharded(results[0], 3, 20)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "one", "none"]
)
def test_every_row_is_written_once(spark, tmp_path, rows):
    docs = documents(spark, rows)
    folder = str(tmp_path / "shards")
    sharding.write_shards(docs, folder, 4)
    reader = spark.read.schema(
        "doc_id bigint, text string, key string, size bigint, slot bigint, shard int"
    )
    actual = reader.parquet(folder).collect()
    assert_same_rows(
        (row[:4] for row in actual),
        [(*row[:2], "key", len((row[1] or "").encode()) + 1) for row in rows],
    )
    assert_sharded(actual, 4, max((row.size for row in actual), default=0) / 2)
