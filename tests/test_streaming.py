"""Streaming tests for out-of-order data, restarts and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careerrank.config import DEFAULTS
from careerrank.jobs import ingest
from careerrank.models.conform import LEGACY_TOTALS
from careerrank.plans.build import Build
from careerrank.sources import schemas
from careerrank.sources.inputs import Inputs
from careerrank.streaming import feeds, requests
from careerrank.streaming.runner import (
    StreamCheckpoint,
    run_available_now,
    read_file_stream,
    replay_as_stream,
)
from tests import leagues
from tests.support import assert_same_rows


class LandingFolder:
    """A landing directory read as a streaming source, one file per micro-batch."""

    def __init__(self, spark, folder: Path, table: schemas.Table):
        self.folder, self.table = folder / "inbox", table
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            leagues.to_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def split_out_of_order_batches(table: schemas.Table) -> tuple[list[dict], list[dict]]:
    """Shuffle rows into two batches so that corrections precede their originals and duplicates span batches."""
    rows = leagues.build_messy_league()[table]
    random.Random(3).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once after the second micro-batch is written but before it is committed, so a restart replays it."""
    original_for_each_batch = StreamCheckpoint.for_each_batch
    pending_errors = [InterruptedError("staged stop")]

    def patched_for_each_batch(self, stream, handle):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_for_each_batch(self, stream, handle_then_fail)

    monkeypatch.setattr(StreamCheckpoint, "for_each_batch", patched_for_each_batch)


FEED_STREAMS = {
    "stream_modern_totals": (
        schemas.MODERN_PLAYER_FEED,
        schemas.RAW_MODERN_TOTALS,
        lambda stream, build, warehouse: feeds.maintain_modern_totals(
            stream, warehouse, DEFAULTS.calendar
        ),
    ),
    "stream_legacy_totals": (
        schemas.LEGACY_STINT_FEED,
        schemas.RAW_LEGACY_TOTALS,
        lambda stream, build, warehouse: feeds.maintain_legacy_totals(
            stream, warehouse, DEFAULTS.calendar
        ),
    ),
    "stream_peak_scores": (
        schemas.ADVANCED_FEED,
        schemas.PEAK_SCORES,
        lambda stream, build, warehouse: feeds.maintain_peak_scores(
            stream, build.totals, warehouse, DEFAULTS
        ),
    ),
    "stream_feed_arrivals": (
        schemas.ADVANCED_FEED,
        schemas.FEED_ARRIVALS,
        lambda stream, build, warehouse: feeds.count_arrivals(stream, warehouse),
    ),
}


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("name", FEED_STREAMS)
def test_restarted_stream_matches_batch_result(
    spark, sql_tables, messy_folder, warehouse, tmp_path, name
):
    feed, target_table, job = FEED_STREAMS[name]
    landing = LandingFolder(spark, tmp_path, feed)
    build = Build.from_folder(spark, messy_folder)
    for rows in split_out_of_order_batches(feed):
        landing.deliver(rows)
    with pytest.raises(StreamingQueryException, match="staged stop"):
        run_available_now(job(landing.stream, build, warehouse))
    run_available_now(job(landing.stream, build, warehouse))
    sql_tables(messy_folder).assert_matches(
        warehouse.read(target_table).drop("pull_month"), f"FROM {name}"
    )


def test_streamed_stints_merge_into_batch_loaded_table(spark, warehouse, tmp_path):
    def make_stint(slug: str, team: str, games: int, month: int) -> dict:
        pulled_at = leagues.FIRST_PULL.replace(month=month)
        return {
            "slug": slug,
            "season": "1990-91",
            "team": team,
            "games_played": games,
            "pulled_at": pulled_at,
        }

    initial_stints = [
        make_stint("traded", "RED", 60, 8),
        make_stint("traded", "BLUE", 20, 8),
        make_stint("loyal", "RED", 70, 8),
    ]
    inputs = Inputs(
        spark,
        leagues.write_inputs(tmp_path / "inputs", {LEGACY_TOTALS.feed: initial_stints}),
    )
    ingest.reload_table(inputs, warehouse, LEGACY_TOTALS, DEFAULTS.calendar)
    landing = LandingFolder(spark, tmp_path, LEGACY_TOTALS.feed)
    landing.deliver(
        [make_stint("traded", "BLUE", 21, 9), make_stint("loyal", "RED", 5, 7)]
    )
    run_available_now(
        feeds.maintain_legacy_totals(landing.stream, warehouse, DEFAULTS.calendar)
    )
    totals_df = warehouse.read(LEGACY_TOTALS.table).select(
        "slug", "team", "games_played"
    )
    assert_same_rows(totals_df, [("traded", "RED", 81), ("loyal", "RED", 70)])
    assert warehouse.read(schemas.CURRENT_STINTS).count() == 3


def test_legacy_merge_fails_when_stints_table_is_missing(messy, warehouse):
    feed_df = messy.read(LEGACY_TOTALS.feed)
    warehouse.replace(
        LEGACY_TOTALS.table, LEGACY_TOTALS.rows(feed_df, DEFAULTS.calendar)
    )
    with pytest.raises(FileNotFoundError, match="restore"):
        ingest.merge_legacy_pulls(feed_df, warehouse, DEFAULTS.calendar)


def test_correction_rescores_only_affected_partition_and_can_empty_it(
    spark, tiny_folder, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path, schemas.ADVANCED_FEED)
    rows = leagues.build_tiny_league()[schemas.ADVANCED_FEED]
    job = feeds.maintain_peak_scores(
        landing.stream,
        Build.from_folder(spark, tiny_folder).totals,
        warehouse,
        DEFAULTS,
    )
    landing.deliver(rows)
    run_available_now(job)
    files_before = set(warehouse.read(schemas.PEAK_SCORES).inputFiles())
    null_correction = {
        "win_shares_per_48_minutes": None,
        "pulled_at": leagues.FIRST_PULL.replace(month=10),
    }
    landing.deliver(
        [row | null_correction for row in rows if row["season"] == "1996-97"]
    )
    run_available_now(job)
    assert dict(
        warehouse.read(schemas.PEAK_SCORES).groupBy("season").count().collect()
    ) == {"1995-96": 3, "1997-98": 3}
    changed_files = files_before ^ set(warehouse.read(schemas.PEAK_SCORES).inputFiles())
    assert {Path(path).parent.name for path in changed_files} == {"season=1996-97"}


def test_requests_are_answered_exactly_once_across_restarts(
    spark, sql_tables, messy_folder, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path, schemas.SITE_REQUESTS)
    build = Build.from_folder(spark, messy_folder)
    static_dfs = (
        build.profiles,
        build.inputs.read(schemas.SAVED_DESCRIPTIONS),
        build.weight_mixes,
    )
    first_batch, second_batch = split_out_of_order_batches(schemas.SITE_REQUESTS)
    for rows in (first_batch, second_batch + first_batch):
        landing.deliver(rows)
        run_available_now(
            requests.answer_detail_requests(
                landing.stream, *static_dfs, warehouse, DEFAULTS.weights
            )
        )
    sql_tables(messy_folder).assert_matches(
        warehouse.read(schemas.DETAIL_ANSWERS), "FROM stream_career_details"
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(spark, messy, tmp_path, files):
    inputs = Inputs(spark, str(tmp_path))
    requests_df = messy.read(schemas.SITE_REQUESTS)
    batch_sizes = []
    requests_df.repartition(files).write.parquet(inputs.path(schemas.SITE_REQUESTS))
    writer = replay_as_stream(inputs, schemas.SITE_REQUESTS, "requested_at").writeStream
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_available_now(
        counting_writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    )
    assert (
        len(batch_sizes) == 3
        and all(batch_sizes)
        and sum(batch_sizes) == requests_df.count()
    )
