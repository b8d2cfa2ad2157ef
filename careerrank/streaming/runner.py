"""Helpers for reading file streams and running streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from careerrank.sources import scratch
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import Table
from careerrank.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
ROWS_PER_FILE = 150_000


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    inputs: Inputs, table: Table, time_column: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored input table as a stream of micro-batches.

    A table with enough files is streamed in place. Otherwise it is first range-partitioned by ``time_column``.
    """
    df = inputs.read(table)
    folder = inputs.path(table)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        folder = scratch.new_scratch_path(inputs.spark, "replay")
        file_count = num_batches * (1 + df.count() // (num_batches * ROWS_PER_FILE))
        df.repartitionByRange(file_count, time_column, *table.key).write.parquet(folder)
    return read_file_stream(
        inputs.spark, folder, table, math.ceil(file_count / num_batches)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class StreamCheckpoint:
    """Checkpoint configuration for the stream that maintains ``table``."""

    warehouse: Warehouse
    table: Table

    @property
    def folder(self) -> str:
        return f"{self.warehouse.root}/streams/{self.table.name}"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer. A restart can replay a batch, so ``process_batch`` must be idempotent."""
        return self.writer(stream).foreachBatch(process_batch)
