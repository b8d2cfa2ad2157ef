"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from careerrank.sources import files

# Names, IDs and free text compress much better with this codec than with the default.
COMPRESSION = "zstd"

_app_folders: dict[str, str] = {}
_app_folders_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder if none is set."""
    spark_context = spark.sparkContext
    if (
        checkpoint_folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark_context.getCheckpointDir()
    ):
        return checkpoint_folder
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _create_local_scratch_folder()


@cache
def _create_local_scratch_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="careerrank-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    with _app_folders_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        if checkpoint_folder not in _app_folders:
            app_folder = f"{checkpoint_folder.rstrip('/')}/careerrank-{uuid4().hex}"
            files.create_temporary_folder(spark, app_folder)
            _app_folders[checkpoint_folder] = app_folder
    return f"{_app_folders[checkpoint_folder]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream reads benefit from column pruning and joins
    are planned from actual sizes instead of estimates.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the ``with`` block exits, so streaming jobs do not accumulate scratch data."""
    folder = new_scratch_path(rows.sparkSession, "step")
    with files.short_lived_folder(rows.sparkSession, folder):
        yield _store(rows, f"{folder}/rows")


class IterationMaterializer:
    """Materializes each iteration of a loop, then deletes the previous iteration's data."""

    def __init__(self) -> None:
        self._release: Callable[[], None] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = new_scratch_path(rows.sparkSession, "pass")
        cleanup = files.create_removable_folder(rows.sparkSession, folder)
        materialized_df = _store(rows, f"{folder}/rows")
        self._release()
        self._release = cleanup
        return materialized_df


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
