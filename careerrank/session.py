"""SparkSession setup and execution utilities."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single build compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # ICU case mappings take many seconds to initialize per JVM, and Java's built-in ones lowercase identically.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Tables are partitioned by season; listing that many directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Processed request IDs are retained indefinitely, so streaming state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("careerrank").config(
        map=RECOMMENDED_SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work: the larger of default parallelism and shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
