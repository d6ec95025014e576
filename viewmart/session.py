"""SparkSession configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correctness or performance. Adaptive query execution (AQE) splits skewed join partitions, even at the
# cost of an extra shuffle. Allowing duplicate keys lets JSON records that contain them be parsed and profiled.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Streaming state grows with visitors and views, so store it on disk rather than on the heap. Tracking its row count
# for progress metrics would add a read to every write.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Raw data expands about 8x when decompressed, so use smaller input partitions to keep sorts from spilling.
# The star schema is mostly random keys, which Zstandard compresses much better than Snappy.
LAKE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_environment_defaults(master: str, cores: int) -> dict[str, str]:
    """Return the default settings for local or cluster execution."""
    if not master.startswith("local"):
        # AQE coalesces small partitions, but never adds partitions to use idle cores.
        return {"spark.sql.shuffle.partitions": str(max(200, 4 * cores))}
    # In local mode, a listing task per directory or 200 state stores only add overhead, while even small partitions
    # benefit from running in parallel.
    return {
        "spark.sql.shuffle.partitions": str(2 * cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the library's settings to a session. User settings take precedence over defaults, but not required ones."""
    sc = spark.sparkContext
    defaults = (
        DEFAULT_SETTINGS
        | get_environment_defaults(sc.master, sc.defaultParallelism)
        | dict(extra_defaults or {})
    )
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
