"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings do not affect results, and user-supplied values always take precedence.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch has a single load date, so avoid an unnecessary sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, Spark lists a backlog with one task per file, up to 10,000 tasks per batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

CLUSTER_DEFAULTS = {
    # Keep the state of open windows off the heap, which a large backlog could exhaust.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    # On a local disk, the default manager spawns several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Listing local files on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Opening a local file is cheap, so balance tasks by input size.
    "spark.sql.files.openCostInBytes": "256k",
    # Creating a local file is slow, so even a small table with many dates should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # A shared class loader lets streams reuse compiled code, including across restarts.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the library defaults to any unset config keys.

    Leave ``master`` unset under ``spark-submit``.
    """
    builder = (
        SparkSession.builder.appName("orderloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single load batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(spark)
    return spark


@contextmanager
def library_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply missing library defaults to an existing session and unset them on exit."""
    applied_keys = _apply_missing_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def on_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action(item)`` for each item in a thread pool so the Spark jobs run concurrently.

    Every action finishes before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_background(action: Callable[[], Result]) -> Future[Result]:
    """Run an action in a daemon thread and return a future for its result."""
    future: Future[Result] = Future()

    def run() -> None:
        try:
            future.set_result(action())
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    return future


def _apply_missing_defaults(spark: SparkSession) -> list[str]:
    defaults = dict(DEFAULTS)
    if on_single_machine(spark):
        defaults |= SINGLE_MACHINE_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= CLUSTER_DEFAULTS
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
