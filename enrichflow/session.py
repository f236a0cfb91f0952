"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the web UI disabled. Jobs run on any session without special config."""
    builder = (
        SparkSession.builder.appName("enrichflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording each expression's Python call site makes large plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_slots(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, with a minimum of two."""
    return max(2, spark.sparkContext.defaultParallelism)


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the file input per task (``maxPartitionBytes``) at ``size`` bytes."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, min(size, parse_bytes(original_value)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    Waits for every step before returning or raising, so no write is left running after a failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
