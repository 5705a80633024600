"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Feed timestamps have no time zone and are in UTC, as are all dates in results.
    "spark.sql.session.timeZone": "UTC",
    # A payload with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the legacy encoding this one has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied unless already set on the session.
TUNING = {
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skew by compressed size, and rows sharing a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Most joins attach narrow results to wide rows. When the narrow side's partitions are below
    # this size, Spark uses a shuffled hash join and avoids sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The JVM does not JIT-compile methods above this size, which codegen for wide rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

FEED_TUNING = {
    **TUNING,
    # Spark sizes partitions by compressed bytes, and feed rows are many times larger in memory.
    # With the default sizes, sorting a large input spills to disk.
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, which is slow in the detailed mode.
    "spark.sql.ui.explainMode": "simple",
    # A build compiles several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config is shared between threads, so changes to file packing need a lock.
_packing_lock = RLock()


def configure(spark: SparkSession, tuning: Mapping[str, str] = TUNING) -> SparkSession:
    """Apply the required settings and any unset tuning defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in tuning.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources are left to ``spark-submit``."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Prevent scans that run inside the block from packing multiple files into one task."""
    key = "spark.sql.files.openCostInBytes"
    with _packing_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, spark.conf.get("spark.sql.files.maxPartitionBytes"))
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent jobs concurrently and return their results in order.

    Executors left idle while one job finishes its last tasks can be used by the other jobs.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
