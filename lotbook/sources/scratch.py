"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotbook.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet options for rows with many hexadecimal ids, which the default codec compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotbook-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Use for jobs that persist their results, so long-running applications don't accumulate files.
    """
    root = _checkpoint_root(spark)
    name = root.new_name("lotbook-job")
    token = _scope.set(Folder(spark, root.uri_of(name)))
    try:
        yield
    finally:
        _scope.reset(token)
        root.remove_own(name)


def create_application_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _checkpoint_root(spark).new_temporary_folder(f"lotbook-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing ``scratch_scope``, or else as long as the application.
    """
    if scope := _scope.get():
        return scope.uri_of(scope.new_name(label))
    return create_application_folder(spark, label)


def _write_and_read_back(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation on reuse.

    Using Parquet enables column pruning and gives the optimizer accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, label), **options
    )


def materialize_result(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), folder)
