"""Running NumPy code over the texts of a DataFrame, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotbook.session import configure
from lotbook.shipping import ship_package

Columns = Sequence[Sequence | np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]

# Working arrays take some tens of bytes per character, so a slice stays near the CPU's cache.
MAX_SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_SUM_SEGMENT_SIZE = 1 << 13
_SUM_BATCH_SIZE = 1024

# Applied unless the session has a value of its own.
SPARK_TUNING_CONF = {
    # Arrow batches are otherwise cut by rows, which says little about texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Every step stores its result, so its shuffle files are of no use once it has ended.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Ready a session for tasks that run this package's code."""
    ship_package(configure(spark))
    for key, value in SPARK_TUNING_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def iter_slices(*texts: pa.Array, size: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about ``size`` bytes of text. No text is ever cut."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    filled = np.cumsum(sizes + _ROW_OVERHEAD_BYTES, dtype=np.int64) // size
    cuts = (np.flatnonzero(np.diff(filled)) + 1).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([0, *cuts, len(sizes)])
        if end > start
    )


def encode_texts(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8; a null is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """The texts; a null is empty, and bytes that are not UTF-8 read as U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def _to_struct_array(columns: Columns, fields: pa.StructType) -> pa.StructArray:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(fields))


def annotate_documents(
    documents: DataFrame, describe: Callable[[list[str]], Columns], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``describe`` computes from a slice of texts.

    Only the text goes to Python. Other columns stay as they are, unless ``schema`` names them.
    """
    configure_session(documents.sparkSession)
    added = StructType.fromDDL(schema)
    fields = to_arrow_type(added)

    def describe_texts(texts: pa.Array) -> pa.Array:
        parts = [
            _to_struct_array(describe(decode_texts(texts[rows])), fields)
            for rows in iter_slices(texts)
        ]
        return pa.chunked_array(parts, fields).combine_chunks()

    kept = (
        name.replace("`", "``")
        for name in documents.columns
        if name.lower() not in added.names
    )
    description = F.arrow_udf(describe_texts, added)(F.col("text").cast("string"))
    return documents.select(
        *(f"`{name}`" for name in kept), F.inline(F.array(description))
    )


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a task that yields plain columns in the order of ``schema``."""
    configure_session(rows.sparkSession)
    fields = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in task(batches):
            if len(columns) and len(columns[0]):
                yield pa.RecordBatch.from_struct_array(
                    _to_struct_array(columns, fields)
                )

    run.__name__ = getattr(task, "func", task).__name__
    return rows.mapInArrow(run, schema)


def aggregate_array(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """An array of a fixed ``shape`` to which ``add`` has added every slice of rows with a ``text``.

    Each task keeps one running total. The totals are cut into segments that are summed across the
    cluster in two steps, so the caller receives one array however many tasks there were.
    """

    def total_of_task(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            for part in iter_slices(batch["text"]):
                add(total, batch[part])
        for start in range(0, total.size, _SUM_SEGMENT_SIZE):
            segment = total.reshape(-1)[start : start + _SUM_SEGMENT_SIZE]
            if segment.any():
                yield [start], [segment.tobytes()]

    def total_of_segments(batches: Batches) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                totals[start] = totals.get(start, 0) + np.frombuffer(values)
        yield list(totals), [values.tobytes() for values in totals.values()]

    schema = "start BIGINT, values BINARY"
    segments = map_batches(rows, total_of_task, schema)
    for keys in (
        ["start", F.floor(F.spark_partition_id() / _SUM_BATCH_SIZE)],
        ["start"],
    ):
        segments = map_batches(segments.repartition(*keys), total_of_segments, schema)
    result = np.zeros(shape)
    for start, values in segments.collect():
        result.reshape(-1)[start : start + _SUM_SEGMENT_SIZE] = np.frombuffer(values)
    return result
