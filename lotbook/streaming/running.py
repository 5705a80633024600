"""Helpers for running streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotbook.warehouse.layout import Warehouse


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"5 minutes"``), or run until caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_numbered_batch_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` with each micro-batch and its 1-based run number.

    On restart, Spark replays the unfinished batch with the same number, so ``write_batch`` must be
    idempotent. Every batch reloads ``warehouse``, so each stream needs its own ``Warehouse``
    instance.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.run_job(lambda: write_batch(batch_df, batch_id + 1))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, warehouse.progress_folder(name), interval)


def start_batch_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like ``start_numbered_batch_stream``, but call ``write_batch`` without the run number."""
    return start_numbered_batch_stream(
        warehouse,
        name,
        stream_df,
        lambda batch_df, _: write_batch(batch_df),
        interval,
        output_mode,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
