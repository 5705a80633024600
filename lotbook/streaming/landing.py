"""Append new feed files to the raw tables with exactly-once semantics.

The landing directory uses the standard data directory layout, so batch builds and streams can read
it directly. Spark's file sink logs the files of each committed batch, and readers see only those.
"""

from collections.abc import Callable
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotbook.functions.parsing import as_envelope_timestamp
from lotbook.functions.sql import string_literal
from lotbook.operators.groups import aggregate_by
from lotbook.sources.feeds import FEED_NAMES, Feeds
from lotbook.streaming.running import await_all, start


def land_feeds(
    streams: Feeds, landing_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one stream per feed that appends its rows, unchanged, under ``landing_dir``."""
    return [
        start(
            stream_df.writeStream.format("parquet").option(
                "path", f"{landing_dir}/raw_{feed}.parquet"
            ),
            f"{landing_dir}/_progress/{feed}",
            interval,
        )
        for feed, stream_df in zip(FEED_NAMES, streams, strict=True)
    ]


def run_landing_streams(
    spark: SparkSession,
    open_streams: Callable[[], Feeds],
    landing_dir: str,
    interval: str | None = None,
) -> None:
    """Ingest all available files, repeating every ``interval`` (e.g. ``"5 minutes"``) if given.

    A running stream never refreshes the file listing of the static tables it joins. Each iteration
    therefore calls ``open_streams`` again to pick up the latest consents and erasures.
    """
    period = (
        interval and spark.sql(f"SELECT INTERVAL {string_literal(interval)}").first()[0]
    )
    while True:
        start_time = monotonic()
        await_all(*land_feeds(open_streams(), landing_dir))
        if not interval:
            return
        sleep(max(0, start_time + period.total_seconds() - monotonic()))


def count_daily_arrivals(landed_feeds: Feeds) -> DataFrame:
    """Count the ingested rows, batches and syncs per feed and arrival day."""
    delivery_counts_df = aggregate_by(
        landed_feeds.combined(),
        ["feed", "ingested_at", "snapshot_id"],
        delivered="count(*)",
    )
    return aggregate_by(
        delivery_counts_df,
        ["feed", f"date({as_envelope_timestamp('ingested_at')}) AS arrival_day"],
        row_count="sum(delivered)",
        batch_count="count(DISTINCT ingested_at)",
        snapshot_count="count(DISTINCT snapshot_id)",
    )
