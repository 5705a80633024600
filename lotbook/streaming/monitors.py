"""Streaming feed monitors. Their state grows with the time range covered, not the row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotbook.operators.groups import aggregate_by
from lotbook.operators.sequences import over
from lotbook.plans.staging import parse_envelope_timestamps
from lotbook.quality.defects import find_position_failures
from lotbook.quality.freshness import DEFAULT_THRESHOLDS, FreshnessThresholds
from lotbook.sources.feeds import Feeds
from lotbook.streaming.running import start_batch_stream
from lotbook.warehouse.layout import DEFECT_COUNTS, FEED_STALLS, Warehouse

STATE_PARTITIONS = 4


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions for reading the monitoring streams.

    A stream keeps one state store per shuffle partition and commits each in every micro-batch. A
    session sized for batch builds would create thousands of stores for a few thousand state rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session


def maintain_defect_counts(
    warehouse: Warehouse, positions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts failed payload checks per institution, sync day and check."""
    group_keys = ["institution_id", "sync_day", "check_name"]
    counts_df = aggregate_by(
        find_position_failures(positions).selectExpr(
            "*", "date(snapshot_created_at) AS sync_day"
        ),
        group_keys,
        failures="count(*)",
        last_ingested_at="max(ingested_at)",
    )

    def write_batch(batch_df: DataFrame) -> None:
        warehouse.table(DEFECT_COUNTS).upsert(batch_df, group_keys)

    return start_batch_stream(
        warehouse, DEFECT_COUNTS, counts_df, write_batch, interval, "update"
    )


def aggregate_arrival_windows(
    feeds: Feeds, limits: FreshnessThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the first and last arrival per feed and tumbling window.

    The window size equals the warning threshold. A longer gap cannot fit inside one window, so
    these timestamps are enough to detect every stall.
    """
    window_seconds = max(1, int(limits.warn_after.total_seconds()))
    return aggregate_by(
        parse_envelope_timestamps(feeds.combined()).filter("ingested_at IS NOT NULL"),
        ["feed", f"floor(unix_seconds(ingested_at) / {window_seconds}) AS slot"],
        first_arrival="min(ingested_at)",
        last_arrival="max(ingested_at)",
    )


def find_feed_stalls(
    windows_df: DataFrame, limits: FreshnessThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find gaps in the ``aggregate_arrival_windows`` output that exceed the thresholds."""
    return (
        windows_df.selectExpr(
            "feed",
            f"lag(last_arrival) {over(['feed'], ['slot'])} AS quiet_from",
            "first_arrival AS quiet_until",
        )
        .selectExpr(
            "*", "unix_seconds(quiet_until) - unix_seconds(quiet_from) AS quiet_seconds"
        )
        .selectExpr("*", f"{limits.status('quiet_seconds')} AS status")
        .filter("quiet_from IS NOT NULL AND status <> 'pass'")
    )


def maintain_feed_stalls(
    warehouse: Warehouse,
    streams: Feeds,
    interval: str | None = None,
    limits: FreshnessThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Start a stream that records feed stalls. A late row within a stall splits or removes it.

    The stored windows are sized by the warning threshold, so changing it requires a new checkpoint.
    """

    def write_batch(batch_df: DataFrame) -> None:
        warehouse.table(FEED_STALLS).replace(find_feed_stalls(batch_df, limits))

    windows_df = aggregate_arrival_windows(streams, limits)
    return start_batch_stream(
        warehouse, FEED_STALLS, windows_df, write_batch, interval, "complete"
    )
