"""Queries that run each stream over a data directory's current files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.domain import grains
from lotbook.sources import feeds
from lotbook.sources.scratch import create_scratch_folder
from lotbook.streaming import canonical, landing, monitors, wealth
from lotbook.streaming.running import await_all
from lotbook.warehouse.layout import (
    DEFECT_COUNTS,
    FEED_STALLS,
    LOTS,
    TRANSACTIONS,
    WEALTH_PAGE,
    Warehouse,
)


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed file to the raw tables exactly once and return daily arrival counts."""
    landing_dir = create_scratch_folder(spark, "landing")
    await_all(*landing.land_feeds(feeds.stream_feeds(spark, data_dir), landing_dir))
    return landing.count_daily_arrivals(feeds.read_feeds(spark, landing_dir))


def stream_lot_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots with their admission status, reclassifying each sync as its rows arrive."""
    warehouse = Warehouse.temporary(spark)
    positions = feeds.stream_feed(spark, data_dir, feeds.POSITIONS)
    canonical.maintain_lots(warehouse, positions).awaitTermination()
    return warehouse.read(LOTS).select(
        *grains.LOT,
        "account_id",
        "ingested_at",
        "natural_key",
        "quantity",
        "gross_amount",
        "admission",
        "data_quality_flags",
    )


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of deliveries and return the latest version of each transaction."""
    warehouse = Warehouse.temporary(spark)
    deliveries = feeds.stream_feed(spark, data_dir, feeds.TRANSACTIONS)
    canonical.maintain_transactions(warehouse, deliveries).awaitTermination()
    return warehouse.read(TRANSACTIONS).select(
        *grains.TRANSACTION,
        "snapshot_id",
        "investment_id",
        "account_id",
        "payload_source",
        "ingested_at",
        "transaction_date",
        "movement_type",
        "transaction_type",
        "quantity",
        "gross_amount",
        "currency",
    )


def stream_wealth_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's wealth page, built incrementally from both feed streams."""
    warehouse = Warehouse.temporary(spark)
    wealth.maintain_wealth_page(
        warehouse, feeds.stream_feeds(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(WEALTH_PAGE)


def stream_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of provider defects per institution, sync day and check."""
    warehouse = Warehouse.temporary(spark)
    positions = feeds.stream_feed(
        monitors.create_monitor_session(spark), data_dir, feeds.POSITIONS
    )
    monitors.maintain_defect_counts(warehouse, positions).awaitTermination()
    return warehouse.read(DEFECT_COUNTS)


def stream_feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of arrival gaps that exceeded a feed's freshness thresholds."""
    warehouse = Warehouse.temporary(spark)
    streams = feeds.stream_feeds(monitors.create_monitor_session(spark), data_dir)
    monitors.maintain_feed_stalls(warehouse, streams).awaitTermination()
    return warehouse.read(FEED_STALLS)
