"""Jobs that load a data directory into a temporary warehouse and return a report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.sources.feeds import read_feeds, read_input
from lotbook.warehouse import erasure, intake, retention, schema_changes
from lotbook.warehouse.build import build, build_canonical, table_summary
from lotbook.warehouse.layout import HOLDINGS, MOVEMENTS, Warehouse
from lotbook.warehouse.publish import PUBLISHED_TABLES, build_catalog, publish
from lotbook.warehouse.temporary import build_temporary_warehouse


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate every layer, and return the control totals of the stored tables."""
    warehouse = Warehouse.temporary(spark)
    build(warehouse, read_feeds(spark, data_dir))
    return table_summary(warehouse)


def publish_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables with clustering and descriptions, and return their catalog."""
    return build_catalog(build_temporary_warehouse(spark, data_dir, PUBLISHED_TABLES))


def raw_feed_load(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Load both feeds ``loads`` times to simulate retries, and summarize the raw tables."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(loads):
        intake.load_raw(warehouse, read_feeds(spark, data_dir))
    return intake.raw_inventory(warehouse.raw_feeds())


def raw_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 15)
) -> DataFrame:
    """Load both feeds, purge superseded records older than ``cutoff``, and report row counts."""
    warehouse = Warehouse.temporary(spark)
    intake.load_raw(warehouse, read_feeds(spark, data_dir))
    return retention.purge_raw(warehouse, cutoff).report


def consent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only rows covered by an active consent, and count rejected rows by reason."""
    feeds = read_feeds(spark, data_dir)
    consents = read_input(spark, data_dir, "consents")
    intake.load_raw(
        Warehouse.temporary(spark), intake.filter_consented_feeds(feeds, consents)
    )
    return intake.count_by_consent_status(feeds, consents)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer, erase customers on request or revoked consent, and report row counts."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    intake.load_raw(warehouse, feeds)
    build_canonical(warehouse, feeds)
    publish(warehouse, [HOLDINGS, MOVEMENTS])
    customers = erasure.find_customers_to_erase(
        read_input(spark, data_dir, "party_requests"),
        read_input(spark, data_dir, "consents"),
    )
    return erasure.erase_customers(warehouse, customers).report


def schema_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the next schema version of the holdings and compare it with the current one."""
    warehouse = build_temporary_warehouse(spark, data_dir, [HOLDINGS, MOVEMENTS])
    change = schema_changes.ADD_QUANTITY_SOURCE
    schema_changes.replay_change(warehouse, change)
    return schema_changes.compare_versions(warehouse, change.declaration)
