"""Build a temporary warehouse from the feeds, with only the tables that one report needs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lotbook.plans.admission import get_lot_admissions
from lotbook.plans.movements import build_movement_facts
from lotbook.plans.transactions import latest_transactions
from lotbook.session import run_concurrently
from lotbook.sources.feeds import read_feeds
from lotbook.sources.scratch import materialize
from lotbook.warehouse.build import build_canonical
from lotbook.warehouse.layout import MOVEMENTS, Warehouse
from lotbook.warehouse.publish import publish


def build_temporary_warehouse(
    spark: SparkSession, data_dir: str, published_tables: Collection[str]
) -> Warehouse:
    """Build a temporary warehouse with the canonical tables and the given published tables."""
    warehouse = Warehouse.temporary(spark)
    build_canonical(warehouse, read_feeds(spark, data_dir))
    if published_tables:
        publish(warehouse, published_tables)
    return warehouse


def build_ledger_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the canonical transactions and lot admissions, the only inputs to movements."""
    feeds = read_feeds(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: materialize(latest_transactions(feeds.transactions), "transactions"),
        lambda: materialize(get_lot_admissions(feeds.positions), "verdicts"),
    )


def build_temporary_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only ``fct_movements``, and read it back."""
    movements = build_movement_facts(*build_ledger_inputs(spark, data_dir))
    return Warehouse.temporary(spark).table(MOVEMENTS).replace(movements)
