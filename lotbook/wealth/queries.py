"""Wealth page and portfolio report queries over the feeds in a data directory.

Each function first publishes the tables it needs to a temporary warehouse. To query an existing
warehouse, call the functions in ``page``, ``export``, ``net_worth`` and ``portfolio`` directly.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.domain.families import FIXED_INCOME, raw_in_families
from lotbook.plans.admission import judged_lots
from lotbook.sources.feeds import read_input, read_positions
from lotbook.sources.scratch import create_scratch_folder
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, MOVEMENTS
from lotbook.warehouse.temporary import (
    build_temporary_warehouse,
    build_temporary_movements,
)
from lotbook.wealth import export, history, net_worth, page, portfolio


def _build_published_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    warehouse = build_temporary_warehouse(spark, data_dir, names)
    return [warehouse.read(name) for name in names]


def _read_export_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.get_export_requesters(read_input(spark, data_dir, "party_requests"))


def wealth_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers' current holdings, valued at each account's latest sync per family."""
    return page.holdings_page(
        *_build_published_tables(spark, data_dir, HOLDINGS, DIMENSION)
    )


def wealth_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements for all customers' current holdings."""
    return page.movements_page(
        *_build_published_tables(spark, data_dir, MOVEMENTS, HOLDINGS, DIMENSION)
    )


def customer_wealth_lookup(
    spark: SparkSession, data_dir: str, party_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the wealth page for ``party_ids``, defaulting to customers who requested an export."""
    customers = (
        _read_export_requesters(spark, data_dir) if party_ids is None else party_ids
    )
    return page.holdings_page(
        *_build_published_tables(spark, data_dir, HOLDINGS, DIMENSION), customers
    )


def wealth_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write CSV files for customers who requested an export and return a per-file report."""
    return export.export_customers(
        *_build_published_tables(spark, data_dir, HOLDINGS, MOVEMENTS, DIMENSION),
        _read_export_requesters(spark, data_dir),
        target or create_scratch_folder(spark, "export"),
    )


def net_worth_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's net worth on every day they synced."""
    return net_worth.daily_net_worth(
        *_build_published_tables(spark, data_dir, HOLDINGS)
    )


def holdings_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's quantity and value as of each sync, based on movements to date."""
    return history.holdings_as_of(
        *_build_published_tables(spark, data_dir, HOLDINGS, MOVEMENTS)
    )


def portfolio_allocation(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 10, 16),
) -> DataFrame:
    """Return the allocation by investment family for holdings synced in ``[start, end)``."""
    return portfolio.allocation(
        *_build_published_tables(spark, data_dir, HOLDINGS), start, end
    )


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maturity schedule of current fixed-income holdings, by indexer."""
    return portfolio.maturities(
        *_build_published_tables(spark, data_dir, HOLDINGS, DIMENSION)
    )


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly buys, sells, income, transfers and taxes."""
    categories = read_input(spark, data_dir, "movement_categories")
    return portfolio.cashflow(build_temporary_movements(spark, data_dir), categories)


def unrealized_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unrealized gain on fixed income, from current and purchase prices."""
    bonds = read_positions(spark, data_dir).filter(raw_in_families(FIXED_INCOME))
    return portfolio.unrealized_gains(judged_lots(bonds))


def reported_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published values against the balances reported by each institution."""
    return portfolio.reconciliation(*_build_published_tables(spark, data_dir, HOLDINGS))
