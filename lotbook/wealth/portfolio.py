"""Portfolio reports across customers. Amounts are grouped by currency and never converted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain import flags, grains
from lotbook.domain.families import FIXED_INCOME, in_families
from lotbook.domain.flags import has_flag
from lotbook.functions.amounts import (
    multiply_exact,
    exceeds_tolerance,
    cast_for_addition,
)
from lotbook.functions.ledger import INFLOW, OUTFLOW
from lotbook.functions.sql import timestamp_literal
from lotbook.operators.groups import aggregate_by
from lotbook.operators.latest import get_latest_rows_with_ties
from lotbook.plans.admission import filter_admitted
from lotbook.sources.scratch import materialize
from lotbook.wealth.page import get_current_holdings


def allocation(holdings: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each institution's asset allocation by product family.

    Uses each portfolio's latest sync between ``start`` (inclusive) and ``end`` (exclusive).
    """
    holdings_in_range = holdings.filter(
        f"snapshot_created_at >= {timestamp_literal(start)} "
        f"AND snapshot_created_at < {timestamp_literal(end)}"
    )
    family_totals = aggregate_by(
        get_current_holdings(holdings_in_range),
        ["institution_id", "product_family", "currency"],
        customer_count="count(DISTINCT party_id)",
        holding_count="count(*)",
        gross="sum(gross_amount)",
    )
    institution_total = "sum(gross) OVER (PARTITION BY institution_id, currency)"
    return family_totals.selectExpr(
        "* EXCEPT (gross)",
        "double(gross) AS gross_amount",
        f"try_divide(double(gross), double({institution_total})) AS share",
    )


def maturities(holdings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate current fixed-income holdings by indexer and maturity year."""
    terms = dimension.selectExpr(
        *grains.SECURITY, "indexer", "bigint(year(due_date)) AS due_year"
    )
    with_maturity_flag = holdings.withColumn("matured", F.expr(has_flag(flags.MATURED)))
    bonds = get_current_holdings(with_maturity_flag.filter(in_families(FIXED_INCOME)))
    return aggregate_by(
        bonds.join(terms, list(grains.SECURITY), "left"),
        ["product_family", "indexer", "due_year", "currency"],
        holding_count="count(*)",
        customer_count="count(DISTINCT party_id)",
        matured_count="count_if(matured)",
        gross_amount="double(sum(gross_amount))",
    )


def cashflow(movements: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum inflows and outflows by customer, month and category. Month is null if undated."""

    def sum_amount(direction: str) -> str:
        return f"coalesce(sum(IF(movement_type = {direction}, gross_amount, NULL)), 0)"

    return aggregate_by(
        movements.join(categories, "transaction_type", "left").fillna(
            "other", "category"
        ),
        [
            "party_id",
            "trunc(transaction_date, 'month') AS month",
            "category",
            "currency",
        ],
        movement_count="count(*)",
        amount_in=sum_amount(INFLOW),
        amount_out=sum_amount(OUTFLOW),
    )


def unrealized_gains(bond_lots: DataFrame) -> DataFrame:
    """Compute the cost basis and unrealized gain of each customer's current fixed-income lots.

    Lots flagged with a gross amount mismatch are counted but excluded from cost and gain.
    """
    is_priced = (
        "quantity IS NOT NULL AND price IS NOT NULL AND purchase_unit_price IS NOT NULL "
        f"AND NOT {has_flag(flags.GROSS_MISMATCH)}"
    )

    def sum_value(price_expr: str) -> str:
        return f"sum({multiply_exact('quantity', price_expr, places=14)}) FILTER (WHERE {is_priced})"

    sync_totals = aggregate_by(
        filter_admitted(bond_lots),
        ["currency", "party_id", *grains.PORTFOLIO, *grains.SYNC_ORDER],
        lot_count="count(*)",
        priced_lots=f"count_if({is_priced})",
        cost=sum_value("purchase_unit_price"),
        gain=sum_value("(price - purchase_unit_price)"),
    )
    return aggregate_by(
        get_latest_rows_with_ties(
            materialize(sync_totals, "gains"), grains.PORTFOLIO, grains.SYNC_ORDER
        ),
        ["party_id", "product_family", "currency"],
        lot_count="sum(lot_count)",
        priced_lots="sum(priced_lots)",
        cost="double(sum(cost))",
        gain="double(sum(gain))",
    )


def reconciliation(holdings: DataFrame) -> DataFrame:
    """Reconcile the current published values against those reported by each institution."""
    status_expr = f"""
        CASE
            WHEN {has_flag(flags.INCOMPLETE_MOVEMENTS)} THEN 'incomplete'
            WHEN {has_flag(flags.STALE_QUANTITY)} THEN 'stale'
            ELSE 'confirmed'
        END"""
    is_comparable = "gross_amount IS NOT NULL AND gross_amount_reported IS NOT NULL"
    is_mismatch = exceeds_tolerance(
        "gross_amount_reported", cast_for_addition("gross_amount")
    )
    return aggregate_by(
        get_current_holdings(holdings.withColumn("verdict", F.expr(status_expr))),
        ["institution_id", "product_family", "currency", "verdict"],
        holding_count="count(*)",
        compared_count=f"count_if({is_comparable})",
        differing_count=f"count_if({is_mismatch})",
        gross_amount=f"double(sum(gross_amount) FILTER (WHERE {is_comparable}))",
        gross_amount_reported=f"sum(gross_amount_reported) FILTER (WHERE {is_comparable})",
    )
