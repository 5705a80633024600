"""Queries for the wealth page: each customer's current holdings and their movements.

This module reads only the published fact and dimension tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.domain import grains
from lotbook.functions.sql import struct_of
from lotbook.operators.groups import join_groups, semi_join, aggregate_by
from lotbook.operators.latest import get_latest_rows_with_ties
from lotbook.operators.pruning import ID_PREFIX_LENGTH, build_range_predicate

HOLDING_COLUMNS = (
    "party_id",
    "institution_name",
    "institution_id",
    "account_id",
    "product_family",
    "holding_name",
    "holding_key",
    "unit_price",
    "quantity",
    "gross_amount",
    "quantity_reported",
    "gross_amount_reported",
    "currency",
    "reference_date",
    "synced_at",
    "data_quality_flags",
)

MOVEMENT_COLUMNS = (
    "party_id",
    "transaction_date",
    "institution_name",
    "institution_id",
    "account_id",
    "product_family",
    "holding_name",
    "holding_key",
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "quantity",
    "gross_amount",
    "net_amount",
    "currency",
    "transaction_id",
    "data_quality_flags",
)

# Decimal places displayed for each numeric column.
_DECIMAL_PLACES = {
    "unit_price": 4,
    "quantity": 6,
    "quantity_reported": 6,
    "gross_amount": 2,
    "gross_amount_reported": 2,
    "net_amount": 2,
}


def holding_order() -> list[Column]:
    """Return the sort order for holdings: unrounded gross amount, descending."""
    return [
        F.desc_nulls_last("exact_gross"),
        *map(F.asc, ["holding_key", *grains.PORTFOLIO]),
    ]


def movement_order() -> list[Column]:
    """Return the sort order for movements: transaction date, ascending with nulls last."""
    return [
        F.asc_nulls_last("transaction_date"),
        F.asc("transaction_id"),
        F.asc("product_family"),
    ]


def filter_by_customers(
    facts: DataFrame, customers: DataFrame | Sequence[str]
) -> DataFrame:
    """Filter to the given customers. A list of ids is pushed down to the scan to skip files."""
    if isinstance(customers, DataFrame):
        return semi_join(facts, customers.dropna(subset="party_id"), ["party_id"])
    return facts.filter(F.col("party_id").isin(list(customers)))


def get_current_holdings(
    holdings: DataFrame, customers: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of the latest sync per account and family.

    A holding missing from that sync is no longer held. If ``customers`` is given, the latest sync
    is determined from each customer's own rows.
    """
    if customers is None:
        return get_latest_rows_with_ties(holdings, grains.PORTFOLIO, grains.SYNC_ORDER)
    customer_holdings = filter_by_customers(holdings, customers)
    return get_latest_rows_with_ties(
        customer_holdings, ["party_id", *grains.PORTFOLIO], grains.SYNC_ORDER
    )


def _get_latest_syncs(holdings: DataFrame) -> DataFrame:
    """Return each holding's latest sync, which is enough to determine whether it is current."""
    latest_syncs = aggregate_by(
        holdings, grains.HOLDING, sync=f"max({struct_of(grains.SYNC_ORDER)})"
    )
    return latest_syncs.select(*grains.HOLDING, "sync.*")


def _with_holding_names(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    names = dimension.select(*grains.SECURITY, "holding_name")
    return facts.join(names, list(grains.SECURITY), "left")


def _display_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"round({c}, {_DECIMAL_PLACES[c]}) AS {c}" if c in _DECIMAL_PLACES else c
        for c in columns
    ]


def build_holding_rows(
    holdings: DataFrame,
    dimension: DataFrame,
    customers: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Return current holdings, unsorted, with rounded decimals and an ``exact_gross`` sort key."""
    current_holdings = _with_holding_names(
        get_current_holdings(holdings, customers), dimension
    )
    return current_holdings.withColumnRenamed(
        "snapshot_created_at", "synced_at"
    ).selectExpr("gross_amount AS exact_gross", *_display_exprs(HOLDING_COLUMNS))


def build_movement_rows(
    movements: DataFrame,
    holdings: DataFrame,
    dimension: DataFrame,
    customers: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Return the movements of current holdings, unsorted, with rounded decimals.

    If ``customers`` is given, holdings are read only for the accounts in their movements. They are
    filtered by account, not customer, since another customer may have synced a shared account last.
    """
    if customers is not None:
        movements = filter_by_customers(movements, customers)
        account_filter = build_range_predicate(
            movements, "account_id", ID_PREFIX_LENGTH
        )
        holdings = semi_join(
            _get_latest_syncs(holdings.filter(account_filter)),
            movements,
            grains.PORTFOLIO,
        )
    current_keys = get_current_holdings(holdings).select(*grains.HOLDING)
    matched_movements = join_groups(
        movements, current_keys, grains.HOLDING, "left_semi"
    )
    return _with_holding_names(matched_movements, dimension).selectExpr(
        *_display_exprs(MOVEMENT_COLUMNS)
    )


def cast_to_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, casting the numeric ones to double for the front end."""
    return df.selectExpr(
        *(f"double({c}) AS {c}" if c in _DECIMAL_PLACES else c for c in columns)
    )


def holdings_page(
    holdings: DataFrame,
    dimension: DataFrame,
    customers: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Return the current holdings of all or the given customers, largest gross amount first."""
    holding_rows = build_holding_rows(holdings, dimension, customers)
    return cast_to_floats(holding_rows.orderBy(*holding_order()), HOLDING_COLUMNS)


def movements_page(
    movements: DataFrame,
    holdings: DataFrame,
    dimension: DataFrame,
    customers: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Return the movements of current holdings, oldest first."""
    movement_rows = build_movement_rows(movements, holdings, dimension, customers)
    return cast_to_floats(movement_rows.orderBy(*movement_order()), MOVEMENT_COLUMNS)
