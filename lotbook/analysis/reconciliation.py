"""Reconcile raw position balances against the raw transaction ledger per investment ID.

Transactions are deduplicated to the latest record within each investment ID; column names call
these records "receipts". Unlike canonical transactions, they are not repaired, and duplicates
under other investment IDs are retained.
"""

from pyspark.sql import DataFrame

from lotbook.domain import fields, grains
from lotbook.domain.families import FAMILIES
from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.ledger import best_case_date, is_overdrawn, quantities_differ
from lotbook.functions.repairs import is_placeholder_date, nullify_placeholder_date
from lotbook.functions.sql import struct_of
from lotbook.operators.groups import fill_missing_groups, join_groups, aggregate_by
from lotbook.operators.sequences import with_running_aggregates
from lotbook.plans.replay import QUANTITY_DELTA, compute_daily_totals
from lotbook.plans.staging import parse_balances, parse_positions, with_payload_fields
from lotbook.plans.transactions import DELIVERY_ORDER, identified_deliveries
from lotbook.sources.feeds import Feeds

_TRANSACTION_KEYS = (*grains.INVESTMENT, "transaction_id")
_TRANSACTION_COLUMNS = (
    "transaction_date",
    "movement_type",
    "transaction_type",
    "quantity",
)


def _quantities_match(left: str, right: str) -> str:
    """Return a SQL predicate that matches effectively identical, not just close, quantities."""
    return f"abs({left} - {right}) < 0.000000001"


_IS_QUANTITY_UNCHANGED = _quantities_match("balance_quantity", "first_quantity")


def deduplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return the latest record and delivery count per investment ID and transaction ID."""
    latest = aggregate_by(
        identified_deliveries(raw_transactions),
        _TRANSACTION_KEYS,
        transaction_json=f"max({struct_of(DELIVERY_ORDER)}).transaction_json",
        times_delivered="count(*)",
    )
    return with_payload_fields(latest, fields.TRANSACTION, _TRANSACTION_COLUMNS).drop(
        "transaction_json"
    )


def find_conflicting_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Find transactions with multiple payload versions, where deduplication loses information."""
    deliveries = identified_deliveries(raw_transactions, ["gross_amount"])
    versions = aggregate_by(
        deliveries,
        [
            *_TRANSACTION_KEYS,
            "gross_amount",
            "unhex(sha2(transaction_json, 256)) AS payload",
        ],
        deliveries="count(*)",
    )
    return aggregate_by(
        versions,
        _TRANSACTION_KEYS,
        times_delivered="sum(deliveries)",
        n_versions="count(*)",
        n_amounts="count(DISTINCT gross_amount)",
        min_amount="min(gross_amount)",
        max_amount="max(gross_amount)",
    ).filter("n_versions > 1")


def build_running_ledger(raw_transactions: DataFrame) -> DataFrame:
    """Number each investment ID's transactions in date order and compute the running quantity."""
    ledger_entries = with_running_aggregates(
        deduplicate_transactions(raw_transactions),
        grains.INVESTMENT,
        ["transaction_date", "transaction_id"],
        sums={"line_number": "1", "running_total": QUANTITY_DELTA},
    )
    return ledger_entries.selectExpr(
        *_TRANSACTION_KEYS,
        "line_number",
        *_TRANSACTION_COLUMNS,
        "times_delivered",
        f"CAST(running_total AS {MEASURE_TYPE}) AS running_total",
    )


def _recency_struct(value_expr: str) -> str:
    """Wrap ``value_expr`` in a struct ordered by recency, so ``max`` selects the latest record."""
    return struct_of([*grains.SYNC_ORDER, "ingested_at", f"{value_expr} AS value"])


def summarize_balance_history(raw_positions: DataFrame) -> DataFrame:
    """Return each investment ID's latest balance and whether its quantity or price ever changed."""
    latest_expr = f"max({_recency_struct('struct(quantity, price)')})"
    return aggregate_by(
        parse_balances(raw_positions, ["quantity", "price"]),
        grains.INVESTMENT,
        synced_at="max(snapshot_created_at)",
        balance_quantity=f"{latest_expr}.value.quantity",
        balance_price=f"{latest_expr}.value.price",
        quantity_changed="(min(quantity) < max(quantity)) IS TRUE",
        price_changed="(min(price) < max(price)) IS TRUE",
    )


def _replay_ledgers(raw_transactions: DataFrame) -> DataFrame:
    """Replay ledgers with reported and best-case dates, for IDs that have a non-null quantity."""
    best_case_date_expr = best_case_date(
        "movement_type", nullify_placeholder_date("transaction_date")
    )
    date_scenarios = deduplicate_transactions(raw_transactions).selectExpr(
        "*",
        f"stack(2, false, transaction_date, true, {best_case_date_expr}) AS (best_case, booked_on)",
    )
    sort_key = (
        "struct(transaction_date IS NULL, transaction_date, transaction_id, quantity)"
    )
    daily_totals = compute_daily_totals(
        date_scenarios,
        [*grains.INVESTMENT, "best_case"],
        "booked_on",
        first_receipt=f"min({sort_key}) FILTER (WHERE quantity IS NOT NULL)",
    )
    overdrawn_condition = is_overdrawn("running_total")
    return aggregate_by(
        daily_totals,
        grains.INVESTMENT,
        first_quantity="min(first_receipt).quantity",
        n_qty_receipts="sum(n_qty_receipts) FILTER (WHERE best_case)",
        replay_quantity=f"CAST(sum(change) FILTER (WHERE best_case) AS {MEASURE_TYPE})",
        min_face_value="min(running_total) FILTER (WHERE NOT best_case)",
        min_best_case="min(running_total) FILTER (WHERE best_case)",
        first_negative_day=f"min(day) FILTER (WHERE best_case AND {overdrawn_condition})",
    ).filter("n_qty_receipts > 0")


def reconcile_balances(feeds: Feeds) -> DataFrame:
    """Classify the balance of each ID present in both feeds as verified, stale or unverifiable."""
    ledgers = _replay_ledgers(feeds.transactions)
    balances = summarize_balance_history(feeds.positions).select(
        *grains.INVESTMENT, "balance_quantity"
    )
    status_expr = f"""
        CASE
            WHEN first_negative_day IS NOT NULL THEN 'movements:incomplete'
            WHEN NOT {quantities_differ("balance_quantity", "replay_quantity")} THEN 'verified'
            ELSE 'stale:quantity'
        END"""
    return balances.join(ledgers, list(grains.INVESTMENT)).selectExpr(
        "*", f"{status_expr} AS verdict"
    )


def summarize_reconciliation(reconciled_balances: DataFrame) -> DataFrame:
    """Count ``reconcile_balances`` results by family, status and one vs. multiple transactions."""
    return aggregate_by(
        reconciled_balances,
        [
            "product_family",
            "verdict",
            "IF(n_qty_receipts = 1, 'one', 'two_or_more') AS receipt_class",
        ],
        lots="count(*)",
        equals_first_receipt=f"count_if({_IS_QUANTITY_UNCHANGED})",
        ending_negative=f"count_if({is_overdrawn('replay_quantity')})",
        dips_at_face_value=f"count_if({is_overdrawn('min_face_value')})",
        dips_under_best_case=f"count_if({is_overdrawn('min_best_case')})",
    )


def count_stale_quantities(feeds: Feeds) -> DataFrame:
    """Count IDs per family still at their first trade's quantity, and IDs with balance changes."""
    investments = summarize_balance_history(feeds.positions).join(
        _replay_ledgers(feeds.transactions), list(grains.INVESTMENT), "left"
    )
    family_counts = aggregate_by(
        investments,
        ["product_family"],
        lots="count(*)",
        quantity_changes="count_if(quantity_changed)",
        price_changes="count_if(price_changed)",
        compared_lots="count(n_qty_receipts)",
        frozen_at_first_receipt=f"count_if({_IS_QUANTITY_UNCHANGED})",
        frozen_despite_later_receipts=f"count_if({_IS_QUANTITY_UNCHANGED} AND n_qty_receipts > 1)",
    )
    stale_pct_expr = "try_divide(100.0 * frozen_at_first_receipt, compared_lots)"
    return fill_missing_groups(
        family_counts, "product_family", FAMILIES, zero=family_counts.columns[1:]
    ).selectExpr("*", f"CAST({stale_pct_expr} AS DECIMAL(4, 1)) AS frozen_pct")


def profile_placeholder_dates(feeds: Feeds) -> DataFrame:
    """Profile placeholder transaction dates per family and whether positions can recover them."""
    undated_transactions = deduplicate_transactions(feeds.transactions).filter(
        is_placeholder_date("transaction_date")
    )
    position_summary = aggregate_by(
        parse_positions(feeds.positions, ["purchase_date"], ["quantity"]),
        grains.INVESTMENT,
        balance_quantity=(
            f"(max({_recency_struct('balances.quantity')}) FILTER (WHERE balances IS NOT NULL)).value"
        ),
        recoverable=f"count({nullify_placeholder_date('detail.purchase_date')}) > 0",
    )
    return aggregate_by(
        join_groups(undated_transactions, position_summary, grains.INVESTMENT),
        ["product_family"],
        lost_receipts="count(*)",
        lots="count(DISTINCT investment_id)",
        quantity_equals_balance=f"count_if({_quantities_match('quantity', 'balance_quantity')})",
        recoverable_lots="count(DISTINCT IF(recoverable, investment_id, NULL))",
    )
