"""Detect data quality defects that only appear when comparing a lot or holding across syncs."""

from pyspark.sql import DataFrame

from lotbook.analysis.duplicates import RAW_GROUP_KEYS, RAW_HOLDING_KEYS
from lotbook.domain import grains
from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.ledger import is_zero_transient, quantities_differ
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.latest import get_latest_row
from lotbook.operators.sequences import over, with_lag_and_lead
from lotbook.plans.admission import with_holding_key
from lotbook.plans.staging import parse_balances
from lotbook.sources.scratch import materialize

_IS_ZERO_TRANSIENT = is_zero_transient("gross_amount", "quantity")
_SYNCED_ORDER = ("synced_at", "snapshot_id")


def find_holding_transient_zeros(raw_lots: DataFrame) -> DataFrame:
    """Find syncs where a raw holding's value is zero but is non-zero in both adjacent syncs."""
    sync_totals = aggregate_by(
        raw_lots.filter("raw_key IS NOT NULL AND has_balances"),
        RAW_GROUP_KEYS,
        synced_at="max(snapshot_created_at)",
        quantity=f"CAST(sum(quantity) AS {MEASURE_TYPE})",
        gross_amount=f"CAST(sum(gross_amount) AS {MEASURE_TYPE})",
    )
    timeline = with_lag_and_lead(
        sync_totals, RAW_HOLDING_KEYS, _SYNCED_ORDER, ["quantity", "gross_amount"]
    )
    return timeline.filter(_IS_ZERO_TRANSIENT).selectExpr(
        *RAW_GROUP_KEYS,
        "synced_at",
        "quantity",
        "prev.gross_amount AS prev_gross",
        "gross_amount",
        "next.gross_amount AS next_gross",
    )


def find_investment_transient_zeros(raw_positions: DataFrame) -> DataFrame:
    """Find transient zero values per investment ID, using only balance payloads."""
    measures = ["quantity", "gross_amount"]
    balances = get_latest_row(
        parse_balances(raw_positions, measures), grains.LOT, ["ingested_at"]
    )
    timeline = with_lag_and_lead(
        balances, [*grains.INVESTMENT, "party_id"], grains.SYNC_ORDER, measures
    )
    return timeline.filter(_IS_ZERO_TRANSIENT).selectExpr(
        *grains.LOT,
        "party_id",
        "snapshot_created_at",
        "quantity",
        "prev.gross_amount AS prev_gross",
        "next.gross_amount AS next_gross",
    )


def summarize_zero_recovery(raw_positions: DataFrame) -> DataFrame:
    """Count zero-value balances with a positive quantity per family, and those that recover.

    A zero balance recovers if and only if it precedes the ID's last positive value, so no range
    join is needed.
    """
    balances = materialize(
        parse_balances(raw_positions, ["quantity", "price", "gross_amount"])
        .filter("gross_amount > 0 OR (gross_amount = 0 AND quantity > 0)")
        .selectExpr(
            *grains.INVESTMENT,
            "snapshot_created_at",
            "gross_amount > 0 AS valued",
            "price > 0 AS priced",
        ),
        "balances",
    )
    last_positive_syncs = aggregate_by(
        balances.filter("valued"),
        grains.INVESTMENT,
        last_valued="max(snapshot_created_at)",
    )
    return aggregate_by(
        join_groups(
            balances.filter("NOT valued"), last_positive_syncs, grains.INVESTMENT
        ),
        ["product_family"],
        zero_rows="count(*)",
        lots="count(DISTINCT investment_id)",
        with_positive_price="count_if(priced)",
        first_seen="date(min(snapshot_created_at))",
        last_seen="date(max(snapshot_created_at))",
        recovers_later="count_if(snapshot_created_at < last_valued)",
    )


def find_holding_gaps(lots: DataFrame) -> DataFrame:
    """Find holdings that are missing for exactly one sync of their account.

    The window sorts only each account's syncs. Each holding observation is then expanded to its
    own sync and the two adjacent ones. A gap is a sync that receives rows from both neighbors
    but has no observation of its own.
    """
    sync_keys = ["account_id", "snapshot_id"]
    observations = materialize(
        with_holding_key(lots).select(*grains.HOLDING_IN_SYNC, "snapshot_created_at"),
        "sightings",
    )
    syncs = with_lag_and_lead(
        aggregate_by(observations, sync_keys, synced_at="max(snapshot_created_at)"),
        ["account_id"],
        _SYNCED_ORDER,
        _SYNCED_ORDER,
    )
    expanded_observations = join_groups(observations, syncs, sync_keys).selectExpr(
        *grains.HOLDING,
        "snapshot_id AS witness",
        """stack(3,
            'before', next,
            'during', struct(synced_at, snapshot_id),
            'after', prev) AS (seen, sync)""",
    )
    return (
        aggregate_by(
            expanded_observations.filter("sync IS NOT NULL"),
            [
                *grains.HOLDING,
                "sync.snapshot_id AS snapshot_id",
                "sync.synced_at AS synced_at",
            ],
            prev_snapshot_id="max(IF(seen = 'before', witness, NULL))",
            next_snapshot_id="max(IF(seen = 'after', witness, NULL))",
            present="bool_or(seen = 'during')",
        )
        .filter(
            "NOT present AND prev_snapshot_id IS NOT NULL AND next_snapshot_id IS NOT NULL"
        )
        .drop("present")
    )


def find_currency_changes(valuations: DataFrame) -> DataFrame:
    """Find syncs where a holding's currency differs from its previous non-null currency."""
    timeline = with_lag_and_lead(
        valuations.filter("currency IS NOT NULL"),
        grains.HOLDING,
        grains.SYNC_ORDER,
        ["snapshot_id", "currency"],
    )
    return timeline.filter("currency <> prev.currency").selectExpr(
        *grains.HOLDING_IN_SYNC,
        "snapshot_created_at",
        "prev.snapshot_id AS prev_snapshot_id",
        "prev.currency AS prev_currency",
        "currency",
    )


def _find_quantity_changes(lots: DataFrame) -> DataFrame:
    value_cols = ["reference_date", "quantity"]
    timeline = with_lag_and_lead(
        lots.dropna(subset=value_cols), grains.INVESTMENT, grains.SYNC_ORDER, value_cols
    )
    return timeline.filter(quantities_differ("quantity", "prev.quantity")).selectExpr(
        *grains.LOT,
        "account_id",
        "prev.reference_date AS prev_reference_date",
        "reference_date",
        "prev.quantity AS prev_quantity",
        "quantity",
    )


def find_unexplained_changes(lots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find lot quantity changes with no movement between the two valuation dates.

    To avoid a many-to-many join of changes and movements, a single window over each ID's dates
    finds the first movement on or after each change's start date.
    """
    changes = materialize(_find_quantity_changes(lots), "changes")
    join_keys = [*grains.INVESTMENT, "prev_reference_date"]
    movement_dates = transactions.dropna(
        subset=["quantity", "transaction_date"]
    ).selectExpr(
        *grains.INVESTMENT,
        "transaction_date AS prev_reference_date",
        "transaction_date AS moved",
    )
    all_dates = movement_dates.unionByName(
        changes.select(*join_keys), allowMissingColumns=True
    )
    distinct_dates = aggregate_by(all_dates, join_keys, moved="max(moved)")
    lookahead_window = over(grains.INVESTMENT, ["prev_reference_date DESC"])
    next_movements = distinct_dates.selectExpr(
        *join_keys, f"min(moved) {lookahead_window} AS next_moved"
    )
    return (
        join_groups(changes, next_movements, join_keys)
        .filter("(next_moved <= reference_date) IS NOT TRUE")
        .drop("next_moved")
    )
