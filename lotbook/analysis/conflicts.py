"""Analyze valuation conflicts: lots with equal quantities but different values in one sync.

One side is usually a stale id (``fossil_id``) that the provider keeps reporting at zero after moving
the holding to a live id. Value history and movements are used to tell the two apart.
"""

from pyspark.sql import DataFrame

from lotbook.analysis.duplicates import (
    CONFLICT,
    RAW_GROUP_KEYS,
    get_duplicate_group_members,
)
from lotbook.domain import flags, grains
from lotbook.functions.ledger import OUTFLOW
from lotbook.functions.sql import is_in
from lotbook.operators.groups import join_groups, semi_join, aggregate_by
from lotbook.operators.sequences import with_lag_and_lead
from lotbook.plans.staging import parse_transactions
from lotbook.sources.scratch import materialize

# The transaction types that change the size of a position.
TRADE_TRANSACTION_TYPES = (
    "APLICACAO",
    "RESGATE",
    "COMPRA",
    "VENDA",
    "VENCIMENTO",
    "AMORTIZACAO",
    "TRANSFERENCIA_CUSTODIA",
    "TRANSFERENCIA_TITULARIDADE",
)

VALUE_HISTORY_STATES = ("first_appearance", "frozen", "moving")

_PAIR_KEYS = ("product_family", "fossil_id", "live_id")


def _get_conflict_lots(raw_lots: DataFrame) -> DataFrame:
    return materialize(
        get_duplicate_group_members(raw_lots).filter(f"subclass = '{CONFLICT}'"),
        "conflicts",
    )


def classify_conflict_history(raw_lots: DataFrame) -> DataFrame:
    """Classify each conflicting lot by whether its value changed since its id's previous sync."""
    conflict_lots = _get_conflict_lots(raw_lots)
    complete_lots = semi_join(
        raw_lots.filter("has_detail AND has_balances"), conflict_lots, grains.INVESTMENT
    )
    lagged_lots = with_lag_and_lead(
        complete_lots, grains.INVESTMENT, grains.SYNC_ORDER, ["gross_amount"]
    )
    previous_values = lagged_lots.selectExpr(
        *grains.LOT, "prev.gross_amount AS prev_gross"
    )
    return conflict_lots.join(previous_values, list(grains.LOT), "left").selectExpr(
        *RAW_GROUP_KEYS,
        "investment_id",
        "quantity",
        "gross_amount",
        "prev_gross",
        "IF(gross_amount = 0, 'zero', 'nonzero') AS side",
        """CASE
            WHEN prev_gross IS NULL THEN 'first_appearance'
            WHEN prev_gross = gross_amount THEN 'frozen'
            ELSE 'moving'
        END AS history""",
    )


def summarize_conflict_history(history: DataFrame) -> DataFrame:
    """Cross-tabulate ``classify_conflict_history`` output. Lots that stay at zero are stale."""
    return (
        history.groupBy("product_family", "side")
        .pivot("history", VALUE_HISTORY_STATES)
        .count()
        .fillna(0)
    )


def find_stale_live_pairs(raw_lots: DataFrame) -> DataFrame:
    """Return pairs of stale and live ids with the number of syncs in which they conflict.

    An id is stale if its value is zero in more than half of its conflicts.
    """
    conflict_lots = _get_conflict_lots(raw_lots)
    is_mostly_zero = "2 * count_if(gross_amount = 0) > count(*)"
    stale_flags = aggregate_by(conflict_lots, grains.INVESTMENT, fossil=is_mostly_zero)
    sync_pairs = aggregate_by(
        join_groups(conflict_lots.filter("n_ids = 2"), stale_flags, grains.INVESTMENT),
        RAW_GROUP_KEYS,
        fossil_id="max(IF(fossil, investment_id, NULL))",
        live_id="max(IF(fossil, NULL, investment_id))",
    )
    return aggregate_by(
        sync_pairs.dropna(subset=["fossil_id", "live_id"]),
        _PAIR_KEYS,
        n_syncs="count(*)",
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("*", "explode(array(fossil_id, live_id)) AS investment_id")


def _get_pair_transactions(
    pairs: DataFrame, raw_transactions: DataFrame, *columns: str
) -> DataFrame:
    """Return the parsed transactions for the ids in ``pairs``."""
    transactions = parse_transactions(raw_transactions, columns)
    return semi_join(transactions, _explode_pair_ids(pairs), grains.INVESTMENT)


def compare_pair_trades(pairs: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Check whether each pair shares a first trade date and whether the stale id traded last."""
    transactions = _get_pair_transactions(
        pairs, raw_transactions, "transaction_type", "transaction_date"
    )
    trade_date_ranges = aggregate_by(
        transactions.filter(is_in("transaction_type", TRADE_TRANSACTION_TYPES)),
        grains.INVESTMENT,
        first_date="min(transaction_date)",
        last_date="max(transaction_date)",
    )

    def max_for_role(role: str, column: str) -> str:
        return f"max(IF(investment_id = {role}_id, {column}, NULL))"

    return aggregate_by(
        join_groups(_explode_pair_ids(pairs), trade_date_ranges, grains.INVESTMENT),
        [*_PAIR_KEYS, "n_syncs"],
        shared_origin=f"({max_for_role('fossil', 'first_date')} = {max_for_role('live', 'first_date')}) IS TRUE",
        fossil_last_date=max_for_role("fossil", "last_date"),
        live_last_date=max_for_role("live", "last_date"),
        fossil_more_recent=f"({max_for_role('fossil', 'last_date')} > {max_for_role('live', 'last_date')}) IS TRUE",
    )


def get_pair_movements(pairs: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Return each pair's distinct movements with their source ids and delivery counts."""
    movement_columns = [
        "transaction_date",
        "movement_type",
        "transaction_type",
        "quantity",
        "gross_amount",
    ]
    transactions = _get_pair_transactions(pairs, raw_transactions, *movement_columns)
    delivery_counts = aggregate_by(
        transactions, [*grains.INVESTMENT, *movement_columns], deliveries="count(*)"
    )
    return aggregate_by(
        join_groups(
            delivery_counts, _explode_pair_ids(pairs), grains.INVESTMENT, "inner"
        ),
        [*_PAIR_KEYS, *movement_columns],
        carried_by="array_join(sort_array(collect_set(left(investment_id, 8))), ' + ')",
        n_deliveries="sum(deliveries)",
    )


def build_quarantine_report(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Report each quarantined lot's conflicting ids, holding redemption count and next-sync outcome."""
    is_quarantined = f"admission = '{flags.QUARANTINE}'"
    quarantined = lots.filter(is_quarantined)
    holding_keys = ["product_family", "account_id", "natural_key"]

    conflict_groups = aggregate_by(
        semi_join(lots, quarantined, grains.LOT_GROUP),
        grains.LOT_GROUP,
        group_ids="sort_array(collect_list(investment_id))",
    )
    redemption_counts = aggregate_by(
        movements.filter(f"movement_type = {OUTFLOW} AND quantity IS NOT NULL"),
        ["product_family", "account_id", "holding_key AS natural_key"],
        redemptions="count(*)",
    )
    syncs = aggregate_by(
        lots,
        [*grains.PORTFOLIO, "snapshot_id"],
        snapshot_created_at="max(snapshot_created_at)",
    )
    next_syncs = with_lag_and_lead(
        semi_join(syncs, quarantined, grains.PORTFOLIO),
        grains.PORTFOLIO,
        grains.SYNC_ORDER,
        ["snapshot_id"],
    ).selectExpr(
        *grains.PORTFOLIO, "snapshot_id", "next.snapshot_id AS next_snapshot_id"
    )
    outcomes = aggregate_by(
        semi_join(lots, quarantined, holding_keys),
        [*holding_keys, "snapshot_id AS next_snapshot_id"],
        fate=f"IF(bool_or({is_quarantined}), 'still_quarantined', 'readmitted')",
    )

    enriched_groups = join_groups(conflict_groups, redemption_counts, holding_keys)
    enriched_groups = join_groups(
        enriched_groups, next_syncs, [*grains.PORTFOLIO, "snapshot_id"]
    )
    enriched_groups = join_groups(
        enriched_groups, outcomes, [*holding_keys, "next_snapshot_id"]
    )
    return join_groups(quarantined, enriched_groups, grains.LOT_GROUP).selectExpr(
        *grains.LOT,
        "account_id",
        "natural_key",
        "quantity",
        "gross_amount",
        "group_ids",
        "coalesce(redemptions, 0) AS redemptions",
        "next_snapshot_id",
        "IF(next_snapshot_id IS NULL, 'no_later_sync', coalesce(fate, 'absent')) AS outcome",
    )
