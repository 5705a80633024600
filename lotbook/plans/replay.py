"""Derive each holding's quantity by replaying its movements.

Most providers never update a balance's quantity after the opening buy, so the movements are
the more reliable source, provided none are missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.ledger import best_case_date, is_overdrawn, signed_quantity
from lotbook.operators.groups import aggregate_by
from lotbook.operators.owners import apply_per_owner
from lotbook.operators.sequences import running_sum

QUANTITY_DELTA = signed_quantity("movement_type", "quantity")


def compute_daily_totals(
    movements: DataFrame, keys: Sequence[str], day_expr: str, **extra_aggregates: str
) -> DataFrame:
    """Compute counts, ``extra_aggregates`` and the closing running total per ledger and day.

    Movements are pre-aggregated by day, so even the largest window partition has at most one
    row per calendar day. A null day sorts last.
    """
    daily_totals = aggregate_by(
        movements,
        [*keys, f"{day_expr} AS day"],
        change=f"sum({QUANTITY_DELTA})",
        n_movements="count(*)",
        n_qty_receipts="count(quantity)",
        **extra_aggregates,
    )
    running_total_expr = running_sum("change", keys, ["day NULLS LAST"])
    return daily_totals.selectExpr(
        "*", f"CAST({running_total_expr} AS {MEASURE_TYPE}) AS running_total"
    )


def _aggregate_replay(movements: DataFrame) -> DataFrame:
    day_expr = best_case_date("movement_type", "transaction_date")
    return aggregate_by(
        compute_daily_totals(movements, grains.HOLDING, day_expr),
        grains.HOLDING,
        replay_quantity=f"CAST(sum(change) AS {MEASURE_TYPE})",
        min_running_total="min(running_total)",
        n_movements="sum(n_movements)",
        n_qty_receipts="sum(n_qty_receipts)",
        incomplete=f"{is_overdrawn('min(running_total)')} OR sum(n_qty_receipts) = 0",
    )


def replay_movements(movements: DataFrame) -> DataFrame:
    """Return the derived quantity and an ``incomplete`` flag for each holding with movements.

    A ledger is ``incomplete`` if it sells more than it has bought or all its quantities are null.
    """
    return apply_per_owner(
        movements, grains.ACCOUNT, _aggregate_replay, order=grains.SECURITY
    )
