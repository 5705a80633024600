"""Point-in-time holdings, with the quantity as of each sync instead of the current quantity."""

from pyspark.sql import DataFrame

from lotbook.domain import flags, grains
from lotbook.functions.amounts import multiply_as_measure
from lotbook.functions.ledger import best_case_date
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.owners import apply_per_owner
from lotbook.operators.sequences import running_sum
from lotbook.plans.replay import QUANTITY_DELTA

_HOLDING_DAY_KEYS = (*grains.HOLDING, "day")


def _daily_running_totals(days: DataFrame) -> DataFrame:
    return aggregate_by(
        days, _HOLDING_DAY_KEYS, change="sum(change)", moves="sum(moves)"
    ).selectExpr(
        *_HOLDING_DAY_KEYS,
        f"{running_sum('change', grains.HOLDING, ['day'])} AS replayed",
        f"{running_sum('moves', grains.HOLDING, ['day DESC'])} - moves AS later_movements",
    )


def holdings_as_of(holdings: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each ``fct_holdings`` row's quantity and value from the movements up to its date.

    If the ledger is incomplete, the provider's quantity is used. The as-of dates are unioned with
    the movement dates, so one running sum covers them all, with one row per holding and day.
    """
    dated_holdings = holdings.selectExpr(
        "*", "coalesce(reference_date, date(snapshot_created_at)) AS day"
    )
    deltas = movements.selectExpr(
        *grains.HOLDING,
        f"{best_case_date('movement_type', 'transaction_date')} AS day",
        f"{QUANTITY_DELTA} AS change",
        "1 AS moves",
    )
    timeline = deltas.union(dated_holdings.selectExpr(*_HOLDING_DAY_KEYS, "0", "0"))
    running_totals = apply_per_owner(
        timeline, grains.ACCOUNT, _daily_running_totals, order=[*grains.SECURITY, "day"]
    )
    is_incomplete = flags.has_flag(flags.INCOMPLETE_MOVEMENTS)
    return (
        join_groups(dated_holdings, running_totals, _HOLDING_DAY_KEYS)
        .selectExpr("*", f"IF({is_incomplete}, quantity, replayed) AS held")
        .selectExpr(
            *grains.HOLDING_IN_SYNC,
            "party_id",
            "currency",
            "day AS as_of_date",
            f"IF({is_incomplete}, 'provider', 'replay') AS basis",
            "double(held) AS quantity_as_of",
            f"double({multiply_as_measure('held', 'unit_price')}) AS gross_as_of",
            "later_movements",
        )
    )
