"""Daily net worth, forward-filling accounts that did not sync on a given day.

Copying every account's last state onto every later day would produce accounts x days rows. Instead,
each state is added on the day it appears and subtracted on the day it is superseded, and a running
sum accumulates the deltas. The sums are decimals, so the subtraction is exact. Every window runs
over daily rows, so its size is bounded by the number of days.
"""

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.functions.sql import struct_of
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.owners import apply_per_owner
from lotbook.operators.sequences import over, running_sum
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize

_PORTFOLIO_KEYS = ("party_id", *grains.PORTFOLIO)
_SERIES_KEYS = ("party_id", "currency")

# Aggregates per sync. The non-null counts distinguish an all-null sum from a true zero.
_MEASURES = {
    "worth": "coalesce(sum(gross_amount), 0)",
    "worth_values": "count(gross_amount)",
    "reported": "coalesce(sum(gross_amount_reported), 0)",
    "reported_values": "count(gross_amount_reported)",
    "holding_count": "count(*)",
}

_SUM_EXPRS = {name: f"sum({name})" for name in _MEASURES}


def _end_of_day_syncs(syncs: DataFrame) -> DataFrame:
    return aggregate_by(
        syncs,
        [*_PORTFOLIO_KEYS, "date(snapshot_created_at) AS day"],
        sync=f"max({struct_of(grains.SYNC_ORDER)})",
    ).selectExpr(
        *_PORTFOLIO_KEYS,
        "day",
        "sync.*",
        f"lead(day) {over(_PORTFOLIO_KEYS, ['day'])} AS until",
    )


def _end_of_day_totals(holdings: DataFrame) -> DataFrame:
    """Return totals for each portfolio's last sync per day, valid up to ``until`` (exclusive)."""
    syncs = aggregate_by(
        holdings, [*_PORTFOLIO_KEYS, *grains.SYNC_ORDER, "currency"], **_MEASURES
    )
    syncs = materialize(syncs, "syncs", **ZSTD_OPTIONS)
    last_syncs = apply_per_owner(
        syncs, grains.ACCOUNT, _end_of_day_syncs, order=grains.SYNC_ORDER
    )
    return join_groups(
        syncs, last_syncs, [*_PORTFOLIO_KEYS, *grains.SYNC_ORDER], "inner"
    )


def _daily_changes(states: DataFrame) -> DataFrame:
    """Compute deltas of each measure and of the account count per customer, currency and day."""
    account_keys = [*_SERIES_KEYS, "account_id"]
    change_events = states.selectExpr(
        *account_keys,
        *_MEASURES,
        "stack(2, day, true, until, false) AS (changed_on, appears)",
    ).filter("changed_on IS NOT NULL")
    account_deltas = aggregate_by(
        change_events,
        [*account_keys, "changed_on AS day"],
        **{name: f"sum(IF(appears, {name}, -{name}))" for name in _MEASURES},
    ).selectExpr("*", f"{running_sum('holding_count', account_keys, ['day'])} AS held")
    return aggregate_by(
        account_deltas,
        [*_SERIES_KEYS, "day"],
        account_count="sum(int(held > 0) - int(held - holding_count > 0))",
        **_SUM_EXPRS,
    )


def daily_net_worth(holdings: DataFrame) -> DataFrame:
    """Return each customer's net worth per currency for every day one of their accounts synced."""
    states = _end_of_day_totals(holdings)
    deltas = apply_per_owner(
        states, ["party_id"], _daily_changes, order=grains.ACCOUNT, census=holdings
    )
    deltas = materialize(deltas, "changes", **ZSTD_OPTIONS)
    days = deltas.select("party_id", "day").distinct()
    # Add placeholder rows so that every currency gets a total on each of the customer's sync days.
    date_spine = join_groups(
        deltas.select(*_SERIES_KEYS).distinct(), days, ["party_id"], "inner"
    )
    running_window = over(
        _SERIES_KEYS, ["day"], "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    totals = deltas.unionByName(date_spine, allowMissingColumns=True).selectExpr(
        *_SERIES_KEYS,
        "day",
        "holding_count IS NULL AS is_calendar",
        *(
            f"sum({name}) {running_window} AS {name}"
            for name in (*_MEASURES, "account_count")
        ),
    )
    return totals.filter("is_calendar AND holding_count > 0").selectExpr(
        "party_id",
        "day",
        "currency",
        "IF(worth_values > 0, double(worth), NULL) AS net_worth",
        "IF(reported_values > 0, reported, NULL) AS net_worth_reported",
        "holding_count",
        "account_count",
    )
