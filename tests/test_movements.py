"""Tests for latest-delivery selection, deduplication of reissued movements and ledger replay."""

from decimal import Decimal

from lotbook.domain.families import FUNDS, VARIABLE
from lotbook.plans import queries
from tests.comparing import collect_by_key
from tests.made_up import make_timestamp

REISSUED_FLAGS = ["transaction_id:reissued"]


def test_keeps_entire_latest_delivery_with_deterministic_tie_breaking(spark, made_up):
    def add_conflicting_deliveries(transaction_id, **overrides):
        made_up.trade(
            overrides.pop("investment_id", "a"), transaction_id, 1, **overrides
        )
        made_up.trade("a", transaction_id, 2, gross_amount=20)

    add_conflicting_deliveries("later", ingested_at=make_timestamp(9), snapshot_id="S0")
    add_conflicting_deliveries("sync", snapshot_id="S2")
    add_conflicting_deliveries("source", payload_source="transactions-current")
    add_conflicting_deliveries("id", investment_id="b")
    add_conflicting_deliveries("text")
    made_up.trade("a", "later", 3, family=FUNDS)
    made_up.trade("a", None, 4)

    latest = queries.canonical_transactions(spark, made_up.deliver())

    assert collect_by_key(
        "product_family transaction_id", latest, "quantity", "gross_amount"
    ) == {
        **{(VARIABLE, name): (1, None) for name in ("later", "sync", "source", "id")},
        (VARIABLE, "text"): (2, 20),
        (FUNDS, "later"): (3, None),
    }


def test_identical_movements_are_deduplicated_across_ids_unless_lots_are_distinct(
    spark, made_up
):
    def add_holding(ticker, lots, ingestion_days, **overrides):
        """Add (sync, quantity, gross) lots, plus a movement for each that has an ingestion day."""
        for index, (sync, quantity, gross) in enumerate(lots):
            name = f"{ticker} {index}"
            made_up.equity(name, ticker, quantity, gross, sync)
            if ingestion_days[index]:
                made_up.trade(
                    name,
                    name,
                    10,
                    ingested_at=make_timestamp(ingestion_days[index]),
                    **overrides,
                )

    sequential_lots = [(1, 10, 100), (2, 10, 100)]
    concurrent_lots = [(1, 10, 100), (1, 20, 200)]
    add_holding("replaced", sequential_lots, [2, 1])
    add_holding("same arrival", sequential_lots, [1, 1])
    add_holding("undated", sequential_lots, [1, 2], day=None)
    add_holding("real", concurrent_lots, [1, 2])
    add_holding("one unvalued", [(1, 10, 100), (1, 20, None)], [1, 2])
    add_holding("filler quantity", [(1, 10, 100), (1, 9900, 100)], [1, 2])
    add_holding("quarantined", [(1, 10, 100), (1, 10, 200)], [1, 2])
    add_holding("real and more", [*concurrent_lots, (2, 10, 100)], [1, 2, 3])
    add_holding("half a pair", [*concurrent_lots, (2, 10, 100)], [1, None, 2])
    made_up.trade("replaced 0", "only under the old id", 11)
    made_up.trade("replaced 1", "true repeat", 10, ingested_at=make_timestamp(5))
    data_dir = made_up.deliver()

    assert collect_by_key(
        "transaction_id", queries.fct_movements(spark, data_dir), "data_quality_flags"
    ) == {
        "replaced 1": REISSUED_FLAGS,
        "true repeat": REISSUED_FLAGS,
        "only under the old id": [],
        "same arrival 0": REISSUED_FLAGS,
        "undated 0": ["transaction_date:missing", *REISSUED_FLAGS],
        **{
            f"{ticker} {n}": [] for ticker in ("real", "one unvalued") for n in range(2)
        },
        "filler quantity 0": REISSUED_FLAGS,
        "quarantined 0": REISSUED_FLAGS,
        **{f"real and more {n}": [] for n in range(3)},
        "half a pair 0": REISSUED_FLAGS,
    }
    duplicates = queries.dropped_movement_twins(spark, data_dir)
    assert collect_by_key("transaction_id", duplicates, "kept_transaction_id") == {
        "replaced 0": "replaced 1",
        "same arrival 1": "same arrival 0",
        "undated 1": "undated 0",
        "filler quantity 1": "filler quantity 0",
        "quarantined 1": "quarantined 0",
        "half a pair 2": "half a pair 0",
    }


def test_events_with_same_min_and_max_ids_are_deduplicated_independently(
    spark, made_up
):
    for sync, name, quantity in [(1, "a", 1), (1, "b", 2), (2, "c", 3), (3, "d", 4)]:
        made_up.equity(name, "AAA3", quantity, quantity, sync)
    for name in "abd":
        made_up.trade(name, f"real {name}", 1)
    for name in "acd":
        made_up.trade(name, f"copy {name}", 2)

    movements = queries.fct_movements(spark, made_up.deliver())

    retained_ids = {row.transaction_id for row in movements.collect()}
    assert retained_ids == {"real a", "real b", "real d", "copy a"}


def test_replay_orders_undated_buys_first_and_undated_sales_last(spark, made_up):
    early, late = "2025-01-10", "2025-01-20"
    ledgers = {
        "plain": ([(15, early), (-5, late)], (10, 10, False)),
        "same day": ([(-5, early), (5, early)], (0, 0, False)),
        "lost buy date": ([(-10, early), (10, "1970-01-01")], (0, 0, False)),
        "lost sale date": ([(-10, None), (10, late)], (0, 0, False)),
        "sold first": ([(-10, early), (10, late)], (0, -10, True)),
        "rounding": (
            [("-0.001", early)],
            (Decimal("-0.001"), Decimal("-0.001"), False),
        ),
        "cash only": ([(None, early)], (0, 0, True)),
    }
    for name, (trades, _) in ledgers.items():
        for index, (quantity_delta, day) in enumerate(trades):
            made_up.trade(name, f"{name} {index}", quantity_delta, day)
    made_up.trade("no direction", "t", 3, movement_type=None)

    replayed = queries.holding_replay(spark, made_up.deliver())

    assert collect_by_key(
        "holding_key", replayed, "replay_quantity", "min_running_total", "incomplete"
    ) == {
        **{name: expected for name, (_, expected) in ledgers.items()},
        "no direction": (-3, -3, True),
    }
