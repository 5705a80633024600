"""Example-based tests for the analysis queries that track IDs and holdings over time."""

from datetime import date
from decimal import Decimal

from lotbook.analysis import queries
from lotbook.domain.families import TREASURE
from tests.comparing import assert_same_rows, collect_by_key


def test_lineage_links_ids_transitively_across_key_changes_within_account(
    spark, made_up
):
    chain = [f"link {index:02}" for index in range(20)]
    for index, investment_id in enumerate(chain):
        made_up.detail(investment_id, sync=1, ticker=f"K{index * 7 % 23}")
        made_up.detail(investment_id, sync=2, ticker=f"K{(index + 1) * 7 % 23}")
    made_up.detail(chain[0], sync=3)
    made_up.detail("elsewhere", ticker="K0", account_id="A2")
    made_up.detail("keyless")
    made_up.balances("also keyless")

    lineage_df = queries.investment_id_lineage(spark, made_up.deliver())

    assert collect_by_key(
        "investment_id", lineage_df, "lineage_id", "lineage_size", "key_count"
    ) == {
        **dict.fromkeys(chain, (chain[0], 20, 21)),
        "elsewhere": ("elsewhere", 1, 1),
        "keyless": ("keyless", 1, 0),
        "also keyless": ("also keyless", 1, 0),
    }


def test_handoff_requires_retired_id_and_newly_seen_id(spark, made_up):
    syncs_by_ticker = {
        "clean": ("12", "3"),
        "overlap": ("12", "23"),
        "joined": ("123", "3"),
    }
    for ticker, syncs_per_id in syncs_by_ticker.items():
        for name, syncs in zip(("old", "new"), syncs_per_id, strict=True):
            for sync in syncs:
                made_up.detail(f"{ticker} {name}", int(sync), ticker=ticker)

    handoffs_df = queries.id_handoffs(spark, made_up.deliver())

    assert collect_by_key("raw_key", handoffs_df, "overlapping") == {
        "clean": False,
        "overlap": True,
    }


def test_dropouts_include_only_gaps_of_one_account_sync(spark, made_up):
    for ticker, syncs in {
        "always": "12345",
        "twice": "135",
        "long": "145",
        "late": "2345",
    }.items():
        for sync in syncs:
            made_up.detail(ticker, int(sync), ticker=ticker)

    dropouts_df = queries.holding_dropouts(spark, made_up.deliver())

    assert collect_by_key(
        "holding_key snapshot_id", dropouts_df, "prev_snapshot_id", "next_snapshot_id"
    ) == {
        ("twice", "S2"): ("S1", "S3"),
        ("twice", "S4"): ("S3", "S5"),
    }


def test_quantity_change_is_explained_only_by_in_range_movement_with_quantity(
    spark, made_up
):
    movements = {
        "on the first day": (1, "2025-09-02"),
        "on the last day": (1, "2025-09-05"),
        "before": (1, "2025-09-01"),
        "after": (1, "2025-09-06"),
        "undated": (1, None),
        "cash only": (None, "2025-09-03"),
    }
    for name, (quantity_delta, transaction_date) in movements.items():
        made_up.equity(name, name, 10, 1, sync=2)
        made_up.equity(name, name, None, 1, sync=4)
        made_up.equity(name, name, 99, 1, sync=5)
        made_up.trade(name, name, quantity_delta, transaction_date)

    changes_df = queries.unexplained_quantity_changes(spark, made_up.deliver())

    assert collect_by_key(
        "investment_id", changes_df, "prev_quantity"
    ) == dict.fromkeys(list(movements)[2:], 10)


def test_id_valued_at_zero_in_most_conflicts_is_classified_as_stale(spark, made_up):
    for sync, (stale_gross, live_gross) in enumerate(
        [(0, 50), (0, 51), (52, 0)], start=1
    ):
        made_up.equity("fossil", "AAA3", 5, stale_gross, sync)
        made_up.equity("live", "AAA3", 5, live_gross, sync)
    for name, day in [
        ("fossil", "2025-01-01"),
        ("live", "2025-01-01"),
        ("live", "2025-02-01"),
    ]:
        made_up.trade(name, name + day, 5, day, transaction_type="COMPRA")
    made_up.trade(
        "fossil", "no trade", None, "2025-03-01", transaction_type="DIVIDENDOS"
    )
    data_dir = made_up.deliver()

    (verdict,) = (
        queries.conflict_pair_verdicts(spark, data_dir).drop("product_family").collect()
    )
    carriers_df = queries.movement_carriers(spark, data_dir)

    assert verdict == (
        "fossil",
        "live",
        3,
        True,
        date(2025, 1, 1),
        date(2025, 2, 1),
        False,
    )
    assert collect_by_key("transaction_date", carriers_df, "carried_by") == {
        date(2025, 1, 1): "fossil + live",
        date(2025, 2, 1): "live",
        date(2025, 3, 1): "fossil",
    }


def test_quarantine_triage_reports_outcome_in_next_sync(spark, made_up):
    next_amounts_by_ticker = {"settled": [5], "still": [5, 6], "gone": []}
    for ticker, next_amounts in next_amounts_by_ticker.items():
        for sync, amounts in ((1, [5, 6]), (2, next_amounts)):
            for gross in amounts:
                made_up.equity(f"{ticker} {gross}", ticker, 1, gross, sync)
    made_up.trade("gone 5", "sale", -1)

    triage_df = queries.quarantine_triage(spark, made_up.deliver()).filter(
        "gross_amount = 6"
    )

    assert collect_by_key(
        "natural_key snapshot_id", triage_df, "outcome", "redemptions"
    ) == {
        ("settled", "S1"): ("readmitted", 0),
        ("still", "S1"): ("still_quarantined", 0),
        ("still", "S2"): ("no_later_sync", 0),
        ("gone", "S1"): ("absent", 1),
    }


def test_duplicate_group_diff_formats_values_without_scientific_notation(
    spark, made_up
):
    made_up.equity("a", "AAA3", "0.0000001", 0, price="2.0")
    made_up.equity("b", "AAA3", 1, None, price=2)

    diff_df = queries.duplicate_group_diff(spark, made_up.deliver())

    assert_same_rows(
        diff_df.select("investment_id", "field", "value").collect(),
        [
            ("a", "balances.quantity", "0.0000001000"),
            ("b", "balances.quantity", "1.0000000000"),
            ("a", "balances.gross_amount", "0.0000000000"),
            ("b", "balances.gross_amount", None),
        ],
    )


def test_transient_zero_is_revalued_with_current_or_earlier_price_only(spark, made_up):
    for ticker, prices in {
        "own": (2, 3, 4),
        "earlier": (2, 0, 4),
        "later": (None, 0, 4),
    }.items():
        for sync, price in enumerate(prices, start=1):
            made_up.equity(ticker, ticker, 10, 0 if sync == 2 else 99, sync, price)
        made_up.trade(ticker, ticker, 10)

    revalued_df = queries.revalue_zero_flaps(spark, made_up.deliver())

    assert collect_by_key(
        "holding_key", revalued_df, "price_snapshot_id", "revalued_gross"
    ) == {
        "own": ("S2", 30),
        "earlier": ("S1", 20),
        "later": (None, None),
    }


def test_treasury_indexer_is_inferred_from_highest_priority_ascii_keyword(
    spark, made_up
):
    expected_indexers = {
        "Prefixado ou SELIC": "SELIC",
        "rendA+ 2040": "IPCA",
        "Renda 2040": None,
        "ſelic": None,
        "PREFIXADO": "PRE_FIXADO",
    }
    for name in expected_indexers:
        made_up.detail(name, family=TREASURE, product_name=name)

    inferred_df = queries.treasury_indexer_from_name(spark, made_up.deliver())

    assert (
        collect_by_key("product_name", inferred_df, "name_indexer") == expected_indexers
    )


def test_running_ledger_preserves_ten_decimal_places(spark, made_up):
    made_up.trade("a", "buy", "1.0000000004")
    made_up.trade("a", "sell", "-0.0000000001")

    ledger_df = queries.lot_running_ledger(spark, made_up.deliver())

    expected_totals = {1: Decimal("1.0000000004"), 2: Decimal("1.0000000003")}
    assert collect_by_key("line_number", ledger_df, "running_total") == expected_totals
