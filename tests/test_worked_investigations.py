"""Tests for the investigation queries, using synthetic feeds and hand-computed expected rows."""

from datetime import date, datetime
from decimal import Decimal

from lotbook.domain.families import BANK, CREDIT, FUNDS, TREASURE, VARIABLE
from tests.made_up import make_timestamp

OTHER_FAMILIES = (BANK, CREDIT, FUNDS, TREASURE)


def test_identity_churn_ranks_by_id_count_with_null_tickers_last_on_ties(
    made_up, expect
):
    for investment_id, sync, ticker in zip(
        "abcde", (1, 1, 1, 1, 2), (None, None, "", "", None)
    ):
        made_up.detail(investment_id, sync, ticker=ticker)

    expect(
        "identity_churn_top",
        ("sync", 1, "S1", "A1", None, "", 2, ["c", "d"]),
        ("sync", 2, "S1", "A1", None, None, 2, ["a", "b"]),
        ("history", 1, "I1", "A1", None, None, 3, ["a", "b", "e"]),
        ("history", 2, "I1", "A1", None, "", 2, ["c", "d"]),
    )


def test_natural_key_checks_use_raw_keys_and_count_null_as_a_value(made_up, expect):
    details = [
        ("a", "AAA3", "X"),
        ("a", None, "X"),
        ("b", "AAA3", "X "),
        ("b", "AAA3", " "),
    ]
    for investment_id, ticker, isin in [*details, ("c", " ", None)]:
        made_up.detail(investment_id, ticker=ticker, isin_code=isin)

    zero_count_rows = ((family, 0, 0, 0, 0, 0) for family in OTHER_FAMILIES)
    expect("natural_key_trust_gates", (VARIABLE, 5, 1, 1, 2, 1), *zero_count_rows)
    expect("natural_key_collisions", (VARIABLE, "A1", "AAA3", None, 2, ["X", "X "]))


def test_handoff_timeline_numbers_only_syncs_with_complete_lots(made_up, expect):
    for investment_id, sync in (("old", 1), ("old", 3), ("new", 3), ("new", 4)):
        made_up.equity(investment_id, "AAA3", 5, 50, sync)
    made_up.detail("old", 2, ticker="AAA3")
    made_up.equity("steady", "BBB3", 1, 1)

    expected_rows = [
        (1, "S1", "old"),
        (2, "S3", "old"),
        (2, "S3", "new"),
        (3, "S4", "new"),
    ]
    expect(
        "handoff_timelines",
        *expected_rows,
        columns="sync_number snapshot_id investment_id",
    )


def test_duplicate_groups_are_classified_by_distinct_non_null_values(made_up, expect):
    lots_by_ticker = {
        "HARD": [(5, 50), (None, None), (5, "50.0")],
        "PART": [(5, 50), (6, 0)],
        "ZERO": [(5, 50), (5, 0)],
        "NONE": [(0, 50), (0, 0)],
        " ": [(5, 50), (5, 50)],
    }
    for ticker, lots in lots_by_ticker.items():
        for index, (quantity, gross) in enumerate(lots):
            made_up.equity(f"{ticker}{index}", ticker, quantity, gross)

    expect(
        "duplicate_groups",
        (["HARD0", "HARD1", "HARD2"], 1, 1, 0, 2, 5, "hard_dup"),
        (["PART0", "PART1"], 2, 2, 1, 1, 5, "partition"),
        (["ZERO0", "ZERO1"], 1, 2, 1, 1, 5, "conflict"),
        (["NONE0", "NONE1"], 1, 2, 1, 1, 0, "conflict"),
        columns="investment_ids n_qty n_gross n_zero_gross n_positive_gross min_quantity subclass",
    )
    totals = [
        (VARIABLE, institution, 1, 1, 2, 4, 1) for institution in ("Banco Um", None)
    ]
    expect(
        "duplicate_census",
        *totals,
        *((family, None, *[0] * 5) for family in OTHER_FAMILIES),
    )
    expect(
        "defect_decision_matrix",
        ("hard_duplicate", 1, "reject_copies"),
        ("partition", 1, "admit_and_sum"),
        ("partition_with_zero_lot", 1, "admit_with_flag"),
        ("zero_conflict", 1, "reject_zero_copy"),
        ("other_conflict", 1, "quarantine"),
        ("handoff", 0, "admit_with_flag"),
        ("zero_flap", 0, "admit_with_flag"),
        ("missing_identity", 2, "admit_with_flag"),
    )


def test_conflict_member_is_compared_with_its_previous_complete_lot(made_up, expect):
    made_up.equity("fossil", "AAA3", 4, 0, sync=1)
    made_up.equity("live", "AAA3", 5, 40, sync=1)
    made_up.balances("live", 2, gross_amount=50)
    for investment_id, gross in (("fossil", 0), ("live", 50), ("new", None)):
        made_up.equity(investment_id, "AAA3", 5, gross, sync=3)

    expect(
        "conflict_member_history",
        ("fossil", 0, "zero", "frozen"),
        ("live", 40, "nonzero", "moving"),
        ("new", None, "nonzero", "first_appearance"),
        columns="investment_id prev_gross side history",
    )
    columns = "side first_appearance frozen moving"
    expect(
        "conflict_history_crosstab",
        ("zero", 0, 1, 0),
        ("nonzero", 1, 0, 1),
        columns=columns,
    )


def test_transients_require_isolated_zero_and_constant_quantity_unlike_recoveries(
    made_up, expect
):
    timelines = {
        "flap": [(5, 10), (5, 0), (5, 11)],
        "twice": [(5, 10), (5, 0), (5, 0), (5, 11)],
        "traded": [(5, 10), (5, 0), (6, 11)],
        "unknown": [(5, 10), (5, 0), (5, None)],
    }
    for name, lots in timelines.items():
        for sync, (quantity, gross) in enumerate(lots, 1):
            made_up.equity(name, name, quantity, gross, sync, price=int(name == "flap"))

    second_sync_at = datetime(2025, 9, 2)
    expect(
        "holding_zero_flaps",
        (VARIABLE, "S2", "A1", "flap", second_sync_at, 5, 10, 0, 11),
    )
    expect(
        "lot_zero_transients", (VARIABLE, "S2", "flap", "P1", second_sync_at, 5, 10, 11)
    )
    expect(
        "zero_value_recovery",
        (VARIABLE, 5, 4, 1, date(2025, 9, 2), date(2025, 9, 3), 4),
    )


def test_currency_switch_detection_skips_syncs_with_null_currency(made_up, expect):
    for sync, currency in enumerate(["BRL", None, "BRL", "brl", None, "BRL"], 1):
        made_up.balances("a", sync, gross_amount=1, gross_amount_currency=currency)

    switches = ("S4", "S3", "BRL", "brl"), ("S6", "S4", "brl", "BRL")
    columns = "snapshot_id prev_snapshot_id prev_currency currency"
    expect("holding_currency_switches", *switches, columns=columns)


def test_transaction_conflicts_compare_payloads_as_text_and_amounts_numerically(
    made_up, expect
):
    for gross in ("5", "5", "5.00", "7", None):
        made_up.trade("a", "corrected", 1, gross_amount=gross)
        made_up.trade("a", "repeated", 1, gross_amount=1)

    expect(
        "conflicting_transaction_copies", (VARIABLE, "a", "corrected", 5, 4, 2, 5, 7)
    )


def test_replay_applies_quantity_tolerance_and_best_case_order_for_undated_trades(
    made_up, expect
):
    ledgers = {
        "verified": ("5.0009", [(5, "2025-01-01")]),
        "stale": ("5.001", [(5, "2025-01-01")]),
        "frozen": (5, [(5, None), (-2, "2025-01-01")]),
        "overdrawn": (
            1,
            [(1, "2025-01-01"), ("-1.002", "2025-01-02"), (9, "2025-01-03")],
        ),
    }
    for investment_id, (balance, trades) in ledgers.items():
        made_up.balances(investment_id, 2, quantity=balance, price=2)
        for transaction_id, (quantity_delta, day) in enumerate(trades):
            made_up.trade(investment_id, transaction_id, quantity_delta, day)
    made_up.balances("frozen", 1, quantity=5, price=1, ingested_at=make_timestamp(9))

    min_qty = Decimal("-0.002")
    expect(
        "lot_replay_verdicts",
        ("verified", 5, 5, 5, 5, None, "verified"),
        ("stale", 5, 5, 5, 5, None, "stale:quantity"),
        ("frozen", 2, 3, -2, 3, None, "stale:quantity"),
        (
            "overdrawn",
            1,
            9 + min_qty,
            min_qty,
            min_qty,
            date(2025, 1, 2),
            "movements:incomplete",
        ),
        columns="investment_id first_quantity replay_quantity min_face_value min_best_case "
        "first_negative_day verdict",
    )
    expect(
        "replay_verdict_summary",
        (VARIABLE, "verified", "one", 1, 0, 0, 0, 0),
        (VARIABLE, "stale:quantity", "one", 1, 0, 0, 0, 0),
        (VARIABLE, "stale:quantity", "two_or_more", 1, 0, 0, 1, 0),
        (VARIABLE, "movements:incomplete", "two_or_more", 1, 1, 0, 1, 1),
    )
    zero_count_rows = ((family, *[0] * 6, None) for family in OTHER_FAMILIES)
    expect(
        "quantity_freeze_by_family", (VARIABLE, 4, 0, 1, 4, 1, 1, 25), *zero_count_rows
    )
    latest = (
        (investment_id, 2, False, investment_id == "frozen")
        for investment_id in ledgers
    )
    columns = "investment_id balance_price quantity_changed price_changed"
    expect("latest_lot_balances", *latest, columns=columns)


def test_missing_transaction_date_is_imputed_from_latest_valid_purchase_date(
    made_up, expect
):
    for sync, purchase_date in enumerate(["2024-01-01", "2024-02-02", "0001-01-01"], 1):
        made_up.detail("known", sync, BANK, purchase_date=purchase_date)
    made_up.balances("known", family=BANK, quantity=5)
    made_up.trade("known", "dated", 5, "2025-05-05", family=BANK)
    made_up.trade("known", "placeholder", 5, "1970-01-01", family=BANK)
    made_up.trade("known", "absent", -1, None, family=BANK)
    made_up.trade("unknown", "hopeless", 5, "0001-01-01", family=BANK)

    expect("lost_date_census", (BANK, 2, 2, 1, 1))
    expect(
        "restore_bank_dates",
        ("dated", date(2025, 5, 5), "delivered"),
        ("placeholder", date(2024, 2, 2), "purchase_date"),
        ("absent", date(2024, 2, 2), "purchase_date"),
        ("hopeless", None, "missing"),
        columns="transaction_id transaction_date date_source",
    )


def test_indexer_repair_uses_majority_vote_and_latest_valid_percentage(made_up, expect):
    votes_by_product = {
        "outvoted": [("IPCA", 90), ("IPC-A", 0), ("CDI", -1)],
        "tied": [("TR", None), ("CDI", None)],
        "silent": [(None, -1)],
    }
    for name, votes in votes_by_product.items():
        for sync, (indexer, percentage) in enumerate(votes, 1):
            terms = {"indexer": indexer, "post_fixed_indexer_percentage": percentage}
            made_up.detail(name, sync, TREASURE, product_name=name, **terms)

    expect(
        "indexer_majority_vote",
        (TREASURE, "outvoted", "IPCA", 2, 3, 2, "CDI", ["indexer:unstable"]),
        (TREASURE, "tied", "CDI", 1, 2, 2, "CDI", ["indexer:unstable"]),
        (TREASURE, "silent", None, 0, 0, 0, None, []),
    )
    disagreements = (TREASURE, "IPCA", "CDI", 1, 1), (TREASURE, "CDI", "TR", 1, 1)
    expect("indexer_disagreements", *disagreements)
    expect(
        "indexer_percentage_repair",
        (TREASURE, "outvoted", -1, 0, 1, True),
        (TREASURE, "tied", None, None, 0, False),
        (TREASURE, "silent", -1, None, 1, True),
    )


def test_ledger_size_buckets_history_windows_and_point_in_time_holdings(
    made_up, expect
):
    days = ["2024-08-31", "2024-09-01", "2024-09-01", "2025-09-01", *["2025-09-02"] * 3]
    for transaction_id, day in enumerate(days):
        made_up.trade("busy", transaction_id, 1, day)
    made_up.trade("short", "sale", -1, None)
    for name, sync in (("busy", 1), ("busy", 2), ("short", 1), ("none", 1)):
        made_up.equity(name, name, 9, 18, sync, price=2)

    rates = [(0, 1, 1, 0, 1), (1, 1, 1, 1, 1), (6, 1, 0, 0, 0)]
    expect("incomplete_rate_by_movements", *((VARIABLE, *rate) for rate in rates))
    expect(
        "ledger_history_window",
        (VARIABLE, "first", 1, 0, 0, date(2024, 8, 31)),
        (VARIABLE, "second", 2, 2, 1, date(2024, 9, 1)),
        (VARIABLE, "later", 4, 4, 1, date(2025, 9, 1)),
    )
    expect(
        "holdings_point_in_time",
        ("busy", "S1", "replay", 4, 8, 3),
        ("busy", "S2", "replay", 7, 14, 0),
        ("short", "S1", "provider", 9, 18, 1),
        ("none", "S1", "provider", 9, 18, 0),
        columns="holding_key snapshot_id basis quantity_as_of gross_as_of later_movements",
    )
