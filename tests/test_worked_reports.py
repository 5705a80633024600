"""Tests for quality, wealth and profiling reports, using synthetic feeds and hand-computed rows."""

from datetime import date, datetime
from decimal import Decimal

from lotbook.domain.families import CREDIT, FUNDS, TREASURE, VARIABLE
from tests.made_up import make_timestamp


def make_datetime(day, hour=0):
    return datetime.fromisoformat(make_timestamp(day, hour))


def test_consent_verdict_reports_first_failed_check(made_up, expect):
    equity_scopes = ["VARIABLE_INCOMES"]
    made_up.side_table(
        "consents",
        connection_id=["term", "revoked", "no scopes"],
        scopes=[equity_scopes, equity_scopes, None],
        granted_at=[make_datetime(2), make_datetime(1), make_datetime(1)],
        expires_at=[make_datetime(4), make_datetime(3), None],
        revoked_at=[None, make_datetime(3), None],
    )
    cases = {
        "before the grant": ("term", 1, "outside_term"),
        "at the grant": ("term", 2, "accepted"),
        "at the expiry": ("term", 4, "outside_term"),
        "before the revocation": ("revoked", 2, "accepted"),
        "revoked and expired": ("revoked", 3, "revoked"),
        "nothing allowed": ("no scopes", 2, "out_of_scope"),
        "unregistered": ("other", 2, "no_consent"),
    }
    for name, (connection_id, sync, _) in cases.items():
        made_up.equity(
            "a", "AAA3", 1, 1, sync, institution_id=name, connection_id=connection_id
        )
    made_up.trade("a", "t", 1, sync=2, connection_id="term", snapshot_created_at="soon")

    verdicts = (
        ("positions", name, verdict, 2, 1) for name, (*_, verdict) in cases.items()
    )
    expect("consent_gate", *verdicts, ("transactions", "I1", "outside_term", 1, 1))


def test_enum_violations_are_grouped_by_raw_value_and_exact_institution_name(
    made_up, expect
):
    invalid = [
        ("a", "compra", "Um"),
        ("a", "compra", "Um"),
        ("b", "", "Um"),
        ("b", "RESGATE", "Um "),
    ]
    for investment_id, txn_type, institution in [
        *invalid,
        ("c", "COMPRA", "Dois"),
        ("c", None, "Dois"),
    ]:
        made_up.trade(
            investment_id,
            "t",
            1,
            transaction_type=txn_type,
            institution_name=institution,
        )
    made_up.trade("c", "t", 1, text="<html>", payload_source="transactions-current")

    field = (VARIABLE, "transaction", "transaction_type")
    expect(
        "enum_violations",
        (*field, "compra", 2),
        (*field, "", 1),
        (*field, "RESGATE", 1),
    )
    defect = (VARIABLE, "transaction", "enum", "transaction_type")
    expect("defect_attribution", (*defect, "Um", 3, 2, 2), (*defect, "Um ", 1, 1, 2))
    counts = [
        ("compra", 2, 0),
        ("", 1, 0),
        ("RESGATE", 1, 0),
        ("COMPRA", 1, 0),
        (None, 2, 1),
    ]
    expect(
        "transaction_type_frequency", *((VARIABLE.upper(), *count) for count in counts)
    )


def test_cnpj_containing_dot_is_counted_even_if_not_repairable(made_up, expect):
    for cnpj in ("11111111000111.00", "11.111.111/0001-11", "11111111000111", None):
        made_up.detail("a", family=CREDIT, debtor_cnpj=cnpj)
    numeric_cnpj_json = '{"data": {"issuerInstitutionCnpjNumber": 11111111000111.00}}'
    made_up.detail("a", text=numeric_cnpj_json, investment_type="OTHER")
    made_up.detail("a", text=numeric_cnpj_json[:-1], investment_type="OTHER")

    expect("cnpj_decimal_tails", (CREDIT.upper(), 0, 2, 4), ("OTHER", 1, 0, 2))
    expect("repair_census", (CREDIT, "debtor_cnpj", 1, 1))


def test_record_probes_flag_values_just_out_of_bounds_and_ignore_nulls(made_up, expect):
    balances = (
        ("minus", 1, "-0.01"),
        ("free", 0, 1),
        ("nil", 0, 0),
        ("unknown", None, 1),
    )
    for investment_id, quantity, gross in balances:
        made_up.balances(investment_id, quantity=quantity, gross_amount=gross)
    made_up.trade("today", "t", 1, day="2025-09-01")
    made_up.trade("both", "t", 1, day="2025-09-02", family=FUNDS, transaction_amount=-1)

    expect(
        "record_probes",
        ("negative_amount", "minus"),
        ("value_without_quantity", "free"),
        ("negative_amount", "both"),
        ("future_dated", "both"),
        columns="probe investment_id",
    )


def test_balance_must_match_quantity_times_price_within_two_basis_points(
    made_up, expect
):
    cases = {
        "at the limit": (100, 10002, 10000, "pass"),
        "beyond it": (100, "10002.01", 10000, "FAIL"),
        "zero": (0, 0, 0, "pass"),
        "negative": (-1, -100, -100, "FAIL"),
        "unknown": (None, 1, None, "FAIL"),
    }
    for name, (quantity, gross, *_) in [*cases.items()] * 2:
        made_up.balances(
            name, quantity=quantity, gross_amount=gross, price=1000, price_factor=10
        )

    verdicts = ((name, *case[2:]) for name, case in cases.items())
    columns = "investment_id quantity_times_price arithmetic_check"
    expect("balance_arithmetic_check", *verdicts, columns=columns)


def test_row_is_counted_once_per_flag_and_once_in_total(made_up, expect):
    made_up.equity("clean", "AAA3", 5, 50)
    made_up.trade("clean", "t", 5)
    made_up.balances("unknown", gross_amount=7)

    flags = (
        "natural_key:missing",
        "ticker:missing",
        "isin_code:missing",
        "movements:incomplete",
    )
    holding_rows = (
        ("fct_holdings", *flag.split(":"), 1, 2) for flag in (*flags, "row:clean")
    )
    columns = "table_name subject verdict flagged_rows total_rows"
    expect(
        "flag_census",
        *holding_rows,
        ("fct_movements", "row", "clean", 1, 1),
        columns=columns
    )
    missing_fields = ["isin_code", "natural_key", "ticker"]
    other_flags = ["movements:incomplete"]
    expect(
        "holdings_missing_fields",
        (VARIABLE, "S1", "A1", "unknown", "P1", 7, missing_fields, other_flags),
    )


def test_lot_counts_and_gross_amounts_are_aggregated_by_admission_verdict(
    made_up, expect
):
    lots = {
        "a": ("COPY", 50, "admit"),
        "b": ("COPY", 50, "reject_duplicate"),
        "c": ("LEFT", 0, "reject_zero_duplicate"),
        "d": ("LEFT", 9, "admit"),
        "e": ("RIVAL", 1, "quarantine"),
        "f": ("RIVAL", 2, "quarantine"),
    }
    for investment_id, (ticker, gross, _) in lots.items():
        made_up.equity(investment_id, ticker, 5, gross)

    verdicts = (
        (investment_id, verdict) for investment_id, (*_, verdict) in lots.items()
    )
    expect("stream_lot_admission", *verdicts, columns="investment_id admission")
    expect(
        "admission_census",
        ("admit", 2, 1, 59),
        ("reject_duplicate", 1, 1, 50),
        ("reject_zero_duplicate", 1, 1, 0),
        ("quarantine", 2, 1, 3),
        columns="admission lot_count customer_count gross_amount",
    )


def test_late_arriving_defects_are_counted_by_sync_date_once_per_field(made_up, expect):
    made_up.detail("no ticker and no isin")
    made_up.detail("no isin", ticker="AAA3", ingested_at=make_timestamp(40))

    expect(
        "stream_defect_counts",
        ("I1", date(2025, 9, 1), "required", 3, make_datetime(40)),
    )


def test_monthly_cashflow_preserves_signs_and_groups_undated_rows_in_null_month(
    made_up, expect
):
    made_up.side_table(
        "movement_categories", transaction_type=["COMPRA"], category=["buy"]
    )
    movements = [
        ("2025-03-01", "COMPRA", "ENTRADA", "10.5"),
        ("2025-03-31", "COMPRA", "ENTRADA", -2),
        ("2025-03-31", "COMPRA", "saida", 99),
        ("2025-04-01", "compra", "SAIDA", 4),
        ("1970-01-01", None, "SAIDA", None),
    ]
    for transaction_id, (day, txn_type, direction, gross) in enumerate(movements):
        values = {
            "transaction_type": txn_type,
            "movement_type": direction,
            "gross_amount": gross,
        }
        made_up.trade("a", transaction_id, 1, day, **values)

    expect(
        "monthly_cashflow",
        ("P1", date(2025, 3, 1), "buy", None, 3, Decimal("8.5"), 0),
        ("P1", date(2025, 4, 1), "other", None, 1, 0, 4),
        ("P1", None, "other", None, 1, 0, 0),
    )


def test_unrealized_gain_and_maturity_ladder_use_latest_fixed_income_sync(
    made_up, expect
):
    def add_treasury_bond(name, sync, due_date, price, unit_cost, gross):
        made_up.detail(
            name, sync, TREASURE, product_name=name, due_date=due_date, indexer="SELIC"
        )
        values = {
            "price": price,
            "purchase_unit_price": unit_cost,
            "gross_amount": gross,
        }
        as_of = "2025-09-02T00:00:00Z"
        made_up.balances(
            name, sync, TREASURE, quantity=2, reference_datetime=as_of, **values
        )

    add_treasury_bond("sold", 1, "2030-01-01", 99, 1, 198)
    add_treasury_bond("matured", 2, "2025-09-01", 15, 10, 30)
    add_treasury_bond("due today", 2, "2025-09-02", 7, 10, 14)
    add_treasury_bond("contradictory", 2, None, 5, 1, 99)
    add_treasury_bond("no cost", 2, None, 3, None, 6)
    made_up.equity("share", "AAA3", 1, 1, sync=2)

    expect("unrealized_gain", ("P1", TREASURE, None, 4, 2, 40, 4))
    maturity_buckets = [(2025, None, 2, 1, 1, 44), (None, None, 2, 1, 0, 105)]
    expect(
        "maturity_ladder",
        *((TREASURE, "SELIC", *bucket) for bucket in maturity_buckets)
    )


def test_envelope_profiles_group_by_exact_name_and_ignore_unparseable_timestamps(
    made_up, expect
):
    made_up.equity("a", "AAA3", 1, 1, sync=1)
    made_up.detail("a", sync=1)
    made_up.detail("b", sync=3, account_id="A2", institution_name="BANCO UM")
    made_up.balances(
        "c", 4, party_id="P2", institution_id="I2", snapshot_created_at="never"
    )

    expect(
        "institution_profile",
        ("I1", "Banco Um", 3, 1, 1, make_datetime(1), make_datetime(1)),
        ("I1", "BANCO UM", 1, 1, 1, make_datetime(3), make_datetime(3)),
        ("I2", "Banco Um", 1, 1, 1, None, None),
    )
    expect(
        "institution_name_conflicts",
        ("id_has_many_names", "I1", 2, ["BANCO UM", "Banco Um"]),
        ("name_has_many_ids", "Banco Um", 2, ["I1", "I2"]),
    )
    expect(
        "feed_cardinalities",
        (
            "positions",
            5,
            2,
            1,
            2,
            3,
            2,
            5 / 3,
            make_datetime(1),
            make_datetime(3),
            make_datetime(1, 1),
            make_datetime(4, 1),
        ),
        ("transactions", *[0] * 6, *[None] * 5),
    )
    expect("accounts_per_customer", (2, 1), (1, 1))
    expect("payload_pairing_histogram", (1, 2, 1), (None, 1, 1), (1, None, 1))
