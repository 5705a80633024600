"""Tests for payload validation and profiling queries. All malformed values are synthetic."""

from decimal import Decimal

from lotbook.domain.families import BANK, CREDIT, FUNDS, VARIABLE
from lotbook.quality import defects, queries
from tests.comparing import assert_same_rows, collect_by_key

VALID_BOND = {
    "issuer_cnpj": "01222333000144",
    "product_type": "CDB",
    "issue_unit_price": 1,
    "issue_unit_price_currency": "BRL",
    "issue_date": "2024-01-01",
    "purchase_date": "2024-01-01",
    "grace_period_date": "2024-01-01",
    "due_date": "2024-01-01",
    "indexer": "CDI",
}


def test_each_bond_defect_is_recorded_under_matching_check(spark, made_up):
    cases = {
        "sound": ({}, []),
        "unreadable": ({"due_date": "01/01/2024"}, [("required", "due_date")]),
        "empty": ({"indexer": ""}, [("enum", "indexer")]),
        "another family's": ({"product_type": "CRA"}, [("enum", "product_type")]),
        "tail": ({"issuer_cnpj": "01222333000144.0"}, [("cnpj_form", "issuer_cnpj")]),
        "minimum date": (
            {"purchase_date": "0001-01-01"},
            [("placeholder_date", "purchase_date")],
        ),
        "epoch": ({"purchase_date": "1970-01-01"}, [("before_issue", "purchase_date")]),
        "due early": (
            {"due_date": "2023-12-31"},
            [("after_due", "issue_date"), ("after_due", "purchase_date")],
        ),
    }
    for name, (overrides, _) in cases.items():
        made_up.detail(name, family=BANK, **{**VALID_BOND, **overrides})

    ledger_df = defects.build_defect_ledger(made_up.read(spark)).select(
        "investment_id", "check_name", "field"
    )

    expected = [
        (name, *failure)
        for name, (_, failures) in cases.items()
        for failure in failures
    ]
    assert_same_rows(ledger_df.collect(), expected)


def test_format_checks_apply_only_to_configured_families(spark, made_up):
    for family in (BANK, CREDIT, FUNDS, VARIABLE):
        made_up.detail("a", family=family, issuer_cnpj="1", isin_code="zz")

    malformed_df = defects.get_top_malformed_values(made_up.read(spark).positions)

    assert collect_by_key("product_family field", malformed_df, "bad_value") == {
        (BANK, "issuer_cnpj"): "1",
        (VARIABLE, "issuer_cnpj"): "1",
        (VARIABLE, "isin_code"): "zz",
    }


def test_defect_rate_denominator_counts_record_with_multiple_failures_once(
    spark, made_up
):
    made_up.detail("sound", ticker="AAA3", isin_code="ZZ0000000001")
    made_up.detail("no ticker", isin_code="ZZ0000000001")
    made_up.detail("unreadable", text="<html>")

    rates_df = queries.defect_rates(spark, made_up.deliver())

    assert collect_by_key("field", rates_df, "failures", "records", "failure_pct") == {
        "ticker": (2, 3, Decimal("66.67")),
        "isin_code": (1, 3, Decimal("33.33")),
    }


def test_inconsistent_value_is_placeholder_only_if_repeated_across_investments(
    spark, made_up
):
    for index in range(3):
        made_up.balances(
            f"filler {index}", quantity=9900, price=2, gross_amount=index + 1
        )
        made_up.balances(f"real {index}", quantity=100, price=2, gross_amount=200)
        made_up.balances("stale", sync=index, quantity=7, price=2, gross_amount=1)
    for index in range(7):
        made_up.balances(
            f"common {index}", quantity=4, price=2, gross_amount=8 + (index < 3)
        )

    placeholders_df = queries.filler_value_census(spark, made_up.deliver())

    shares = collect_by_key(
        "field value", placeholders_df, "investment_count", "contradicting_share"
    )
    assert shares == {("quantity", 9900): (3, 1)}
