"""Tests for payload and envelope parsing. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from lotbook.domain.families import BANK, FUNDS, VARIABLE
from lotbook.domain.fields import DETAIL
from lotbook.plans import staging
from tests.comparing import collect_by_key


def test_parses_quoted_and_unquoted_numbers_at_full_precision(spark, made_up):
    expected = {
        '"12.50"': Decimal("12.5"),
        "12.50": Decimal("12.5"),
        "100": Decimal(100),
        "0.0000001": Decimal("0.0000001"),
        "123456789012345.1234567891": Decimal("123456789012345.1234567891"),
        "1.00000000005": Decimal("1.0000000001"),
        '"-1.00000000005"': Decimal("-1.0000000001"),
        f'"7.{"0" * 60}"': Decimal(7),
        f"7.{'0' * 60}": Decimal(7),
        "1000000000000000": None,
        '"12,50"': None,
        '"N/D"': None,
        '"NaN"': None,
        '""': None,
        "null": None,
        "true": None,
        "{}": None,
    }
    for text in expected:
        made_up.balances(
            text, text=f'{{"data": {{"quantity": {text}, "priceFactor": 1}}}}'
        )

    staged_df = staging.parse_balances(made_up.read(spark).positions)

    assert collect_by_key("investment_id", staged_df, "quantity", "price_factor") == {
        text: (number, 1) for text, number in expected.items()
    }


def test_dates_and_timestamps_require_exact_format(spark, made_up):
    for text in [
        "2025-02-28",
        "0001-01-01",
        "2025-02-30",
        "2025-2-3",
        "2025",
        "2025-02-28\n",
        "",
    ]:
        made_up.balances(text, reference_date=text)
    for text in ["2025-02-28T23:59:59Z", "2025-02-28T24:00:00Z", "2025-02-28 23:59:59"]:
        made_up.balances(text, family=BANK, reference_datetime=text)

    staged_df = staging.parse_balances(made_up.read(spark).positions).dropna(
        subset="reference_date"
    )

    assert collect_by_key(
        "investment_id", staged_df, "reference_date", "reference_datetime"
    ) == {
        "2025-02-28": (date(2025, 2, 28), None),
        "0001-01-01": (date(1, 1, 1), None),
        "2025-02-28T23:59:59Z": (date(2025, 2, 28), datetime(2025, 2, 28, 23, 59, 59)),
    }


def test_invalid_payload_keeps_row_with_null_fields(spark, made_up):
    valid_json = '{"data": {"ticker": "AAA3"}, "meta": {}}'
    payloads = {
        "whole": valid_json,
        "escaped": '\n{ "meta" : 1, "d\\u0061ta" : { "ticker" : "\\u0041AA3" } } ',
        "cut off": valid_json[:-1],
        "trailing text": valid_json + "<html>",
        "single quotes": valid_json.replace('"', "'"),
        "other case": valid_json.replace("ticker", "Ticker"),
        "in a list": f"[{valid_json}]",
        "followed by a value": f"{valid_json},1",
        "twice": f"{valid_json},{valid_json}",
        "closing a list": f"{valid_json}]}}",
        "empty": "",
        "absent": None,
    }
    for name, payload in payloads.items():
        made_up.detail(name, text=payload)

    tickers = collect_by_key(
        "investment_id", staging.parse_details(made_up.read(spark).positions), "ticker"
    )

    assert tickers == {**dict.fromkeys(payloads), "whole": "AAA3", "escaped": "AAA3"}


def test_field_with_wrong_type_does_not_affect_other_fields(spark, made_up):
    made_up.balances(
        "a", text='{"data": {"grossAmount": "5", "closingPrice": [], "quantity": 2}}'
    )

    row = staging.parse_balances(made_up.read(spark).positions).first()

    assert (row.gross_amount, row.price, row.quantity) == (None, None, 2)


def test_each_family_uses_only_its_own_json_paths(spark, made_up):
    payload = (
        '{"data": {"quantity": 1, "quotaQuantity": 2, "netAmount": {"amount": 3}}}'
    )
    for family in (FUNDS, VARIABLE):
        made_up.balances("a", family=family, text=payload)

    staged_df = staging.parse_balances(made_up.read(spark).positions)

    assert collect_by_key("product_family", staged_df, "quantity", "net_amount") == {
        FUNDS: (2, 3),
        VARIABLE: (1, None),
    }


def test_position_records_require_known_type_and_kind_and_valid_timestamps(
    spark, made_up
):
    made_up.detail("record")
    made_up.detail("other type", investment_type="STRUCTURED_NOTES")
    made_up.detail("lower-case type", investment_type=VARIABLE)
    made_up.detail("other kind", payload_kind="summary")
    made_up.detail("no such day", snapshot_created_at="2025-09-31 00:00:00")
    made_up.detail("other form", ingested_at="2025-09-01T00:00:00")

    records_df = staging.select_position_records(made_up.read(spark).positions)

    assert [row.investment_id for row in records_df.collect()] == ["record"]


def test_family_dataset_contains_only_its_own_rows_and_columns(spark, made_up):
    made_up.detail("share", ticker=" aaa3 ")
    made_up.detail("fund", family=FUNDS, fund_name="Fundo")

    equities_df = staging.build_family_datasets(made_up.read(spark))[VARIABLE, DETAIL]

    assert equities_df.columns[1:] == [
        *staging.ENVELOPE_COLUMNS,
        "issuer_cnpj",
        "isin_code",
        "ticker",
    ]
    assert collect_by_key("investment_id", equities_df, "ticker") == {"share": " aaa3 "}


def test_comma_separated_json_documents_parse_as_null(spark, made_up):
    made_up.balances("a", text='{"data":{"quantity":1}},1')
    made_up.transaction("a", text='{"transactionId":"t1"},{"transactionId":"t2"}')
    feeds = made_up.read(spark)

    assert staging.parse_balances(feeds.positions).first().quantity is None
    assert staging.parse_transactions(feeds.transactions).first().transaction_id is None
