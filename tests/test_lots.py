"""Tests for lot merging, cleansing, admission and data quality flags."""

from datetime import datetime

from lotbook.domain.families import BANK, CREDIT, FUNDS, TREASURE, VARIABLE
from lotbook.plans.admission import judged_lots
from lotbook.plans.lots import build_canonical_lots
from tests.comparing import collect_by_key
from tests.made_up import make_timestamp

# A synthetic tax ID.
CNPJ = "01222333000144"


def test_lot_uses_latest_detail_and_balances_even_if_malformed(spark, made_up):
    made_up.detail("corrected", ticker="AAA3", party_id="from detail")
    made_up.balances("corrected", gross_amount=150, ingested_at=make_timestamp(3))
    made_up.balances("corrected", gross_amount=100, ingested_at=make_timestamp(2))
    made_up.detail("spoilt", ticker="BBB3")
    made_up.detail("spoilt", text="<html>", ingested_at=make_timestamp(2))
    made_up.balances("no detail", gross_amount=7, party_id="from balances")

    lots = build_canonical_lots(made_up.read(spark).positions)

    assert collect_by_key(
        "investment_id", lots, "natural_key", "gross_amount", "party_id", "ingested_at"
    ) == {
        "corrected": ("AAA3", 150, "from detail", datetime(2025, 9, 3)),
        "spoilt": (None, None, "P1", datetime(2025, 9, 2)),
        "no detail": (None, 7, "from balances", datetime(2025, 9, 1, 1)),
    }


def test_natural_keys_are_built_from_cleansed_fields(spark, made_up):
    for family in (BANK, CREDIT, FUNDS, TREASURE, VARIABLE):
        made_up.detail(
            "a",
            family=family,
            isin_code=" ZZ1 ",
            **dict.fromkeys(["issuer_cnpj", "debtor_cnpj", "fund_cnpj"], f"{CNPJ}.00"),
            issue_date="2024-01-02",
            due_date="2030-03-04",
            product_name=" Título 2030 ",
            ticker="aaa3 ",
            indexer="IPC-A",
            purchase_date="1970-01-01",
        )

    lots = build_canonical_lots(made_up.read(spark).positions)

    assert collect_by_key(
        "product_family", lots, "natural_key", "isin_code", "indexer", "purchase_date"
    ) == {
        BANK: (f"ZZ1|{CNPJ}|2024-01-02|2030-03-04", "ZZ1", "IPCA", None),
        CREDIT: (f"ZZ1|{CNPJ}|2030-03-04", "ZZ1", "IPCA", None),
        FUNDS: (CNPJ, " ZZ1 ", None, None),
        TREASURE: ("Título 2030", "ZZ1", "IPCA", None),
        VARIABLE: ("aaa3", "ZZ1", None, None),
    }


def test_invalid_tax_id_yields_null_natural_key(spark, made_up):
    for invalid_cnpj in (
        CNPJ[1:],
        f"{CNPJ}.",
        f"{CNPJ}.0.0",
        f"{CNPJ}\n",
        "01.222.333/0001-44",
        "",
    ):
        made_up.detail(invalid_cnpj, family=FUNDS, fund_cnpj=invalid_cnpj)

    lots = build_canonical_lots(made_up.read(spark).positions)

    assert set(
        collect_by_key("investment_id", lots, "fund_cnpj", "natural_key").values()
    ) == {(None, None)}


def test_admission_status_of_lots_with_same_security(spark, made_up):
    groups = {
        "alone": [(5, 50, "admit")],
        "copies": [
            (5, 50, "admit"),
            (5, 50, "reject_duplicate"),
            (None, 50, "reject_duplicate"),
        ],
        "valued copy first": [(5, None, "reject_duplicate"), (5, 50, "admit")],
        "unvalued copies": [(5, None, "admit"), (5, None, "reject_duplicate")],
        "real lots": [(5, 50, "admit"), (8, 80, "admit"), (8, 0, "admit")],
        "leftover": [(5, 0, "reject_zero_duplicate"), (5, 50, "admit")],
        "negative rival": [(5, -50, "admit"), (5, 50, "admit")],
        "two leftovers": [
            (5, 0, "quarantine"),
            (5, 0, "quarantine"),
            (5, 50, "quarantine"),
        ],
        "rival values": [(5, 50, "quarantine"), (5, 60, "quarantine")],
        "no quantity": [(None, 0, "quarantine"), (None, 50, "quarantine")],
        "zero quantity": [(0, 0, "quarantine"), (0, 50, "quarantine")],
        "one quantity": [(None, 0, "quarantine"), (5, 50, "admit")],
        "": [(5, 50, "admit"), (5, 50, "admit")],
    }
    expected = {}
    for ticker, members in groups.items():
        for index, (quantity, gross, status) in enumerate(members):
            made_up.equity(f"{ticker} {index}", ticker, quantity, gross)
            expected[f"{ticker} {index}"] = status

    lots = judged_lots(made_up.read(spark).positions)

    assert collect_by_key("investment_id", lots, "admission") == expected
    flagged = lots.filter("size(data_quality_flags) > 0")
    assert collect_by_key("investment_id", flagged, "data_quality_flags") == {
        "leftover 1": ["lot:zero_copy_dropped"],
        "negative rival 1": ["lot:zero_copy_dropped"],
        "one quantity 1": ["lot:zero_copy_dropped"],
        " 0": ["natural_key:missing", "ticker:missing"],
        " 1": ["natural_key:missing", "ticker:missing"],
    }


def test_duplicates_are_detected_per_sync_and_account_after_cleansing(spark, made_up):
    made_up.equity("a", "AAA3", 5, 50)
    made_up.equity("b", " AAA3", 5, 50)
    made_up.equity("other sync", "AAA3", 5, 50, sync=2)
    made_up.equity("other account", "AAA3", 5, 50, account_id="A2")

    assert collect_by_key(
        "investment_id", judged_lots(made_up.read(spark).positions), "admission"
    ) == {
        "a": "admit",
        "b": "reject_duplicate",
        "other sync": "admit",
        "other account": "admit",
    }


def test_inconsistent_amounts_are_flagged_only_beyond_tolerance(spark, made_up):
    mismatch = "gross:not_quantity_times_price"
    placeholder = "financial_transaction_tax:placeholder"
    taxed = {"gross_amount": 1, "financial_transaction_tax_amount": 9}
    cases = {
        "two cents off": ({"gross_amount": "1.02"}, []),
        "over two cents": ({"gross_amount": "1.0200000001"}, [mismatch]),
        "half a percent off": ({"gross_amount": 1000, "price": 995}, []),
        "over half a percent": (
            {"gross_amount": 1000, "price": "994.9999999999"},
            [mismatch],
        ),
        "large and right": (
            {"quantity": 10**12, "price": "2.5", "gross_amount": 25 * 10**11},
            [],
        ),
        "beyond range": (
            {"quantity": 10**14, "price": 10**14, "gross_amount": 1},
            [mismatch],
        ),
        "net a cent above": ({"gross_amount": 1, "net_amount": "1.01"}, []),
        "net above": ({"gross_amount": 1, "net_amount": "1.011"}, ["net:above_gross"]),
        "tax not deducted": ({**taxed, "net_amount": "0.98"}, [placeholder]),
        "tax deducted": ({**taxed, "net_amount": "0.97"}, []),
        "unvalued": (
            {"quantity": None},
            ["gross_amount:missing", "quota_quantity:missing"],
        ),
    }
    for sync, (name, (values, _)) in enumerate(cases.items()):
        made_up.detail(name, sync, FUNDS, fund_cnpj=CNPJ)
        made_up.balances(name, sync, FUNDS, **{"quantity": 1, "price": 1, **values})

    flags = collect_by_key(
        "investment_id",
        judged_lots(made_up.read(spark).positions),
        "data_quality_flags",
    )

    assert flags == {name: expected for name, (_, expected) in cases.items()}
