"""Parsing tests using one full payload per product family and kind. All values are synthetic.

Each field in a payload has a distinct value, so reading from the wrong JSON path fails the test.
"""

from datetime import date, datetime

import pytest

from lotbook.domain.families import BANK, CREDIT, FUNDS, TREASURE, VARIABLE
from lotbook.plans import staging

DETAILS = {
    BANK: (
        """{"data": {"issuerInstitutionCnpjNumber": "issuer", "isinCode": "isin",
        "investmentType": "CDB", "issueUnitPrice": {"amount": "1", "currency": "C1"},
        "issueDate": "2020-01-01", "dueDate": "2020-01-02", "purchaseDate": "2020-01-03",
        "gracePeriodDate": "2020-01-04", "clearingCode": "clearing",
        "remuneration": {"rateType": "LINEAR", "preFixedRate": "2", "indexer": "CDI",
        "postFixedIndexerPercentage": 3, "indexerAdditionalInfo": "on the index",
        "ratePeriodicity": "ANUAL", "calculation": "DIAS_UTEIS"}}}""",
        {
            "issuer_cnpj": "issuer",
            "isin_code": "isin",
            "product_type": "CDB",
            "issue_unit_price": 1,
            "issue_unit_price_currency": "C1",
            "issue_date": date(2020, 1, 1),
            "due_date": date(2020, 1, 2),
            "purchase_date": date(2020, 1, 3),
            "grace_period_date": date(2020, 1, 4),
            "clearing_code": "clearing",
            "rate_type": "LINEAR",
            "pre_fixed_rate": 2,
            "indexer": "CDI",
            "post_fixed_indexer_percentage": 3,
            "indexer_additional_info": "on the index",
            "rate_periodicity": "ANUAL",
            "calculation": "DIAS_UTEIS",
        },
    ),
    CREDIT: (
        """{"data": {"issuerInstitutionCnpjNumber": "issuer", "debtorCnpjNumber": "debtor",
        "debtorName": "Devedora", "investmentType": "CRI", "taxExemptProduct": "SIM",
        "voucherPaymentIndicator": "NAO", "voucherPaymentPeriodicity": "MENSAL",
        "voucherPaymentPeriodicityAdditionalInfo": "on vouchers", "dueDate": "2020-01-02",
        "remuneration": {"indexer": "IPCA"}, "ticker": "not of this family"}}""",
        {
            "issuer_cnpj": "issuer",
            "debtor_cnpj": "debtor",
            "debtor_name": "Devedora",
            "product_type": "CRI",
            "tax_exempt": "SIM",
            "voucher_payment_indicator": "NAO",
            "voucher_payment_periodicity": "MENSAL",
            "voucher_payment_periodicity_additional_info": "on vouchers",
            "due_date": date(2020, 1, 2),
            "indexer": "IPCA",
        },
    ),
    FUNDS: (
        """{"data": {"name": "Fundo", "cnpjNumber": "fund", "isinCode": "isin",
        "anbimaCategory": "ACOES", "anbimaClass": "class", "anbimaSubclass": "subclass"}}""",
        {
            "fund_name": "Fundo",
            "fund_cnpj": "fund",
            "isin_code": "isin",
            "anbima_category": "ACOES",
            "anbima_class": "class",
            "anbima_subclass": "subclass",
        },
    ),
    TREASURE: (
        """{"data": {"productName": "Tesouro", "isinCode": "isin", "dueDate": "2020-01-02",
        "purchaseDate": "2020-01-03", "issueDate": "2020-01-01", "voucherPaymentIndicator": "SIM",
        "remuneration": {"indexer": "SELIC", "calculation": "DIAS_CORRIDOS"}}}""",
        {
            "product_name": "Tesouro",
            "isin_code": "isin",
            "due_date": date(2020, 1, 2),
            "purchase_date": date(2020, 1, 3),
            "voucher_payment_indicator": "SIM",
            "indexer": "SELIC",
            "calculation": "DIAS_CORRIDOS",
        },
    ),
    VARIABLE: (
        '{"data": {"issuerInstitutionCnpjNumber": "issuer", "isinCode": "isin", "ticker": "AAA3"}}',
        {"issuer_cnpj": "issuer", "isin_code": "isin", "ticker": "AAA3"},
    ),
}


def make_amount_fields(*names):
    """Map the columns to amounts 1, 2, ... and their currency columns to C1, C2, ..."""
    amounts = {name: amount for amount, name in enumerate(names, 1)}
    return amounts | {
        f"{name}_currency": f"C{amount}" for name, amount in amounts.items()
    }


NET_AND_TAX_COLUMNS = (
    "net_amount",
    "income_tax_amount",
    "financial_transaction_tax_amount",
)
BOND_BALANCE = """"referenceDateTime": "2020-01-01T10:00:00Z", "quantity": 20,
    "grossAmount": {"amount": 1, "currency": "C1"},
    "updatedUnitPrice": {"amount": 2, "currency": "C2"},
    "blockedBalance": {"amount": 3, "currency": "C3"},
    "netAmount": {"amount": 4, "currency": "C4"}, "incomeTax": {"amount": 5, "currency": "C5"},
    "financialTransactionTax": {"amount": 6, "currency": "C6"},
    "purchaseUnitPrice": {"amount": 7, "currency": "C7"},
    "fine": {"amount": 8, "currency": "C8"}, "latePayment": {"amount": 9, "currency": "C9"},
    "preFixedRate": 21, "postFixedIndexerPercentage": 22"""
BOND_AMOUNTS = (
    "gross_amount",
    "price",
    "blocked_amount",
    *NET_AND_TAX_COLUMNS,
    "purchase_unit_price",
)
BALANCE_FIELDS = {"reference_date": date(2020, 1, 1), "quantity": 20}
TIMESTAMPED_BALANCE_FIELDS = BALANCE_FIELDS | {
    "reference_datetime": datetime(2020, 1, 1, 10)
}
RATE_BALANCE_FIELDS = TIMESTAMPED_BALANCE_FIELDS | {
    "pre_fixed_rate": 21,
    "post_fixed_indexer_percentage": 22,
}

BALANCES = {
    BANK: (
        f'{{"data": {{{BOND_BALANCE}}}}}',
        RATE_BALANCE_FIELDS | make_amount_fields(*BOND_AMOUNTS),
    ),
    CREDIT: (
        f'{{"data": {{{BOND_BALANCE}}}}}',
        RATE_BALANCE_FIELDS
        | make_amount_fields(*BOND_AMOUNTS, "fine_amount", "late_payment_amount"),
    ),
    TREASURE: (
        f'{{"data": {{{BOND_BALANCE}}}}}',
        TIMESTAMPED_BALANCE_FIELDS | make_amount_fields(*BOND_AMOUNTS),
    ),
    FUNDS: (
        """{"data": {"referenceDate": "2020-01-01", "quotaQuantity": 20,
        "grossAmount": {"amount": 1, "currency": "C1"},
        "quotaGrossPriceValue": {"amount": 2, "currency": "C2"},
        "blockedAmount": {"amount": 3, "currency": "C3"},
        "netAmount": {"amount": 4, "currency": "C4"},
        "incomeTaxProvision": {"amount": 5, "currency": "C5"},
        "financialTransactionTaxProvision": {"amount": 6, "currency": "C6"}}}""",
        BALANCE_FIELDS
        | make_amount_fields(
            "gross_amount", "price", "blocked_amount", *NET_AND_TAX_COLUMNS
        ),
    ),
    VARIABLE: (
        """{"data": {"referenceDate": "2020-01-01", "quantity": 20, "priceFactor": 1000,
        "grossAmount": {"amount": 1, "currency": "C1"},
        "closingPrice": {"amount": 2, "currency": "C2"},
        "blockedBalance": {"amount": 3, "currency": "C3"}}}""",
        BALANCE_FIELDS
        | {"price_factor": 1000}
        | make_amount_fields("gross_amount", "price", "blocked_amount"),
    ),
}

BOND_MOVEMENT = """{"transactionId": "t", "type": "SAIDA", "transactionType": "OUTROS",
    "transactionTypeAdditionalInfo": "note", "transactionDate": "2020-01-01",
    "transactionQuantity": 20, "remunerationTransactionRate": 21, "indexerPercentage": 22,
    "transactionGrossValue": {"amount": 1, "currency": "C1"},
    "transactionUnitPrice": {"amount": 2, "currency": "C2"},
    "transactionNetValue": {"amount": 3, "currency": "C3"},
    "incomeTax": {"amount": 4, "currency": "C4"},
    "financialTransactionTax": {"amount": 5, "currency": "C5"}}"""
MOVEMENT_FIELDS = {
    "transaction_id": "t",
    "transaction_date": date(2020, 1, 1),
    "quantity": 20,
}
BOND_MOVEMENT_FIELDS = {
    **MOVEMENT_FIELDS,
    **make_amount_fields("gross_amount", "price", *NET_AND_TAX_COLUMNS),
    "movement_type": "SAIDA",
    "transaction_type": "OUTROS",
    "transaction_type_additional_info": "note",
    "remuneration_rate": 21,
}

TRANSACTIONS = {
    BANK: (BOND_MOVEMENT, BOND_MOVEMENT_FIELDS | {"indexer_percentage": 22}),
    CREDIT: (BOND_MOVEMENT, BOND_MOVEMENT_FIELDS | {"indexer_percentage": 22}),
    TREASURE: (BOND_MOVEMENT, BOND_MOVEMENT_FIELDS),
    FUNDS: (
        """{"transactionId": "t", "transactionConversionDate": "2020-01-01",
        "transactionQuotaQuantity": 20, "transactionGrossValue": {"amount": 1, "currency": "C1"},
        "transactionQuotaPrice": {"amount": 2, "currency": "C2"},
        "transactionValue": {"amount": 3, "currency": "C3"},
        "transactionExitFee": {"amount": 4, "currency": "C4"}}""",
        MOVEMENT_FIELDS
        | make_amount_fields("gross_amount", "price", "transaction_amount", "exit_fee"),
    ),
    VARIABLE: (
        """{"transactionId": "t", "transactionDate": "2020-01-01", "transactionQuantity": 20,
        "transactionValue": {"amount": 1, "currency": "C1"}, "priceFactor": 1000,
        "transactionUnitPrice": {"amount": 2, "currency": "C2"}, "brokerNoteId": "note"}""",
        MOVEMENT_FIELDS
        | {"price_factor": 1000, "broker_note_id": "note"}
        | make_amount_fields("gross_amount", "price"),
    ),
}


@pytest.mark.parametrize(
    ("kind", "payloads", "stage"),
    [
        ("detail", DETAILS, lambda feeds: staging.parse_details(feeds.positions)),
        ("balances", BALANCES, lambda feeds: staging.parse_balances(feeds.positions)),
        (
            "transaction",
            TRANSACTIONS,
            lambda feeds: staging.parse_transactions(feeds.transactions),
        ),
    ],
)
def test_fields_are_parsed_from_family_specific_json_paths(
    spark, made_up, kind, payloads, stage
):
    for family, (payload_json, _) in payloads.items():
        getattr(made_up, kind)("a", family=family, text=payload_json)

    rows = (
        stage(made_up.read(spark))
        .drop(*staging.ENVELOPE_COLUMNS, "payload_source")
        .collect()
    )

    assert len(rows) == 5
    for row in rows:
        non_null_fields = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        family = non_null_fields.pop("product_family")
        assert non_null_fields == payloads[family][1]
