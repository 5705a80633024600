"""The catalogue of payload fields, with per-family JSON paths and validation rules.

Staging and the defect checks are both generated from it, so adding a field takes one entry.
Paths, required fields and allowed values follow the Open Finance Brasil investment APIs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from lotbook.domain.families import (
    BANK,
    CREDIT,
    FAMILIES,
    FIXED_INCOME,
    FUNDS,
    TREASURE,
    VARIABLE,
)
from lotbook.functions.parsing import (
    as_date,
    as_day_of_instant,
    as_instant,
    as_number,
    as_rate,
    as_text,
)

DETAIL = "detail"
BALANCES = "balances"
TRANSACTION = "transaction"


class FieldSource(NamedTuple):
    """A JSON path and the parser that converts its text to a typed value."""

    path: str
    read: Callable[[str], str]


@dataclass(frozen=True)
class Field:
    """A typed column with its per-family source, required status and allowed values."""

    name: str
    sources: Mapping[str, FieldSource]
    required_in: Sequence[str]
    allowed: Mapping[str, Sequence[str]]


def _field(
    name: str,
    path: str,
    families: Sequence[str] = FAMILIES,
    read: Callable[[str], str] = as_text,
    *,
    elsewhere: Mapping[str, str] | None = None,
    required_in: Sequence[str] = (),
    allowed: Sequence[str] | Mapping[str, Sequence[str]] = (),
) -> Field:
    """Define a field at ``path`` for ``families``, with per-family overrides in ``elsewhere``."""
    paths = {**dict.fromkeys(families, path), **(elsewhere or {})}
    if not isinstance(allowed, Mapping):
        allowed = dict.fromkeys(families, allowed) if allowed else {}
    sources = {
        family: FieldSource(json_path, read) for family, json_path in paths.items()
    }
    return Field(name, sources, required_in, allowed)


def _money_fields(
    name: str,
    path: str,
    families: Sequence[str] = FAMILIES,
    *,
    elsewhere: Mapping[str, str] | None = None,
    required_in: Sequence[str] = (),
) -> list[Field]:
    """Define the two fields of an ``{"amount": ..., "currency": ...}`` object."""
    members = ((name, "amount", as_number), (f"{name}_currency", "currency", as_text))
    return [
        _field(
            column,
            f"{path}.{member}",
            families,
            read,
            elsewhere={
                family: f"{override}.{member}"
                for family, override in (elsewhere or {}).items()
            },
            required_in=required_in,
        )
        for column, member, read in members
    ]


# Allowed values for the standard's enum fields.
INDEXERS = "CDI DI TR IPCA IGP_M IGP_DI INPC BCP TLC SELIC PRE_FIXADO OUTROS".split()
PRODUCT_TYPES = {BANK: "CDB RDB LCI LCA".split(), CREDIT: "CRA CRI DEBENTURES".split()}
RATE_TYPES = "EXPONENCIAL LINEAR".split()
RATE_PERIODICITIES = "DIARIO MENSAL SEMESTRAL ANUAL".split()
DAY_COUNTS = "DIAS_UTEIS DIAS_CORRIDOS".split()
YES_NO = "SIM NAO".split()
VOUCHER_PERIODICITIES = "MENSAL TRIMESTRAL SEMESTRAL ANUAL IRREGULAR OUTROS".split()
FUND_CATEGORIES = "ACOES RENDA_FIXA MULTIMERCADO CAMBIAL".split()
MOVEMENT_TYPES = "ENTRADA SAIDA".split()
_BOND_EVENTS = (
    "CANCELAMENTO PAGAMENTO_JUROS AMORTIZACAO VENCIMENTO "
    "TRANSFERENCIA_TITULARIDADE TRANSFERENCIA_CUSTODIA OUTROS"
)
TRANSACTION_TYPES = {
    BANK: f"APLICACAO RESGATE {_BOND_EVENTS}".split(),
    CREDIT: f"COMPRA VENDA {_BOND_EVENTS} MORA MULTA PREMIO".split(),
    FUNDS: "APLICACAO RESGATE AMORTIZACAO COME_COTAS TRANSFERENCIA_COTAS OUTROS".split(),
    TREASURE: f"COMPRA VENDA {_BOND_EVENTS}".split(),
    VARIABLE: (
        "COMPRA VENDA TRANSFERENCIA_CUSTODIA TRANSFERENCIA_TITULARIDADE "
        "DIVIDENDOS JCP ALUGUEIS OUTROS"
    ).split(),
}

_PRIVATE_BONDS = (BANK, CREDIT)
_COUPON_BONDS = (CREDIT, TREASURE)
_WITHHOLDING_TAX_FAMILIES = (BANK, CREDIT, FUNDS, TREASURE)

DETAIL_FIELDS = (
    _field(
        "issuer_cnpj",
        "issuerInstitutionCnpjNumber",
        (BANK, CREDIT, VARIABLE),
        required_in=[BANK],
    ),
    _field("isin_code", "isinCode", required_in=(TREASURE, VARIABLE)),
    _field(
        "product_type",
        "investmentType",
        _PRIVATE_BONDS,
        required_in=_PRIVATE_BONDS,
        allowed=PRODUCT_TYPES,
    ),
    *_money_fields(
        "issue_unit_price", "issueUnitPrice", _PRIVATE_BONDS, required_in=_PRIVATE_BONDS
    ),
    _field(
        "issue_date", "issueDate", _PRIVATE_BONDS, as_date, required_in=_PRIVATE_BONDS
    ),
    _field("clearing_code", "clearingCode", _PRIVATE_BONDS),
    _field(
        "grace_period_date",
        "gracePeriodDate",
        _PRIVATE_BONDS,
        as_date,
        required_in=[BANK],
    ),
    _field("rate_type", "remuneration.rateType", _PRIVATE_BONDS, allowed=RATE_TYPES),
    _field("due_date", "dueDate", FIXED_INCOME, as_date, required_in=FIXED_INCOME),
    _field(
        "purchase_date", "purchaseDate", FIXED_INCOME, as_date, required_in=FIXED_INCOME
    ),
    _field("pre_fixed_rate", "remuneration.preFixedRate", FIXED_INCOME, as_rate),
    _field(
        "post_fixed_indexer_percentage",
        "remuneration.postFixedIndexerPercentage",
        FIXED_INCOME,
        as_rate,
    ),
    _field(
        "indexer",
        "remuneration.indexer",
        FIXED_INCOME,
        required_in=FIXED_INCOME,
        allowed=INDEXERS,
    ),
    _field(
        "indexer_additional_info", "remuneration.indexerAdditionalInfo", FIXED_INCOME
    ),
    _field(
        "rate_periodicity",
        "remuneration.ratePeriodicity",
        FIXED_INCOME,
        required_in=[TREASURE],
        allowed=RATE_PERIODICITIES,
    ),
    _field(
        "calculation",
        "remuneration.calculation",
        FIXED_INCOME,
        required_in=[TREASURE],
        allowed=DAY_COUNTS,
    ),
    _field("debtor_cnpj", "debtorCnpjNumber", [CREDIT]),
    _field("debtor_name", "debtorName", [CREDIT]),
    _field(
        "tax_exempt", "taxExemptProduct", [CREDIT], required_in=[CREDIT], allowed=YES_NO
    ),
    _field(
        "voucher_payment_indicator",
        "voucherPaymentIndicator",
        _COUPON_BONDS,
        required_in=_COUPON_BONDS,
        allowed=YES_NO,
    ),
    _field(
        "voucher_payment_periodicity",
        "voucherPaymentPeriodicity",
        _COUPON_BONDS,
        allowed=VOUCHER_PERIODICITIES,
    ),
    _field(
        "voucher_payment_periodicity_additional_info",
        "voucherPaymentPeriodicityAdditionalInfo",
        _COUPON_BONDS,
    ),
    _field("fund_name", "name", [FUNDS], required_in=[FUNDS]),
    _field("fund_cnpj", "cnpjNumber", [FUNDS], required_in=[FUNDS]),
    _field("anbima_category", "anbimaCategory", [FUNDS], allowed=FUND_CATEGORIES),
    _field("anbima_class", "anbimaClass", [FUNDS]),
    _field("anbima_subclass", "anbimaSubclass", [FUNDS]),
    _field("product_name", "productName", [TREASURE], required_in=[TREASURE]),
    _field("ticker", "ticker", [VARIABLE], required_in=[VARIABLE]),
)

# Bonds have a valuation timestamp; the other families only have a valuation date.
_REFERENCE_DATE_SOURCES = {
    **dict.fromkeys(FIXED_INCOME, FieldSource("referenceDateTime", as_day_of_instant)),
    **dict.fromkeys((FUNDS, VARIABLE), FieldSource("referenceDate", as_date)),
}

BALANCE_FIELDS = (
    _field("reference_datetime", "referenceDateTime", FIXED_INCOME, as_instant),
    Field("reference_date", _REFERENCE_DATE_SOURCES, required_in=(), allowed={}),
    _field("quantity", "quantity", read=as_number, elsewhere={FUNDS: "quotaQuantity"}),
    _field("price_factor", "priceFactor", [VARIABLE], as_number),
    *_money_fields(
        "price",
        "updatedUnitPrice",
        elsewhere={FUNDS: "quotaGrossPriceValue", VARIABLE: "closingPrice"},
    ),
    *_money_fields("gross_amount", "grossAmount"),
    *_money_fields("net_amount", "netAmount", _WITHHOLDING_TAX_FAMILIES),
    *_money_fields(
        "income_tax_amount",
        "incomeTax",
        _WITHHOLDING_TAX_FAMILIES,
        elsewhere={FUNDS: "incomeTaxProvision"},
    ),
    *_money_fields(
        "financial_transaction_tax_amount",
        "financialTransactionTax",
        _WITHHOLDING_TAX_FAMILIES,
        elsewhere={FUNDS: "financialTransactionTaxProvision"},
    ),
    *_money_fields(
        "blocked_amount", "blockedBalance", elsewhere={FUNDS: "blockedAmount"}
    ),
    *_money_fields("purchase_unit_price", "purchaseUnitPrice", FIXED_INCOME),
    *_money_fields("fine_amount", "fine", [CREDIT]),
    *_money_fields("late_payment_amount", "latePayment", [CREDIT]),
    _field("pre_fixed_rate", "preFixedRate", _PRIVATE_BONDS, as_rate),
    _field(
        "post_fixed_indexer_percentage",
        "postFixedIndexerPercentage",
        _PRIVATE_BONDS,
        as_rate,
    ),
)

TRANSACTION_FIELDS = (
    _field("transaction_id", "transactionId"),
    _field("movement_type", "type", allowed=MOVEMENT_TYPES),
    _field("transaction_type", "transactionType", allowed=TRANSACTION_TYPES),
    _field("transaction_type_additional_info", "transactionTypeAdditionalInfo"),
    _field(
        "transaction_date",
        "transactionDate",
        read=as_date,
        elsewhere={FUNDS: "transactionConversionDate"},
    ),
    _field(
        "quantity",
        "transactionQuantity",
        read=as_number,
        elsewhere={FUNDS: "transactionQuotaQuantity"},
    ),
    _field("price_factor", "priceFactor", [VARIABLE], as_number),
    *_money_fields(
        "price", "transactionUnitPrice", elsewhere={FUNDS: "transactionQuotaPrice"}
    ),
    *_money_fields(
        "gross_amount",
        "transactionGrossValue",
        elsewhere={VARIABLE: "transactionValue"},
    ),
    *_money_fields("net_amount", "transactionNetValue", _WITHHOLDING_TAX_FAMILIES),
    *_money_fields("income_tax_amount", "incomeTax", _WITHHOLDING_TAX_FAMILIES),
    *_money_fields(
        "financial_transaction_tax_amount",
        "financialTransactionTax",
        _WITHHOLDING_TAX_FAMILIES,
    ),
    *_money_fields("transaction_amount", "transactionValue", [FUNDS]),
    *_money_fields("exit_fee", "transactionExitFee", [FUNDS]),
    _field("remuneration_rate", "remunerationTransactionRate", FIXED_INCOME, as_rate),
    _field("indexer_percentage", "indexerPercentage", _PRIVATE_BONDS, as_rate),
    _field("broker_note_id", "brokerNoteId", [VARIABLE]),
)

FIELDS = {
    DETAIL: DETAIL_FIELDS,
    BALANCES: BALANCE_FIELDS,
    TRANSACTION: TRANSACTION_FIELDS,
}


def get_fields(kind: str, names: Sequence[str] | None = None) -> list[Field]:
    """Return the named fields of a record kind in the given order, or all fields by default."""
    fields_by_name = {field.name: field for field in FIELDS[kind]}
    return [
        fields_by_name[name] for name in (fields_by_name if names is None else names)
    ]
