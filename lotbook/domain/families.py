"""The five product families and their family-specific rules.

All families share one query plan. Rules that differ between them use a ``CASE`` on
``product_family``, so each feed is scanned once rather than once per family.
"""

from collections.abc import Iterable, Mapping

from lotbook.functions.sql import case_by, is_in

BANK = "bank_fixed_incomes"
CREDIT = "credit_fixed_incomes"
FUNDS = "funds"
TREASURE = "treasure_titles"
VARIABLE = "variable_incomes"

FAMILIES = (BANK, CREDIT, FUNDS, TREASURE, VARIABLE)
FIXED_INCOME = (BANK, CREDIT, TREASURE)

# The detail fields that identify a security, in natural key order.
NATURAL_KEY_FIELDS = {
    BANK: ("isin_code", "issuer_cnpj", "issue_date", "due_date"),
    CREDIT: ("isin_code", "debtor_cnpj", "due_date"),
    FUNDS: ("fund_cnpj",),
    TREASURE: ("product_name",),
    VARIABLE: ("ticker",),
}

# The fields that are part of any family's natural key.
KEY_FIELDS = tuple(
    dict.fromkeys(name for key in NATURAL_KEY_FIELDS.values() for name in key)
)

# The fields that are flagged when missing from a lot, in flag order.
EXPECTED_FIELDS = {
    BANK: (
        "isin_code",
        "issuer_cnpj",
        "issue_date",
        "due_date",
        "indexer",
        "purchase_date",
    ),
    CREDIT: ("isin_code", "debtor_cnpj", "due_date", "indexer", "purchase_date"),
    FUNDS: ("fund_cnpj", "gross_amount", "quantity"),
    TREASURE: ("product_name", "isin_code", "indexer", "purchase_date"),
    VARIABLE: ("ticker", "isin_code"),
}

# SQL expressions for a security's customer-facing display name.
DISPLAY_NAME_EXPRS = {
    BANK: "product_type",
    CREDIT: "coalesce(debtor_name, product_type)",
    FUNDS: "fund_name",
    TREASURE: "product_name",
    VARIABLE: "ticker",
}


def case_by_family(expressions: Mapping[str, str]) -> str:
    """Build a ``CASE`` that selects the expression for a row's family, or null if unlisted."""
    return case_by("product_family", expressions)


def in_families(families: Iterable[str]) -> str:
    """Build a SQL predicate that matches rows in any of ``families``."""
    return is_in("product_family", families)


def raw_in_families(families: Iterable[str]) -> str:
    """Build the family predicate for raw rows, in a form that supports predicate pushdown."""
    return is_in("investment_type", (family.upper() for family in families))
