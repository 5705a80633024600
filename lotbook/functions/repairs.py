"""Repairs for provider data defects where the intended value is unambiguous."""

from lotbook.functions.parsing import is_full_match
from lotbook.functions.sql import string_literal

# Formats of a Brazilian company tax id (CNPJ) and a security identifier (ISIN).
CNPJ_PATTERN = "[0-9]{14}"
ISIN_PATTERN = "[A-Z]{2}[A-Z0-9]{9}[0-9]"

# Placeholders that providers send for unknown dates: the minimum date and the Unix epoch.
MINIMUM_DATE = "DATE '0001-01-01'"
EPOCH_DATE = "DATE '1970-01-01'"

_DECIMAL_SUFFIX_PATTERN = r"\.[0-9]+\z"


def repair_cnpj(text: str) -> str:
    """Strip the decimal suffix left on a CNPJ by a numeric type; null unless 14 digits remain."""
    digits = f"regexp_replace({text}, {string_literal(_DECIMAL_SUFFIX_PATTERN)}, '')"
    return f"CASE WHEN {is_full_match(digits, CNPJ_PATTERN)} THEN left({text}, 14) END"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces; null if the result is empty."""
    return f"nullif(trim({text}), '')"


def normalize_indexer(text: str) -> str:
    """Normalize the market spelling of the consumer price index, ``IPC-A``, to ``IPCA``."""
    return f"IF({text} = 'IPC-A', 'IPCA', {text})"


def is_placeholder_date(date_expr: str) -> str:
    """Check whether a date is a placeholder for an unknown value."""
    return f"{date_expr} IN ({MINIMUM_DATE}, {EPOCH_DATE})"


def nullify_placeholder_date(date_expr: str) -> str:
    """Replace placeholder dates with null."""
    return f"IF({is_placeholder_date(date_expr)}, NULL, {date_expr})"
