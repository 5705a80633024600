"""Admission statuses and the data quality flags that other rules depend on.

Flags use the format ``subject:issue``. See ``docs/data-quality.md`` for the full list.
"""

from lotbook.functions.sql import string_literal

ADMIT = "admit"
REJECT_DUPLICATE = "reject_duplicate"
REJECT_ZERO_DUPLICATE = "reject_zero_duplicate"
QUARANTINE = "quarantine"
ADMISSIONS = (ADMIT, REJECT_DUPLICATE, REJECT_ZERO_DUPLICATE, QUARANTINE)

MISSING_SUFFIX = ":missing"
GROSS_MISMATCH = "gross:not_quantity_times_price"
ZERO_TRANSIENT = "gross:zero_transient"
INCOMPLETE_MOVEMENTS = "movements:incomplete"
STALE_QUANTITY = "quantity_reported:stale"
MATURED = "holding:matured"


def has_flag(flag: str) -> str:
    """Build a SQL predicate that matches rows flagged with ``flag``."""
    return f"array_contains(data_quality_flags, {string_literal(flag)})"
