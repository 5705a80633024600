"""Helpers for building SQL expressions from rule tables."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def format_timestamp(timestamp: date) -> str:
    """Format a timestamp as in the feeds. Naive datetimes are treated as UTC, dates as midnight."""
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(sep=" ", timespec="seconds")


def timestamp_literal(timestamp: date) -> str:
    """Format a date or datetime as a SQL timestamp literal."""
    return f"TIMESTAMP '{format_timestamp(timestamp)}Z'"


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether ``value`` is one of ``options``; null if ``value`` is null."""
    return f"{value} IN ({', '.join(string_literal(option) for option in options)})"


def case_by(selector: str, results: Mapping[str, str]) -> str:
    """Build a ``CASE`` that maps ``selector`` values to expressions, or to null if unlisted."""
    keys_by_result: dict[str, list[str]] = {}
    for key, result in results.items():
        keys_by_result.setdefault(result, []).append(key)
    branches = (
        f"WHEN {is_in(selector, keys)} THEN {result}"
        for result, keys in keys_by_result.items()
    )
    return f"CASE {' '.join(branches)} END"


def struct_of(fields: Iterable[str]) -> str:
    """Build a struct from columns or aliased expressions. Structs compare field by field."""
    return f"struct({', '.join(fields)})"


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build a non-null array of the labels whose condition is true, in the given order.

    Other labels become empty strings and are removed, because filtering with a lambda would
    exclude the conditions from codegen.
    """
    elements = (
        f"IF({condition}, {string_literal(label)}, '')"
        for label, condition in conditions.items()
    )
    return f"array_remove(array({', '.join(elements)}), '')"
