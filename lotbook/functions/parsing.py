"""Strict parsers for provider text. Values that do not match the expected format become null."""

from lotbook.functions.sql import string_literal

# Spark's casts also accept values such as "2025" or "2025-1-5", so validate the format first.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches ``pattern``; a trailing newline is not ignored."""
    anchored = string_literal(rf"\A(?:{pattern})\z")
    return f"{text} RLIKE {anchored}"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN {is_full_match(text, pattern)} THEN try_cast({text} AS {sql_type}) END"


def as_text(text: str) -> str:
    """Return the text unchanged."""
    return text


def as_number(text: str) -> str:
    """Parse an amount, price or quantity, rounding half up to ten decimal places."""
    return f"try_cast({text} AS DECIMAL(25, 10))"


def as_rate(text: str) -> str:
    """Parse a rate or percentage, rounding half up to six decimal places."""
    return f"try_cast({text} AS DECIMAL(12, 6))"


def as_date(text: str) -> str:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def as_instant(text: str) -> str:
    """Parse a payload timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "TIMESTAMP")


def as_day_of_instant(text: str) -> str:
    """Parse a payload timestamp and return its UTC date."""
    return f"CAST({as_instant(text)} AS DATE)"


def as_envelope_timestamp(text: str) -> str:
    """Parse a delivery timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")


def parse_json_values(text: str, struct_type: str) -> str:
    """Parse each JSON value in ``text`` as ``struct_type``, for use with ``single_value_or_null``.

    Uses the variant parser because ``from_json`` converts unquoted numbers to double and loses
    precision. The variant parser ignores trailing content, so the text is wrapped in an array
    followed by a sentinel field that confirms the whole input was consumed.
    """
    wrapped = f"""try_parse_json(concat('{{"values":[', {text}, '],"ended":true}}'))"""
    wrapper_type = f"STRUCT<values: ARRAY<{struct_type}>, ended: BOOLEAN>"
    return f"try_variant_get({wrapped}, '$', {string_literal(wrapper_type)})"


def single_value_or_null(parsed: str) -> str:
    """Unwrap a ``parse_json_values`` result; null unless the text was a single JSON document."""
    return f"IF({parsed}.ended AND size({parsed}.values) = 1, {parsed}.values[0], NULL)"


def parse_json_object(text: str, struct_type: str) -> str:
    """Parse a JSON document as ``struct_type`` in a single expression; null if invalid."""
    parsed = parse_json_values(text, struct_type)
    return f"transform(array({parsed}), parsed -> {single_value_or_null('parsed')})[0]"
