"""SQL expression builders that process a document's spans as arrays within a single row."""

from lotbook.functions.sql import string_literal


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating it once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan; ``combine_template`` has two ``{}`` for its operands.

    The stride doubles with each pass, since appending to an array would take quadratic time.
    """
    passes_sql = "sequence(0, int(log2(greatest(size(scanned), 1))))"
    combine_sql = combine_template.format("partial[place - shiftleft(1, pass)]", "own")
    step_sql = f"transform(partial, (own, place) -> IF(place < shiftleft(1, pass), own, {combine_sql}))"
    return let(
        "scanned",
        values,
        f"aggregate({passes_sql}, scanned, (partial, pass) -> {step_sql})",
    )


def matches(text: str, pattern: str) -> str:
    """Build SQL that tests whether the regex matches anywhere in ``text``."""
    return f"({text} RLIKE {string_literal(pattern)})"


def count_matches(text: str, pattern: str) -> str:
    """Build SQL that counts the regex matches in ``text``."""
    return f"regexp_count({text}, {string_literal(pattern)})"


def digit_count(text: str) -> str:
    """Build SQL that counts the ASCII digits in ``text``."""
    return f"length(regexp_replace({text}, '[^0-9]+', ''))"


def luhn_remainder(text: str) -> str:
    """Build SQL for the Luhn sum of the digits in ``text`` modulo 10; 0 for a valid card number."""
    digits_sql = f"reverse(regexp_extract_all({text}, '[0-9]', 0))"
    weighted_digit_sql = (
        "IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
    )
    terms_sql = f"transform({digits_sql}, (digit, place) -> {weighted_digit_sql})"
    return f"aggregate({terms_sql}, 0, (total, term) -> (total + term) % 10)"
