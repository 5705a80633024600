"""Patterns that generate candidate PII spans, and the features used to score them."""

from typing import NamedTuple

from lotbook.functions.sql import case_by, string_literal
from lotbook.llm.pii.expressions import (
    digit_count,
    let,
    luhn_remainder,
    matches,
    count_matches,
    prefix_scan,
)

PII_TYPES = ("email", "ip", "card", "phone")

_CHARS_BEFORE, _CHARS_AFTER = 32, 8

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:(?:\.|\[\.\]){_OCTET}){{3}}\z"


class CandidatePattern(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches are candidates."""

    kind: str
    # A cheap SQL prefilter that must hold for any match; may reference ``has_digit``.
    screen: str
    pattern: str
    # A SQL predicate on the matched ``value`` that marks it as definite PII (a base span).
    validation: str = "false"


# The lookbehinds and possessive quantifiers do not change what the first four patterns match. They
# keep matching linear and prevent stack overflows on very long runs of letters or digits.
GENERATORS = (
    CandidatePattern(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidatePattern(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        matches("value", _IPV4),
    ),
    CandidatePattern(
        "card",
        "has_digit",
        "[0-9](?:[ -]?[0-9])++",
        f"{digit_count('value')} BETWEEN 16 AND 19 AND {luhn_remainder('value')} = 0",
    ),
    CandidatePattern(
        "phone",
        "has_digit AND contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{digit_count('value')} BETWEEN 8 AND 15",
    ),
    # Email addresses with non-ASCII letters.
    CandidatePattern(
        "email",
        "contains(text, '@')",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    ),
    # Email addresses obfuscated to evade scrapers.
    CandidatePattern(
        "email",
        matches("text", r"(?i)[\[( ](?:at|@)[\]) ]"),
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
    ),
    # IPv6, and defanged IPv4 (bracketed dots).
    CandidatePattern(
        "ip",
        "contains(text, ':') OR (has_digit AND contains(text, '[.]'))",
        r"(?<![\w:])(?:(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}|[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3})",
    ),
    # Card numbers that are shorter, dot-separated, or followed by other digit groups.
    CandidatePattern(
        "card",
        "has_digit",
        r"[0-9]{4}(?<![0-9]{5})([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    # Phone numbers without a country code.
    CandidatePattern(
        "phone",
        "has_digit",
        r"[(0-9](?<![0-9]{2})[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,5}(?![0-9])",
    ),
)

# Preceding keywords that indicate each PII type, and negative keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "mail|email|contact|write|reach|courriel|correo",
    "ip": "ip|ipv4|ipv6|host|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|tracking|isbn|serial|version|build|release|ticket|total|section|id"
)


def _preceded_by(keywords: str) -> str:
    return matches("c.before", rf"(?iU)\b(?:{keywords})\b(?:\W+\w+){{0,2}}\W*\z")


# SQL expression for each feature of a candidate ``c``.
FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_TYPES},
    "length": "length(c.value)",
    "digits": digit_count("c.value"),
    "digit_groups": count_matches("c.value", "[0-9]+"),
    "dots": count_matches("c.value", r"\."),
    "colons": count_matches("c.value", ":"),
    "has_brackets": matches("c.value", r"[\[(]"),
    "is_abbreviated": "contains(c.value, '::')",
    "passes_luhn": f"length(c.value) BETWEEN 13 AND 37 AND {luhn_remainder('c.value')} = 0",
    "has_valid_octets": matches("c.value", _IPV4),
    "starts_like_card": matches("c.value", r"\A[3-6]"),
    "starts_with_zero": matches("c.value", r"\A\(?0"),
    "looks_like_date": matches(
        "c.value", r"\A(?:[12]\d{3}\D\d\d\D\d\d\b|\d\d\D\d\d\D[12]\d{3}\b)"
    ),
    "ends_like_domain": matches(
        "c.value", r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})\z"
    ),
    "joined_before": matches("c.before", r"(?:[\p{L}\p{N}_]|[0-9][.,:/ -])\z"),
    "joined_after": matches("c.after", r"\A(?:[\p{L}\p{N}_]|[.,:/-][0-9])"),
    "has_cue": case_by(
        "c.kind",
        {kind: _preceded_by(keywords) for kind, keywords in CONTEXT_KEYWORDS.items()},
    ),
    "has_counter_cue": _preceded_by(NEGATIVE_CONTEXT_KEYWORDS),
}
FEATURE_VECTOR = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)


def _extract_matches_and_gaps(generator: CandidatePattern) -> str:
    pattern = string_literal(generator.pattern)
    return let(
        "found",
        f"IF({generator.screen}, regexp_extract_all(text, {pattern}, 0), array())",
        f"""named_struct(
            'kind', '{generator.kind}',
            'found', found,
            'valid', transform(found, value -> {generator.validation}),
            'gaps', IF(size(found) > 0, split(text, {pattern}, -1), NULL))""",
    )


def build_candidates_sql() -> str:
    """Build SQL for the array of all candidates in the ``text`` column; empty for null text.

    Spark returns regex matches without offsets, so offsets are computed as a cumulative sum of
    match and gap lengths. The gaps between matches also provide each match's context.
    """
    lengths_sql = "transform(g.found, (value, n) -> length(g.gaps[n]) + length(value))"
    spans_sql = f"""transform({prefix_scan(lengths_sql, "{} + {}")}, (stop, n) -> named_struct(
        'kind', g.kind,
        'start', stop - length(g.found[n]),
        'end', stop,
        'is_base', g.valid[n],
        'value', g.found[n],
        'before', right(g.gaps[n], {_CHARS_BEFORE}),
        'after', left(g.gaps[n + 1], {_CHARS_AFTER})))"""
    matches_sql = f"array({', '.join(map(_extract_matches_and_gaps, GENERATORS))})"
    candidates_sql = f"flatten(transform(filter({matches_sql}, g -> size(g.found) > 0), g -> {spans_sql}))"
    return let("has_digit", matches("text", "[0-9]"), candidates_sql)
