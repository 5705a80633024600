"""Build weakly labeled PII training examples when no manual annotations are available.

Each example has ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.
Validated spans from the corpus provide real contexts for PII. Synthetic values in known formats
add the variants that validation misses, as well as hard negatives that only look like PII.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.corpus import nested_literal, in_sample
from lotbook.llm.pii.candidates import (
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    build_candidates_sql,
)
from lotbook.llm.pii.expressions import luhn_remainder

# Format placeholders: # is a digit, % a hexadecimal digit, ~ a letter, ^ a number up to 255, and $
# the Luhn check digit. These formats are PII regardless of context.
UNAMBIGUOUS_PII_FORMATS = {
    "email": (
        "~~~~~.~~~~@~~~~~~.com",
        "~~é~~@~~~ü~~.de",
        "~~~~ [at] ~~~~~ [dot] org",
        "~~~~~~(at)~~~~~.net",
        "~~~~~ at ~~~~~~ dot com",
        "~~~## @ ~~~~~.fr",
    ),
    "ip": (
        "2001:%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
        "2a0%:%%%::%%:%%%#",
        "^[.]^[.]^[.]^",
    ),
    "card": (
        "4##############$",
        "5### #### #### ###$",
        "4###.####.####.###$",
        "37## ###### ####$",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #######",
        "(###) ###-####",
        "(0##) #### ####",
    ),
}
# These formats are PII unless preceded by a negative keyword such as "order" or "version".
LIKELY_PII_FORMATS = {
    "ip": ("^.^.^.^",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "34############$",
    ),
    "phone": ("###-###-####", "###.###.####", "0# ## ## ## ##", "0### ### ####"),
}
# These formats are PII only when preceded by a context keyword such as "phone".
CONTEXT_DEPENDENT_PII_FORMATS = {
    "phone": ("##########", "###-####", "#### ####", "### ### ###")
}
NON_PII_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#:3#:0#",
    "%%:%%:%%:%%:%%:%#",
    "#.#",
    "##",
    "19##",
    "######",
    "19##-20##",
    "#.##.3###.###",
    "978-#-###-#####-#",
    "######################",
    "# # # # # # # # # # # # # # # # #",
    "### ## #### # ### ## ### #### ## ###",
    "#.##############",
    "%%a##########f%%%%%%",
    "%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~ @ #.##",
    "~~~~ at ~~~ dot ~~~~~~~",
)

_NEUTRAL_PREFIXES = ("", "see ", "it was ", "and then, ", "(", "value=", "und ")
_SUFFIXES = ("", ".", " and so on", ", or", ") ", "!")


def _build_templates() -> list[dict]:
    """Pair each format with its prefix groups and the resulting ``kind`` (None for non-PII)."""
    negative_prefixes = [
        f"{keyword}{sep}"
        for keyword in NEGATIVE_CONTEXT_KEYWORDS.split("|")
        for sep in (" ", " no. ")
    ]
    templates = [
        (None, fmt, prefixes)
        for fmt in NON_PII_FORMATS
        for prefixes in (_NEUTRAL_PREFIXES, negative_prefixes)
    ]
    for formats_by_kind, is_pii_if_neutral, is_pii_if_negative in (
        (UNAMBIGUOUS_PII_FORMATS, True, True),
        (LIKELY_PII_FORMATS, True, False),
        (CONTEXT_DEPENDENT_PII_FORMATS, False, False),
    ):
        for kind, formats in formats_by_kind.items():
            positive_prefixes = [
                f"{keyword}{sep}"
                for keyword in CONTEXT_KEYWORDS[kind].split("|")
                for sep in (": ", " is ")
            ]
            for fmt in formats:
                templates.append((kind, fmt, positive_prefixes))
                templates.append(
                    (kind if is_pii_if_neutral else None, fmt, _NEUTRAL_PREFIXES)
                )
                templates.append(
                    (kind if is_pii_if_negative else None, fmt, negative_prefixes)
                )
    return [
        {"kind": kind, "format": fmt, "leads": prefixes}
        for kind, fmt, prefixes in templates
    ]


def _build_annotated_texts(parts_df: DataFrame) -> DataFrame:
    span_sql = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return parts_df.selectExpr(
        "concat(before, value, after) AS text",
        f"IF(kind IS NULL, array(), array({span_sql})) AS spans",
    )


def generate_synthetic_examples(spark: SparkSession, size: int) -> DataFrame:
    """Generate ``size`` deterministic examples with pseudorandom values in the known formats."""
    templates = _build_templates()
    templates_col = nested_literal(
        templates, "ARRAY<STRUCT<kind: STRING, format: STRING, leads: ARRAY<STRING>>>"
    )
    fill_placeholders_sql = """array_join(transform(split(format, ''), (sign, place) -> CASE sign
        WHEN '#' THEN string(pmod(xxhash64(id, place), 10))
        WHEN '%' THEN lower(hex(pmod(xxhash64(id, place), 16)))
        WHEN '~' THEN char(ascii('a') + pmod(xxhash64(id, place), 26))
        WHEN '^' THEN string(pmod(xxhash64(id, place), 256))
        ELSE sign END), '')"""
    check_digit_sql = (
        f"""string((10 - {luhn_remainder("replace(filled, '$', '0')")}) % 10)"""
    )
    return _build_annotated_texts(
        spark.range(size)
        .select("id", F.inline(F.array(templates_col[F.col("id") % len(templates)])))
        .withColumns(
            {"filled": F.expr(fill_placeholders_sql), "tails": F.lit(list(_SUFFIXES))}
        )
        .selectExpr(
            "kind",
            "leads[pmod(hash(id, 'lead'), size(leads))] AS before",
            f"replace(filled, '$', {check_digit_sql}) AS value",
            "tails[pmod(hash(id, 'tail'), size(tails))] AS after",
        )
    )


def sample_validated_examples(documents: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` base spans with context, from a sample of about ``size`` documents."""
    sample_df = documents.filter(
        in_sample(min(1.0, size / max(documents.count(), 1)))
    ).select("text")
    base_spans_df = sample_df.selectExpr(f"inline({build_candidates_sql()})").filter(
        "is_base"
    )
    return _build_annotated_texts(base_spans_df).orderBy(F.xxhash64("text")).limit(size)


def build_weakly_labeled_examples(documents: DataFrame, size: int = 6000) -> DataFrame:
    """Return the union of synthetic and validated examples, with at most ``size`` of each."""
    return generate_synthetic_examples(documents.sparkSession, size).union(
        sample_validated_examples(documents, size)
    )
