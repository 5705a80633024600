"""Selecting each document's spans and replacing them, in one scan without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.sql import case_by
from lotbook.llm.pii.candidates import build_candidates_sql
from lotbook.llm.pii.expressions import let, prefix_scan
from lotbook.llm.pii.model import PiiModel


def _group_overlapping_spans(spans: str) -> str:
    """SQL that cuts spans, which are sorted by their start, into runs that overlap each other."""
    opens = "IF(n = 0 OR s.start >= reach[n - 1], n, NULL)"
    firsts = f"array_compact(transform(ordered, (s, n) -> {opens}))"
    cluster = (
        "slice(ordered, first + 1, coalesce(get(firsts, n + 1), size(ordered)) - first)"
    )
    clusters = let("firsts", firsts, f"transform(firsts, (first, n) -> {cluster})")
    return let(
        "ordered",
        spans,
        let("reach", prefix_scan("ordered.end", "greatest({}, {})"), clusters),
    )


def _select_spans(model: PiiModel) -> str:
    scored = f"""transform({build_candidates_sql()}, c -> named_struct(
        'start', c.start, 'end', c.end, 'kind', c.kind, 'is_base', c.is_base,
        'probability', IF(c.is_base, 1D, {model.probability_sql()})))"""
    threshold = case_by(
        "s.kind", {kind: f"{at!r}D" for kind, at in model.thresholds.items()}
    )
    accepted = f"sort_array(filter({scored}, s -> s.probability >= {threshold}))"

    def standing(span: str) -> str:
        merits = ("is_base", "probability", f"end - {span}.start", "start", "kind")
        return (
            f"struct({', '.join(f'{span}.{m} AS m{n}' for n, m in enumerate(merits))})"
        )

    beats = f"o.start < s.end AND s.start < o.end AND {standing('o')} > {standing('s')}"
    winners = f"array_distinct(filter(rivals, s -> s.is_base OR NOT exists(rivals, o -> {beats})))"
    return (
        f"flatten(transform({_group_overlapping_spans(accepted)}, rivals -> {winners}))"
    )


def detect_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``: the ``start``, ``end``, ``kind``, ``is_base`` and ``probability`` of each.

    Places are code points of the whole text, end exclusive, in ascending order. Base spans, which
    pass their kind's validation, always stay. Another candidate is added if it reaches its kind's
    threshold and overlaps no base span and no likelier candidate; on a tie the longer and then the
    later one wins.

    A null or empty text has no spans. Every row is judged on its text alone, so null ids and
    repeated rows pass through. Other columns stay, except one named ``pii_spans``.
    """
    # As a generator the expression is computed once, however often later steps use the column.
    return documents.withColumn(
        "pii_spans", F.explode(F.array(F.expr(_select_spans(model))))
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``pii_spans`` in ``text`` by marks such as ``[EMAIL]``; a null text stays null.

    Spans that overlap become one mark, of the kind of the first.
    """
    kept_from = "IF(n = 0, 0, array_max(clusters[n - 1].end))"
    pieces = f"""transform(clusters, (spans, n) -> concat(
        array_join(slice(characters, {kept_from} + 1, spans[0].start - {kept_from}), ''),
        '[', upper(spans[0].kind), ']'))"""
    rest = "substring(text, array_max(element_at(clusters, -1).end) + 1)"
    rewritten = let(
        "characters", "split(text, '')", f"array_join({pieces}, '') || {rest}"
    )
    redacted = let("clusters", _group_overlapping_spans("pii_spans"), rewritten)
    return documents.withColumn(
        "text", F.expr(f"IF(size(pii_spans) > 0, {redacted}, text)")
    )
