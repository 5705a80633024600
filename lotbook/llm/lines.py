"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.batches import configure_session
from lotbook.llm.corpus import (
    BULK_WRITE_OPTIONS,
    DOCUMENT_KEY,
    digest,
    deduplicate_by_key,
    document_key_columns,
)
from lotbook.llm.line_links import TILE_SIDE_CHARS, find_similar_line_links
from lotbook.llm.minhash import LineSimilarity
from lotbook.llm.union_find import find_roots
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize, materialize_result


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``position`` in the corpus."""
    return (
        documents.select(*document_key_columns(), F.split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.col("line").rlike(r"(?U)\S"))
        .select("line", F.struct(*DOCUMENT_KEY, "number").alias("position"))
    )


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return distinct lines. Aggregating before the shuffle avoids skew from very common lines."""
    lines = aggregate_by(
        _explode_lines(documents), ["line"], first="min(position)", copies="count(*)"
    )
    id_columns = {
        "line_id": F.monotonically_increasing_id(),
        "line_digest": digest("line"),
    }
    return materialize(lines.withColumns(id_columns), "lines", **BULK_WRITE_OPTIONS)


def _select_canonical_positions(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each duplicated line to the one position retained for its connected component."""
    lines_with_roots = lines.join(roots, F.expr("line_id = node"), "left").selectExpr(
        "line_digest", "first", "copies", "coalesce(root, line_id) AS root"
    )
    components = aggregate_by(
        lines_with_roots, ["root"], survivor="min(first)", size="sum(copies)"
    )
    duplicates = join_groups(
        lines_with_roots, components.filter("size > 1"), ["root"], "inner"
    )
    return duplicates.select("line_digest", "survivor")


def _find_lines_to_drop(
    documents: DataFrame, similarity: LineSimilarity, tile_side_chars: int
) -> DataFrame:
    """Return the key of each document with lines to remove, and their numbers in ``dropped``."""
    lines = _distinct_lines(documents)
    roots = find_roots(find_similar_line_links(lines, similarity, tile_side_chars))
    occurrences = _explode_lines(documents).select(
        digest("line").alias("line_digest"), "position"
    )
    duplicates = join_groups(
        occurrences, _select_canonical_positions(lines, roots), ["line_digest"], "inner"
    )
    positions_to_drop = duplicates.filter("position <> survivor").select("position.*")
    return aggregate_by(
        positions_to_drop, DOCUMENT_KEY, dropped="sort_array(collect_set(number))"
    )


def deduplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_side_chars: int = TILE_SIDE_CHARS,
) -> DataFrame:
    """Remove duplicate lines and record their zero-based line numbers in ``dropped_lines``.

    Lines are linked if they are equal or meet the ``similarity`` threshold. The first line of each
    connected component is kept, ordered by document id (nulls last), then a hash of the document
    text to break ties, then line number. Blank lines are always kept, and lines of any length are
    compared in full. The result does not depend on ``tile_side_chars``.

    A document with all its lines removed has empty text, and null text stays null. Rows with the
    same id and text are deduplicated. Other columns are preserved, except that an existing
    ``dropped_lines`` column is overwritten. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    configure_session(spark)
    dropped_lines = materialize_result(
        spark,
        "dropped-lines",
        lambda: _find_lines_to_drop(documents, similarity, tile_side_chars),
    )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    updated_document = (
        F.col("document")
        .withField(
            "text",
            F.expr(
                f"nvl2(dropped, array_join({retained_lines_sql}, '\\n'), document.text)"
            ),
        )
        .withField("dropped_lines", F.expr("coalesce(dropped, array())"))
    )
    return (
        deduplicate_by_key(documents)
        .join(dropped_lines, list(DOCUMENT_KEY), "left")
        .withColumn(
            "lines", F.when(F.isnotnull("dropped"), F.split("document.text", "\n"))
        )
        .select(F.inline(F.array(updated_document)))
    )
