"""Corpus table schemas and shared helpers for document keys, deduplication and sampling."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.session import configure

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Composite key that identifies documents even with null or duplicate ids. Sorts by id, nulls last.
DOCUMENT_KEY = ("sort_id", "text_hash")
NULL_ID_SENTINEL = 2**63 - 1

# Writer options for scratch tables that are about as large as the corpus.
BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}

_SAMPLE_BUCKETS = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from a Parquet file or directory."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal column of any size, passing the value to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions, which are never null."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
            "sort_id"
        ),
        F.xxhash64("text").alias("text_hash"),
    ]


def deduplicate_by_key(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``DOCUMENT_KEY``, nesting all input columns in a ``document`` struct.

    Nesting prevents name collisions with an operator's intermediate columns.
    """
    keyed_documents = documents.select(
        *document_key_columns(), F.struct("*").alias("document")
    )
    return keyed_documents.dropDuplicates(list(DOCUMENT_KEY))


def digest(text_col: str) -> Column:
    """Hash a text column to a 128-bit join key, to avoid shuffling the text itself."""
    return F.struct(
        F.xxhash64(text_col).alias("high"), F.xxhash64(F.lit(1), text_col).alias("low")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def in_sample(fraction: Column | float) -> Column:
    """Test whether a document is in a deterministic sample of the given fraction of ids."""
    return (
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_SAMPLE_BUCKETS))
        < fraction * _SAMPLE_BUCKETS
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample the ``text`` and binary ``label`` of about ``size`` labelled documents, or all if fewer.

    Texts are deduplicated, keeping the maximum label. Null ids and labels are dropped. Both
    tables get the same sampling filter before the join, so only the sample is shuffled.
    """
    valid_labels = labels.selectExpr("doc_id", f"int({label_col}) AS label").filter(
        "label IN (0, 1)"
    )
    fraction = min(1.0, size / max(valid_labels.count(), 1))
    texts = documents.filter(in_sample(fraction)).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    # Safe to broadcast at any input size: about ``size`` ids remain, each with at most two labels.
    examples = texts.join(
        F.broadcast(valid_labels.filter(in_sample(fraction)).distinct()), "doc_id"
    )
    return examples.groupBy("text").agg(F.max("label").alias("label"))
