"""Queries that run each operator on its full table in a data directory with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.corpus import in_fold, read_table
from lotbook.llm.decontamination import contamination_report
from lotbook.llm.language import identify_languages, train_language_model
from lotbook.llm.lines import deduplicate_lines
from lotbook.llm.packing import pack_pieces, tokenize_and_split
from lotbook.llm.pii.candidates import PII_TYPES
from lotbook.llm.pii.examples import build_weakly_labeled_examples
from lotbook.llm.pii.model import train_pii_model
from lotbook.llm.pii.redaction import detect_pii
from lotbook.llm.quality import assess_quality, train_quality_model
from lotbook.llm.sharding import assign_shards
from lotbook.llm.simhash import find_near_duplicate_groups
from lotbook.llm.toxicity import score_toxicity, train_toxicity_model
from lotbook.llm.warc.archive import read_captures, write_archive
from lotbook.sources.scratch import create_scratch_folder

SHARDS = 40


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% from training."""
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(documents_df.filter("NOT held_out"))
    return identify_languages(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", F.to_json("spans").alias("spans")
    )


def _format_spans(spans: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` values, ordered by type, then start."""
    by_kind = ", ".join(
        f"filter({spans}, s -> s.kind = '{kind}')" for kind in PII_TYPES
    )
    formatted = (
        f"transform(concat({by_kind}), s -> concat(s.kind, ':', s.start, ':', s.end))"
    )
    return F.array_join(F.expr(formatted), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""
    documents_df = read_table(spark, data_dir, "documents")
    detected_df = detect_pii(
        documents_df, train_pii_model(build_weakly_labeled_examples(documents_df))
    )
    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in PII_TYPES
    )
    return detected_df.withColumn(
        "base", F.expr("filter(pii_spans, s -> s.is_base)")
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("pii_spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces_df = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read each one back by URL."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(pages_df, archive_dir, captured_at=datetime.now(UTC))
    return read_captures(pages_df, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents_df = read_table(spark, data_dir, "documents")
    return contamination_report(documents_df, read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated score and ``kept`` flag."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(documents_df, read_table(spark, data_dir, "labels"))
    return assess_quality(documents_df, model).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(documents_df).withColumn(
        "n_dropped", F.size("dropped_lines")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards, partitioned by language, source and length.

    Shards are balanced by bytes rather than assigned by key, so ``grown_shard`` is always null.
    """
    documents_df = read_table(spark, data_dir, "documents")
    sharded_df = assign_shards(
        documents_df, ["lang", "source", F.log1p("n_chars")], shards=SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    labels_df = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return score_toxicity(
        documents_df, train_toxicity_model(documents_df, labels_df)
    ).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "n_clauses"
    )
