"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written as Parquet to the shared scratch directory and read back by the next stage.

All stages process the full text, treat null text as empty, and preserve nulls in other columns.
Deduplication keeps the document with the lowest id (nulls last). From line deduplication onward,
rows with the same id and text are treated as one document. Columns outside the document schema are
dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.corpus import SCHEMAS, read_table
from lotbook.llm.decontamination import drop_contaminated
from lotbook.llm.language import filter_by_language_score, train_language_model
from lotbook.llm.lines import deduplicate_lines
from lotbook.llm.packing import pack_pieces, tokenize_and_split
from lotbook.llm.simhash import drop_near_duplicates
from lotbook.sources.scratch import materialize

DOCUMENT_COLUMNS = [column.split()[0] for column in SCHEMAS["documents"].split(",")]


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null text) or no dominant language.

    The model is trained on documents with a ``lang`` label and scores every document by its text.
    """
    return filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), train_language_model(docs)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``.

    Documents with no remaining lines are kept with empty text and form one duplicate group in the
    next stage.
    """
    deduplicated = deduplicate_lines(docs.select(DOCUMENT_COLUMNS)).drop(
        "dropped_lines"
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, radius=4
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a training sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
