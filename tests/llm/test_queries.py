"""Tests for query schemas and results on the sample corpus, using reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from lotbook.llm import queries
from tests.comparing import SPECS, assert_same_rows
from tests.llm.test_pii import PII_VALIDATORS, base_spans
from tests.llm.test_quality import expected_metrics
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def run(spark, sample_dir, documents):
    """Return a helper that runs a per-document query and pairs each row with its document."""

    def run_query(query, leading_columns):
        result = query(spark, sample_dir)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(
            f"doc_id bigint, {leading_columns}"
        )
        return list(zip(sorted(result.collect()), documents, strict=True))

    return run_query


def test_simhash_groups_format_fingerprints_as_hex(run):
    pairs = run(queries.simhash_groups, "fingerprint string, component_id bigint")

    for row, document in pairs[:100]:
        assert row.fingerprint == f"{fingerprint(document['text']) % 2**64:016x}"
    assert len({(doc["text"], row.component_id) for row, doc in pairs}) == len(
        {doc["text"] for _, doc in pairs}
    )


def test_language_id_is_accurate_on_held_out_documents(run):
    pairs = run(
        queries.document_languages, "held_out boolean, lang_pred string, score double"
    )

    correct = [
        row.lang_pred == document["lang"] for row, document in pairs if row.held_out
    ]
    assert sum(correct) / len(correct) >= 0.98
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )


def test_pii_span_counts_and_digest_match_reference(run):
    count_columns = ", ".join(f"n_{kind} bigint" for kind in PII_VALIDATORS)

    for row, document in run(
        queries.personal_data_spans,
        f"{count_columns}, base_sha256 string, spans string",
    ):
        spans = base_spans(document["text"])
        spans_by_kind = [
            [
                f"{kind}:{start}:{end}"
                for start, end, span_kind in spans
                if span_kind == kind
            ]
            for kind in PII_VALIDATORS
        ]
        assert list(row[1:5]) == list(map(len, spans_by_kind))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest()
        )
        assert set(sum(spans_by_kind, [])) <= set(row.spans.split(","))


def test_packing_overhead_is_under_one_percent(spark, sample_dir, documents):
    result = queries.packed_pieces(spark, sample_dir)
    pieces = result.collect()

    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert len({piece.doc_id for piece in pieces}) == len(documents)
    assert (
        len({p.sequence_id for p in pieces})
        < 1.01 * sum(p.length for p in pieces) / 1024
    )


def test_archived_pages_match_sql_spec(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    expected = connection.sql(SPECS.statement("archived_pages"))

    result = queries.archived_pages(spark, sample_dir)

    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_flags_exactly_the_documents_containing_a_benchmark_item(run, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()

    for row, document in run(queries.benchmark_leaks, "contaminated boolean"):
        assert row.contaminated == any(
            item.lower() in document["text"].lower() for item in items
        )


def test_quality_metrics_match_reference_and_predictions_match_labels(run, labels):
    count_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".replace(
        " ", " bigint, "
    )

    pairs = run(
        queries.document_quality,
        f"{count_columns} bigint, base_failed boolean, kept boolean",
    )

    assert all(
        row[1:7] == expected_metrics(document["text"]) for row, document in pairs
    )
    eval_rows = [
        row for row, _ in pairs if row.doc_id in labels and not row.base_failed
    ]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


def test_line_dedup_leaves_no_duplicate_lines(run):
    pairs = run(queries.deduplicated_lines, "text string, dropped_lines array<int>")

    line_counts = Counter(
        line for row, _ in pairs for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}


def test_bytes_are_balanced_across_forty_shards(run):
    columns = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = [row for row, _ in run(queries.document_shards, columns)]
    sizes = Counter()

    for row in rows:
        sizes[row.shard] += row.size

    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) - min(sizes.values()) <= max(row.size for row in rows)


def test_detects_held_out_toxic_documents(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir)
    labelled_df = scored_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )

    confusion = Counter(
        map(
            tuple, labelled_df.filter("held_out").select("toxic", "predicted").collect()
        )
    )

    assert scored_df.dtypes[1:4] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    # Allow for noise: 5% of the sample's toxic texts have no insult, and a few clean texts have one.
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )
