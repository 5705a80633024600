"""Tests for the pipeline stages, using a synthetic corpus with a case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotbook.llm.corpus import SCHEMAS
from lotbook.llm.tokens import ID_TYPE, default_vocabulary
from lotbook.sources.scratch import materialize
from tests.llm.corpora import make_df, generate_text, with_clashing_columns

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 12)
STORY = generate_text("story", 90)
TEXTS = {
    1: f"{generate_text(1, 60)}\n{FOOTER}",
    2: f"{generate_text(2, 60, 'bb')}\n{FOOTER}!",
    3: STORY,
    # Same words with different line breaks, so only SimHash detects the duplicate.
    4: "\n".join(" ".join(STORY.split()[start : start + 30]) for start in (0, 30, 60)),
    5: f"{generate_text(5, 60)} {ITEM} {generate_text(-5, 60)}",
    6: "1234 5678",
    7: None,
    8: "",
    9: generate_text(9, 30_000),
    None: generate_text(10, 60),
}


def make_documents(spark, texts):
    rows = [
        (doc_id, text, {2: "bb", 3: None}.get(doc_id, "aa"), None, None)
        for doc_id, text in texts
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_expected_rows_and_preserves_document_schema(
    spark, data_dir
):
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs = make_documents(spark, [*TEXTS.items(), (1, TEXTS[1])])
    rows_by_stage = {}

    for name, stage in filter_stages:
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir), name)
        assert docs.dtypes == make_documents(spark, []).dtypes
        rows_by_stage[name] = docs.orderBy("doc_id").collect()
    pieces = (
        packing_stage(spark, with_clashing_columns(docs), data_dir)
        .orderBy("piece")
        .collect()
    )

    assert {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "language_id": [None, 1, 1, 2, 3, 4, 5, 9],
        "line_dedup": [None, 1, 2, 3, 4, 5, 9],
        "simhash_dedup": [None, 1, 2, 3, 5, 9],
        "decontamination": [None, 1, 2, 3, 9],
    }
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for row in rows_by_stage["decontamination"]:
        token_ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == row.doc_id), ID_TYPE
        )
        expected = generate_text(2, 60, "bb") if row.doc_id == 2 else TEXTS[row.doc_id]
        assert (tokenizer.decode(token_ids[:-1]), row.n_chars) == (
            expected,
            len(expected),
        )


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_quote(
    spark, tmp_path
):
    items = [
        (
            n,
            f"{generate_text(n, n)}\n{generate_text(-n, 40)}\n{generate_text(n + 0.5, n)}",
        )
        for n in (5, 11)
    ]
    texts = [
        (n, f"{generate_text(n, 60)} {items[n % 2][1]} {generate_text(-n, 60)}")
        for n in range(20, 24)
    ]
    make_documents(spark, [*texts, (6, generate_text(6, 60))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, items, SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert {piece.doc_id for piece in pieces} == {6}


def test_pipeline_handles_empty_corpus(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")

    assert corpus_pipeline.run(spark, data_dir).collect() == []
