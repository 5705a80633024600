"""Tests for helpers shared by several operators."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lotbook.llm.batches import annotate_documents, iter_slices
from lotbook.llm.calibration import Calibration, sigmoid
from lotbook.llm.corpus import in_fold, sample_labelled_documents
from lotbook.llm.ranking import with_rank
from lotbook.llm.union_find import EDGE_SCHEMA, find_roots
from lotbook.llm.words import split_normalized_words, split_on_whitespace
from tests.comparing import collect_by_key
from tests.llm.corpora import make_corpus, make_df, min_node_by_component


def decode_words(words):
    return [
        "".join(map(chr, words.points[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]


def test_word_splitting_handles_any_script_and_hashes_ignore_position():
    words = split_normalized_words(["Éa, ÉA b2", "", "…", "हिंदी 日本 éa"])

    assert decode_words(words) == ["éa", "éa", "b2", "हिंदी", "日", "本", "éa"]
    assert words.counts.tolist() == [3, 0, 0, 4]
    assert len(set(words.hashes)) == 5
    assert (
        words.hashes[0] == words.hashes[-1] == split_normalized_words(["éA"]).hashes[0]
    )
    assert decode_words(split_on_whitespace(["A,\x0bb\xa0c\x1f\r"])) == [
        "A,",
        "b\xa0c\x1f",
    ]


def test_slices_cover_all_rows_and_stay_bounded_with_oversized_text():
    texts = pa.array(["x" * 400, None, "", "x" * 9000, *["x" * 400] * 20])

    slices = list(iter_slices(texts, size=2000))

    assert [row for batch in slices for row in range(batch.start, batch.stop)] == list(
        range(24)
    )
    assert max(batch.stop - batch.start for batch in slices) <= 4


def test_invalid_utf8_is_passed_to_operators_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")

    assert annotate_documents(invalid_df, lambda texts: [texts], "seen STRING").select(
        "seen"
    ).first() == ("a�b",)


def test_union_find_merges_chain_and_star_graphs_across_partitions(spark, spread_out):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    rest = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *(rng.sample(rest, 2) for _ in range(120)),
    ]

    roots = collect_by_key(
        "node",
        find_roots(make_df(spark, rng.sample(edges, len(edges)), EDGE_SCHEMA)),
        "root",
    )

    assert roots == {
        n: root for n, root in min_node_by_component(nodes, edges).items() if n != root
    }


def test_ranks_are_contiguous_and_independent_of_partitioning(spark, spread_out):
    def collect_ranks(num_partitions):
        df = spark.range(900, numPartitions=num_partitions).selectExpr(
            "id", "least(id % 9, 2) AS kind"
        )
        return collect_by_key(
            "id", with_rank(df, "kind", F.lit(700), ["id"]), "kind", "rank"
        )

    actual = collect_ranks(1)

    expected = [
        (kind, rank)
        for kind, size in enumerate((100, 100, 700))
        for rank in range(size)
    ]
    assert sorted(actual.values()) == expected
    assert collect_ranks(4) == actual


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [0, 1, 7, -5, 10**15, None]

    folds_df = make_df(spark, zip(ids), "doc_id BIGINT").withColumn(
        "held", in_fold(2, 4)
    )

    expected = {n: n is not None and zlib.crc32(str(n).encode()) % 4 == 2 for n in ids}
    assert collect_by_key("doc_id", folds_df, "held") == expected


def test_labelled_sample_is_bounded_and_excludes_unlabelled_rows(spark):
    documents = make_corpus(spark, map(str, range(3000)))
    labels = make_df(
        spark, [(n, (0, 1, None)[n % 3]) for n in range(3000)], "doc_id BIGINT, y INT"
    )

    sample = sample_labelled_documents(documents, labels, "y", 200).collect()

    assert 150 < len(sample) < 250
    assert all(row.label == int(row.text) % 3 for row in sample)


def test_calibration_recovers_true_probabilities_and_handles_perfect_separation():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)

    assert np.allclose(Calibration.fit(margins, labels), (0.5, -1), atol=0.06)
    assert Calibration.fit(margins, np.ones(20_000)) == Calibration()
    separable_fit = Calibration.fit(np.array([-9.0, -8, 8, 9]), np.array([0, 0, 1, 1]))
    assert 0.7 < separable_fit.probabilities(np.array(8.5)) < 0.8
