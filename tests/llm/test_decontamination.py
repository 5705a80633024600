"""Tests for benchmark decontamination, using synthetic items inserted into synthetic documents."""

import random
from itertools import combinations

import numpy as np
import pytest

from lotbook.llm.decontamination import (
    ContaminationConfig,
    common_subsequence_weight,
    contamination_report,
    drop_contaminated,
)
from lotbook.llm.latent import Passages, TermSpace, compute_idf, right_singular_vectors
from lotbook.llm.words import split_normalized_words
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_df,
    generate_text,
    untouched,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def embed_passage(seed, passage):
    rng = random.Random(seed)
    prefix, suffix = (generate_text(rng.random(), rng.randrange(100)) for _ in range(2))
    return f"{prefix} {passage} {suffix}"


def test_common_subsequence_weight_matches_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        words, text = rng.choices(range(4), k=6), rng.choices(range(5), k=8)
        weights = [rng.randint(1, 9) for _ in words]
        candidates = [
            indices for size in range(7) for indices in combinations(range(6), size)
        ]
        matches = [
            c
            for c in candidates
            for text_iter in [iter(text)]
            if all(words[n] in text_iter for n in c)
        ]

        actual = common_subsequence_weight(words, weights, np.array(text))

        assert actual == max(sum(weights[n] for n in indices) for indices in matches)


def test_distributed_svd_matches_leading_vectors_of_exact_svd(spark):
    rng = random.Random(2)
    topics = [generate_text(topic, 15).split() for topic in range(4)]
    texts = [
        " ".join(rng.choices(topics[n % 4] + ["other"], k=5 + n)) for n in range(80)
    ]
    documents = make_corpus(spark, texts)
    targets = Passages.of(split_normalized_words(list(map(" ".join, topics))))
    idf, _ = compute_idf(documents)

    actual = right_singular_vectors(
        documents, 1.0, targets, TermSpace(idf, targets), 4, passes=3
    )

    terms = np.concatenate(
        [targets.terms, Passages.of(split_normalized_words(texts)).terms]
    )
    vocabulary = np.unique(terms)[:-1]
    matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact = np.linalg.svd(matrix[:, np.isin(vocabulary, targets.terms)]).Vh[:4]
    assert np.linalg.svdvals(exact @ actual).min() > 0.999


def test_flags_verbatim_and_reworded_items_but_not_clean_documents(spark):
    rng = random.Random(3)
    items = [generate_text(f"item {n}", rng.randint(8, 70)) for n in range(150)]
    verbatim = [
        embed_passage(n, item.upper().replace(" ", ",\n", 3))
        for n, item in enumerate(items)
    ]
    reworded = [
        embed_passage(-n, replace_words(item, n, len(item.split()) // 5))
        for n, item in enumerate(items)
    ]
    reordered = [" ".join(reversed(item.split())) for item in items[:30]]
    prefix_only = [
        embed_passage(n, " ".join(item.split()[:3]))
        for n, item in enumerate(items[:30])
    ]
    texts = [
        *verbatim,
        *reworded,
        *reordered,
        *prefix_only,
        *(generate_text(n, 300) for n in range(100)),
    ]
    config = ContaminationConfig(block_bytes=25_000)

    report = contamination_report(
        make_corpus(spark, texts),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
        config,
    )

    item_ids_by_doc = collect_by_key("doc_id", report, "item_ids")
    assert all(item_ids_by_doc[n] == [n] for n in range(150))
    assert sum(item_ids_by_doc[150 + n] == [n] for n in range(150)) >= 146
    assert not any(item_ids_by_doc[n] for n in range(300, len(texts)))


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_text("question", 40)
    answer = generate_text("answer", 3)
    words = question.split()
    paraphrase = " ".join(
        generate_text(n, 1) if n % 5 > 2 else word for n, word in enumerate(words)
    )
    texts = [
        embed_passage(1, f"{paraphrase} {answer}"),
        embed_passage(2, paraphrase),
        embed_passage(3, answer),
    ]
    benchmark = make_df(
        spark, [(1, question, answer)], f"{ITEMS_SCHEMA}, answer STRING"
    )

    report = contamination_report(make_corpus(spark, texts), benchmark)

    flags_by_doc = collect_by_key("doc_id", report, "contaminated", "has_answer")
    assert flags_by_doc == {0: (True, True), 1: (False, False), 2: (False, False)}


def test_flags_verbatim_passage_regardless_of_overlap_ratio(spark):
    words = generate_text("long item", 200).split()
    excerpts = [
        words[:90],
        words[110:],
        *(words[start : start + 8] for start in range(193)),
    ]
    contaminated = [
        embed_passage(n, " ".join(excerpt)) for n, excerpt in enumerate(excerpts)
    ]
    # The last two texts would match only if n-grams crossed document boundaries.
    clean = [
        embed_passage(1, " ".join(words[50:57])),
        " ".join(words[:7]),
        " ".join(words[7:14]),
    ]
    benchmark = make_df(
        spark, [(1, " ".join(words)), (2, generate_text("other", 200))], ITEMS_SCHEMA
    )

    report = contamination_report(make_corpus(spark, contaminated + clean), benchmark)

    rows = report.orderBy("doc_id").collect()
    assert [row.item_ids for row in rows] == [[1]] * len(contaminated) + [[]] * len(
        clean
    )
    assert [row.has_answer for row in rows[:2]] == [False, True]
    assert all(0.4 < row.overlap < 0.5 for row in rows[:2])


def test_matches_short_items_using_answers_and_warns_about_skipped_items(spark):
    question = generate_text("q", 5)
    answer = generate_text("a", 20)
    term = generate_text("t", 2)
    definition = generate_text("g", 1)
    items = [(1, question, answer), (2, term, definition), (3, question, definition)]
    items += [(4, generate_text("unanswered", 3), None), (5, None, None)]
    expected = {
        embed_passage(1, f"{question.upper()}? Answer: {answer}"): [1],
        embed_passage(2, answer): [1],
        embed_passage(3, f"{term}? The answer is {definition}."): [2],
        embed_passage(4, f"{question} {generate_text('choices', 12)} {definition}"): [
            3
        ],
        embed_passage(5, f"{term} {generate_text('unrelated', 12)} {definition}"): [],
        embed_passage(6, generate_text("unanswered", 3)): [],
        question: [],
        definition: [],
    }
    benchmark = make_df(spark, items, f"{ITEMS_SCHEMA}, answer STRING")

    with pytest.warns(UserWarning, match="^2 benchmark item"):
        report = contamination_report(make_corpus(spark, expected), benchmark)

    assert [row.item_ids for row in report.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text("item", 30)
    null_id_item = generate_text("unnamed", 30)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    contaminated = [
        (None, item),
        (1, null_id_item),
        (1, null_id_item),
        (2, f"{generate_text(1, 60_000)} {item}"),
    ]
    clean = [(None, None), (1, "too short"), (3, ""), (3, "")]
    documents = with_clashing_columns(make_df(spark, contaminated + clean))
    benchmark = with_clashing_columns(make_df(spark, items, ITEMS_SCHEMA))

    report = contamination_report(documents, benchmark).select(
        "doc_id", "contaminated", "item_ids"
    )
    filtered_rows = drop_contaminated(documents, benchmark).collect()

    flagged = [(None, True, [1]), (1, True, []), (1, True, []), (2, True, [1])]
    assert_same_rows(
        report.collect(), flagged + [(doc_id, False, []) for doc_id, _ in clean]
    )
    assert_same_rows([(row.doc_id, row.text) for row in filtered_rows], clean)
    assert all(map(untouched, filtered_rows))


def test_handles_empty_corpus_or_benchmark(spark):
    item = generate_text("item", 30)

    assert (
        contamination_report(
            make_corpus(spark, []), make_df(spark, [(1, item)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_corpus(spark, [item]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
