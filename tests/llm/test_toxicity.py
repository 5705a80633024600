"""Tests for toxicity scoring rules and learned insults. All abusive sentences are synthetic."""

import pytest

from lotbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_df,
    generate_text,
    untouched,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
SINGLE_TERM_MODEL = ToxicityModel({"idiot": 1.0})


def insulting(seed):
    """Generate text containing a word with the synthetic insult stem "grub"."""
    return f"{generate_text(seed, 20)} grub{generate_text(seed, 1, 'bb')} {generate_text(-seed, 20)}."


@pytest.mark.parametrize(
    ("text", "score"),
    [
        ("You are an IDIOT", 1.0),
        ("Idiot, you", 1.0),
        ("What an idiot", 0.9),
        ("I'm an idiot", 0.36),
        ("You are not an idiot", 0.2),
        ("You aren’t an idiot", 0.2),
        ("No, you idiot", 1.0),
        ("They said you are an idiot", 0.3),
        ('The sign read "Stop. You idiot"', 0.3),
        ('"Stop" you idiot', 1.0),
        ("They said hello. You idiot", 1.0),
        ("I will hurt you", 0.9),
        ("I will never hurt you", 0.18),
        ("I will kill the stuck process", 0.27),
        ("Falls hurt you", 0),
        ("An idiotype is part of an antibody", 0),
        ("Not an idiot. Not an idiot. Never an idiot.", 1 - 0.82**2),
    ],
)
def test_clause_score_depends_on_target_negation_and_reported_speech(text, score):
    assert SINGLE_TERM_MODEL.describe([text])[0] == [pytest.approx(score)]


def test_learned_stems_detect_unseen_insults_without_overfitting_to_near_duplicates(
    spark,
):
    base_text = generate_text("copied", 40, "bb")
    toxic = [
        *map(insulting, range(1, 40)),
        *(f"{replace_words(base_text, n, 1)} grubs" for n in range(15)),
    ]
    clean = [
        *(generate_text(n, 40) for n in range(100, 400)),
        *(f"a jerk {n}" for n in range(30)),
        None,
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (0, None),
    ]
    documents = with_clashing_columns(make_corpus(spark, toxic + clean))
    model = train_toxicity_model(documents, make_df(spark, labels, LABELS_SCHEMA))
    unseen = [
        *map(insulting, range(500, 520)),
        *(generate_text(n, 40) for n in range(600, 700)),
    ]

    scored_df = score_toxicity(
        make_corpus(spark, [*unseen, base_text, "a jerk"]), model
    ).orderBy("doc_id")

    assert [row.score >= 0.5 for row in scored_df.collect()] == [True] * 20 + [
        False
    ] * 102


def test_scores_null_empty_long_and_duplicate_texts(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"{generate_text(1, 50_000)}. You idiot! Idiot you."),
    ] * 2

    actual = score_toxicity(
        with_clashing_columns(make_df(spark, rows)), SINGLE_TERM_MODEL
    ).collect()

    expected = [(0, 0, None), (0, 0, None), (1, 2, "you idiot")] * 2
    assert [(row.score, row.n_clauses, row.worst_clause) for row in actual] == expected
    assert all(untouched(row, "score") for row in actual)


def test_falls_back_to_seed_insults_without_training_data(spark):
    model = train_toxicity_model(
        make_corpus(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )

    assert model.describe(["You moron", "Good day"])[0] == [pytest.approx(0.8), 0]
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
