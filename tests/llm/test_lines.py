"""Tests for line deduplication against a brute-force reference implementation."""

import random
from itertools import combinations

import numpy as np
import pytest

from lotbook.llm import line_links
from lotbook.llm.lines import deduplicate_lines
from lotbook.llm.minhash import LineSimilarity
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_df,
    min_node_by_component,
    generate_text,
    untouched,
    with_clashing_columns,
)


def shingles(line):
    line = line.strip().lower()
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def deduplicate_reference(texts):
    indexed_lines = [
        (n, pos, line)
        for n, text in enumerate(texts)
        for pos, line in enumerate(text.split("\n"))
    ]
    shingle_sets = {
        (n, pos): shingles(line) for n, pos, line in indexed_lines if line.strip()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    canonical = min_node_by_component(shingle_sets, similar_pairs)
    deduplicated = [
        (n, line)
        for n, pos, line in indexed_lines
        if canonical.get((n, pos), (n, pos)) == (n, pos)
    ]
    return [
        "\n".join(line for doc_id, line in deduplicated if doc_id == n)
        for n in range(len(texts))
    ]


@pytest.mark.parametrize(("words", "changes"), [(18, 1), (60, 3), (600, 33)])
def test_lsh_bands_have_high_recall_just_above_threshold(words, changes):
    similarity = LineSimilarity()
    lines = [generate_text(n, words) for n in range(600)]
    variants = [replace_words(line, n, changes) for n, line in enumerate(lines)]
    exact_jaccard = np.array(
        [jaccard(shingles(a), shingles(b)) for a, b in zip(lines, variants)]
    )

    shares_band = (similarity.band_keys(lines) == similarity.band_keys(variants)).any(
        axis=1
    )

    assert (exact_jaccard >= 0.8).sum() > 150
    assert shares_band[exact_jaccard >= 0.8].mean() >= 0.995
    assert (similarity.of_pairs(lines, variants) == exact_jaccard).all()


def test_similarity_threshold_is_inclusive(spark):
    texts = ["abcdefghijk", "abcdefghijkl", "nopqrstuvwx", "nopqrstuvwxyz"]

    result = deduplicate_lines(make_corpus(spark, texts)).orderBy("doc_id")

    assert [row.dropped_lines for row in result.collect()] == [[], [0], [], []]


@pytest.mark.parametrize("tile_side_chars", [1500, 6000, 1 << 19])
def test_matches_brute_force_on_duplicates_chains_and_templates(
    spark, spread_out, tile_side_chars
):
    rng = random.Random(1)
    frequent_line = generate_text("hot", 50)
    template = generate_text("template", 40)
    lines = [generate_text(n, rng.randint(1, 40)) for n in range(60)] + [
        frequent_line
    ] * 20
    lines += [replace_words(frequent_line, n, rng.randint(1, 4)) for n in range(90)]
    lines += [f"{template} {generate_text(n, rng.randint(2, 9))}" for n in range(60)]
    lines += [generate_text("chain", 60)]
    for step in range(25):
        lines.append(replace_words(lines[-1], step, 2))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    result = deduplicate_lines(
        make_corpus(spark, texts), tile_side_chars=tile_side_chars
    )

    assert [
        row.text for row in result.orderBy("doc_id").collect()
    ] == deduplicate_reference(texts)


def test_resolves_large_near_duplicate_clusters_in_shared_buckets_without_tiling(
    spark, monkeypatch
):
    def spy_on_tiles(*args):
        member_counts.append(
            original_tiles(*args).selectExpr("explode(members)").count()
        )
        return original_tiles(*args)

    member_counts = []
    original_tiles = line_links._tiles
    monkeypatch.setattr(line_links, "_tiles", spy_on_tiles)
    variants = [
        f"{generate_text('notice', 150)} {generate_text(variant, 35)}"
        for variant in range(3)
    ]
    texts = [f"{variant} {number}" for number in range(400) for variant in variants]

    result = deduplicate_lines(make_corpus(spark, texts), tile_side_chars=20_000)

    assert sorted(row.doc_id for row in result.filter("text <> ''").collect()) == [
        0,
        1,
        2,
    ]
    assert sum(member_counts) < len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (None, "shared\nonly here"),
        (5, " SHARED\r\n\n \nown\nown\n"),
        (5, " SHARED\r\n\n \nown\nown\n"),
        (6, "own"),
        (7, None),
        (8, ""),
        (9, long_text),
        (10, f"{replace_words(long_text, 1, 50)}\nend"),
    ]

    result = deduplicate_lines(with_clashing_columns(make_df(spark, rows))).collect()

    assert_same_rows(
        [(row.doc_id, row.text, row.dropped_lines) for row in result],
        [
            (None, "only here", [0]),
            (5, " SHARED\r\n\n \nown\n", [4]),
            (6, "", [0]),
            (7, None, []),
            (8, "", []),
            (9, long_text, []),
            (10, "end", [0]),
        ],
    )
    assert all(map(untouched, result))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []
