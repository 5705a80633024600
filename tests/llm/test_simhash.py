"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotbook.llm import bk_tree
from lotbook.llm.bk_tree import BkForest
from lotbook.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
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


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
    )


def clustered_values(rng):
    """Generate sparse clusters, a chain, and one dense cluster holding a third of the values."""
    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(60)]
    values = [
        flip_random_bits(rng, centre, rng.randint(0, 5))
        for centre in centres
        for _ in range(5)
    ]
    for _ in range(40):
        values.append(flip_random_bits(rng, values[-1], 4))
    return list(
        {
            *values,
            *(flip_random_bits(rng, centres[0], 3, range(14)) for _ in range(260)),
        }
    )


def test_bk_tree_search_returns_exactly_the_values_within_radius(monkeypatch):
    monkeypatch.setattr(bk_tree, "_VISITS_AT_ONCE", 500)
    values = np.array(clustered_values(random.Random(1)))
    forest = BkForest.grow(values % 3, values)

    actual = [
        pair
        for queries, nodes in forest.search(values % 4, values, radius=4)
        for pair in zip(values[queries].tolist(), forest.nodes[nodes].tolist())
    ]

    value_list = values.tolist()
    expected = [
        (a, b)
        for a in value_list
        for b in value_list
        if a % 4 == b % 3 and hamming_distance(a, b) <= 4
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**9, 10**11])
def test_values_within_radius_share_a_bucket_at_every_corpus_size(fingerprints):
    rng = random.Random(2)
    masks = build_bucket_masks(fingerprints, 4)

    differences = [flip_random_bits(rng, 0, 4) for _ in range(3000)]

    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


@pytest.mark.parametrize("shard_size", [40, 4096])
def test_sharding_a_hot_bucket_preserves_connected_components(
    spark, spread_out, shard_size
):
    values = clustered_values(random.Random(3))

    edges = find_hamming_edges(
        make_df(spark, zip(values), "fingerprint BIGINT"), 4, shard_size
    ).collect()

    expected_edges = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    assert min_node_by_component(values, edges) == min_node_by_component(
        values, expected_edges
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    base = generate_text(1, 300)
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "One  two\x0bthree",
        "one two three",
        "É",
        "é",
        "a\xa0b " * 9,
    ]
    texts = [
        *edge_cases,
        base,
        base.upper(),
        *(replace_words(base, n, n % 3) for n in range(20)),
        generate_text(2, 30_000),
    ]
    fingerprints = list(map(fingerprint, texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = min_node_by_component(range(len(texts)), expected_edges)

    groups = find_near_duplicate_groups(make_corpus(spark, texts))

    assert any(fingerprints[a] != fingerprints[b] for a, b in expected_edges)
    assert_same_rows(
        groups.collect(), [(n, fingerprints[n], components[n]) for n in components]
    )


def test_groups_null_and_duplicate_ids_and_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(n, 50) for n in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (7, first.upper()),
        (9, second),
        (7, second),
    ]
    rows += [(None, third), (None, third)]
    documents = with_clashing_columns(make_df(spark, rows))

    groups = find_near_duplicate_groups(documents).drop("fingerprint").collect()
    deduplicated = drop_near_duplicates(documents).collect()

    assert_same_rows(
        groups, [(doc_id, 7) for doc_id, _ in rows[:6]] + [(None, None)] * 2
    )
    assert_same_rows(
        [(r.doc_id, r.text.lower()) for r in deduplicated],
        [(7, first), (7, second), rows[-1]],
    )
    assert all(map(untouched, deduplicated))


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
