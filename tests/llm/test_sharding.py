"""Tests for k-d tree sharding: balance, locality and edge cases."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotbook.llm.sharding import assign_shards
from tests.llm.corpora import make_df, get_physical_plan, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, year DOUBLE"


def shard_bytes(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_balance_bytes_despite_source_and_text_skew(spark, spread_out):
    rng = random.Random(1)
    texts = [f"{n} {'é' * rng.randint(0, 150)}" for n in range(1400)] + [
        "copied " * 20
    ] * 700
    texts += ["a small group"] * 5
    rows = [
        (n, text, rng.choice("hhhabc"), rng.random()) for n, text in enumerate(texts)
    ]

    sharded_df = assign_shards(
        make_df(spark, rows, DOCUMENTS_SCHEMA), ["source", "year"], shards=5
    )

    actual = sharded_df.orderBy("doc_id").collect()
    sizes = shard_bytes(actual)
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(
        row.size for row in actual
    )
    assert len({row.shard for row in actual[-5:]}) == 1
    encoded = [text.encode() for text in texts]
    assert [row[1:3] for row in actual] == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    large_rows = [(0, "x" * 74, "a", 0.0), (1, "y" * 74, "b", 0.0)]
    small_rows = [(n, f"{n:02}", "ab"[n % 2], float(n // 2)) for n in range(2, 12)]

    def collect_assignments(num_partitions):
        documents = make_df(
            spark, large_rows + small_rows, DOCUMENTS_SCHEMA, num_partitions
        )
        sharded_df = assign_shards(documents, ["year", "source"], target_bytes=90)
        return sharded_df.orderBy("doc_id").collect()

    actual = collect_assignments(1)

    assert {actual[0].shard, actual[1].shard} == {0, 1}
    assert {tuple({row.shard for row in actual[start::2]}) for start in (2, 3)} == {
        (2,),
        (3,),
    }
    assert collect_assignments(3) == actual


def test_edge_case_rows_get_slots_and_extra_shards_stay_empty(spark):
    rows = [
        (None, None, None, None),
        (None, "", "a", float("nan")),
        (1, "same", "a", float("inf")),
    ]
    rows += [rows[-1], (2, "x" * 300_000, None, 1.0)]
    documents = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))

    actual = assign_shards(
        documents, ["source", "year", F.col("keys")], shards=6
    ).collect()

    assert set(shard_bytes(actual)) < set(range(6))
    assert sorted(row.size for row in actual) == [16, 16, 20, 20, 300_016]


def test_handles_empty_input_and_rejects_conflicting_size_options(spark):
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)

    assert assign_shards(empty_df, ["source", "year"], shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty_df, ["source"], shards=4, target_bytes=100)
