"""Detect near-duplicate documents with SimHash fingerprints and BK-trees.

A single tree over the whole corpus would prune poorly, because unrelated fingerprints are all
about 32 bits apart. Instead, fingerprints are split into blocks, as in Manku et al., "Detecting
Near-Duplicates for Web Crawling" (2007): fingerprints within the Hamming radius differ in at most
``radius`` blocks, so they share a bucket for at least one combination of blocks. Buckets are
partitioned into shards of bounded size. Each shard's trees are built once and sent to every shard
with members of the same buckets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotbook.llm.batches import Batches, Columns, annotate_documents, map_batches
from lotbook.llm.bk_tree import BkForest
from lotbook.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    deduplicate_by_key,
    document_key_columns,
)
from lotbook.llm.union_find import EDGE_SCHEMA, DisjointSets, find_roots
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SHARD_SIZE = 4096

_SEED = 42
_BITS = 64
_TARGET_BUCKET_SIZE = 64


def _compute_simhash(text: str, shingle_words: int) -> int:
    # On bytes, ``lower`` affects only A-Z and ``split`` recognizes only ASCII whitespace.
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def with_fingerprint(
    documents_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in over half of the word shingles' XXH64 hashes.

    A text with too few words is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> Columns:
        return [[_compute_simhash(text, shingle_words) for text in texts]]

    return annotate_documents(documents_df, compute_fingerprints, "fingerprint BIGINT")


def build_bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two values within ``radius`` bits match under at least one.

    More blocks produce more and wider masks. The block count is chosen to keep the average bucket
    small.
    """
    num_blocks = radius + 1
    while num_blocks < 2 * radius and num_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        _BITS * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(shards: Batches) -> Iterator[Columns]:
    for batch in shards:
        for family, shard, members in zip(*batch.columns):
            buckets, fingerprints = (
                column.to_numpy() for column in members.values.flatten()
            )
            forest = BkForest.grow(buckets, fingerprints)._asdict()
            yield [family.as_py()], [shard.as_py()], [buckets], [fingerprints], [forest]


def _search_bk_trees(searches: Batches, radius: int) -> Iterator[Columns]:
    for batch in searches:
        for buckets, fingerprints, trees in zip(*batch.columns):
            forest = BkForest(*(array.values.to_numpy() for array in trees.values()))
            queries = fingerprints.values.to_numpy()
            components = DisjointSets(np.concatenate([queries, forest.nodes]))
            for query, node in forest.search(
                buckets.values.to_numpy(), queries, radius
            ):
                components.unite(query, len(queries) + node)
            yield components.links()


def _build_shard_trees(
    fingerprints_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per shard, containing its members and BK-trees.

    Each bucket maps to one group of shards, identified by ``family``. A group has a single shard
    unless a hot bucket pushes it over ``shard_size``.
    """
    num_fingerprints = fingerprints_df.count()
    masks = build_bucket_masks(num_fingerprints, radius)
    num_families = max(1, ceil(2 * num_fingerprints * len(masks) / shard_size))
    bucket_exprs = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    members_df = fingerprints_df.selectExpr(
        f"explode(array({bucket_exprs})) AS bucket", "fingerprint"
    )
    members_df = members_df.withColumn("family", F.pmod("bucket", F.lit(num_families)))
    shard_counts_df = aggregate_by(
        members_df, ["family"], shards=f"ceil(count(*) / {shard_size})"
    )
    shards_df = aggregate_by(
        join_groups(members_df, shard_counts_df.filter("shards > 1"), ["family"]),
        ["family", "pmod(xxhash64(fingerprint), coalesce(shards, 1)) AS shard"],
        members="collect_list(struct(bucket, fingerprint))",
    )
    forest_ddl = ", ".join(f"{field}: ARRAY<BIGINT>" for field in BkForest._fields)
    schema = (
        "family BIGINT, shard BIGINT, buckets ARRAY<BIGINT>, fingerprints ARRAY<BIGINT>, "
        f"trees STRUCT<{forest_ddl}>"
    )
    return materialize(map_batches(shards_df, _build_bk_trees, schema), "trees")


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values within Hamming distance ``radius``.

    Each search emits a spanning forest of its matches rather than every matching pair. The trees
    are materialized so Spark knows their size: it broadcasts them if they fit the broadcast
    threshold, and otherwise shuffles each tree to the shards that need it.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    shards_df = _build_shard_trees(fingerprints_df, radius, shard_size)
    trees_df = shards_df.selectExpr("family", "shard AS searched", "trees")
    searches_df = (
        shards_df.drop("trees")
        .join(trees_df, "family")
        .filter("searched <= shard")
        .repartition("family", "shard", "searched")
        .select("buckets", "fingerprints", "trees")
    )
    return map_batches(
        searches_df, partial(_search_bk_trees, radius=radius), EDGE_SCHEMA
    )


def _with_representatives(
    documents_df: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's document key and fingerprint, with its group's minimum key as ``leader``."""
    texts_df = documents_df.select("doc_id", "text", *document_key_columns())
    fingerprints_df = materialize(
        with_fingerprint(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    distinct_df = materialize(
        aggregate_by(
            fingerprints_df,
            ["fingerprint"],
            first=f"min(struct({', '.join(DOCUMENT_KEY)}))",
        ),
        "distinct",
    )
    roots_df = find_roots(find_hamming_edges(distinct_df, radius, shard_size))
    components_df = distinct_df.join(
        roots_df, F.expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    representatives_df = join_groups(
        components_df,
        aggregate_by(components_df, ["root"], leader="min(first)"),
        ["root"],
    )
    return join_groups(
        fingerprints_df,
        representatives_df.select("fingerprint", "leader"),
        ["fingerprint"],
    )


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group as ``component_id``.

    Fingerprints match if their Hamming distance is at most ``radius``. Each group is a connected
    component, identified by its minimum id. No match is missed, regardless of ``shard_size``.

    Texts are not truncated. Null and blank texts have fingerprint 0, which is matched like any
    other. Duplicate rows are preserved. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    return _with_representatives(
        documents_df, shingle_words, radius, shard_size
    ).selectExpr(
        "doc_id",
        "fingerprint",
        f"nullif(leader.sort_id, {NULL_ID_SENTINEL}) AS component_id",
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by the text hash.
    """
    grouped_df = _with_representatives(documents_df, shingle_words, radius, shard_size)
    duplicates_df = (
        grouped_df.filter(F.struct(*DOCUMENT_KEY) != F.col("leader"))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    deduped_df = deduplicate_by_key(documents_df).join(
        materialize(duplicates_df, "copies"), list(DOCUMENT_KEY), "left_anti"
    )
    return deduped_df.select("document.*")
