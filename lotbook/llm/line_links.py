"""Find edges between distinct near-duplicate lines without enumerating all pairs in an LSH bucket.

1. Assign lines to buckets by band key. Drop singleton buckets, which are the vast majority.
2. Verify each line against its bucket's most central line, the pivot. This resolves a
   near-duplicate cluster of any size in linear time.
3. Lines that do not match the pivot may still match each other. Skewed buckets with many such
   lines get a new pivot, so a second large cluster in the bucket is resolved just as cheaply.
4. Compare the remaining lines in bounded-size tiles, each emitting a spanning forest of its matches.
   By the triangle inequality for Jaccard distance, a matched and an unmatched line only need to be
   compared if their distances to the pivot differ by no more than the threshold allows.

Every pair that shares a band and meets the threshold ends up in the same connected component.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import run_offsets, concat_ranges, find_runs
from lotbook.llm.batches import Batches, Columns, decode_texts, map_batches, iter_slices
from lotbook.llm.corpus import BULK_WRITE_OPTIONS
from lotbook.llm.minhash import LineSimilarity
from lotbook.llm.union_find import EDGE_SCHEMA, DisjointSets
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize

TILE_SIDE_CHARS = 1 << 19

_MAX_BUFFERED_KEYS = 1 << 19
# Overhead added to each line's length, which also bounds the number of short lines per tile.
_LINE_CHARS = 512
# A bucket gets a new pivot if its unmatched lines fill more tile sides than this. The threshold
# doubles each pass, so lines that match no pivot cost far less in extra passes than in tiles.
_SKEW_THRESHOLD_SIDES = 8
_EPSILON = 1e-9


def _partition_entries(keys: np.ndarray, line_ids: np.ndarray, routes: int) -> Columns:
    """Hash-partition entries into one row per route, salting hot keys without hiding collisions.

    The first two entries of a key stay unsalted, which is enough to detect the collision. The rest
    are salted only if there are at least two, so they still collide in their new partition.
    """
    order = np.argsort(keys)
    keys, line_ids = keys[order], line_ids[order]
    _, sizes = find_runs(keys)
    is_salted = (concat_ranges(0, sizes) >= 2) & (sizes.repeat(sizes) >= 4)
    salt = hash((int(line_ids.min()),)) % routes
    route = ((keys % routes + is_salted * salt) % routes).astype(
        np.min_scalar_type(routes)
    )
    order = np.argsort(route, kind="stable")
    starts, sizes = find_runs(route[order])
    list_columns = (
        pa.ListArray.from_arrays(run_offsets(sizes), values[order])
        for values in (keys, line_ids)
    )
    return route[order][starts], *list_columns


def _generate_band_entries(
    lines: Batches, similarity: LineSimilarity, routes: int
) -> Iterator[Columns]:
    keys, line_ids = [], []
    for batch in lines:
        for rows in iter_slices(batch["line"]):
            keys.append(similarity.band_keys(decode_texts(batch["line"][rows])).ravel())
            line_ids.append(batch["line_id"][rows].to_numpy().repeat(similarity.bands))
            if sum(map(len, keys)) >= _MAX_BUFFERED_KEYS:
                yield _partition_entries(
                    np.concatenate(keys), np.concatenate(line_ids), routes
                )
                keys, line_ids = [], []
    if keys:
        yield _partition_entries(np.concatenate(keys), np.concatenate(line_ids), routes)


def _filter_colliding_entries(route: pa.Table) -> pa.Table:
    keys, line_ids = (
        route[name].combine_chunks().flatten().to_numpy() for name in ("keys", "ids")
    )
    order = np.argsort(keys)
    _, sizes = find_runs(keys[order])
    collision_indices = order[sizes.repeat(sizes) > 1]
    return pa.table(
        {"bucket": keys[collision_indices], "line_id": line_ids[collision_indices]}
    )


def _assign_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return lines that share a band key with another line, with those keys in ``buckets``."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routes = max(
        4 * num_partitions, ceil(lines.count() * similarity.bands / _MAX_BUFFERED_KEYS)
    )
    entries = map_batches(
        lines.select("line_id", "line"),
        partial(_generate_band_entries, similarity=similarity, routes=routes),
        "route BIGINT, keys ARRAY<BIGINT>, ids ARRAY<BIGINT>",
    )
    collisions = entries.groupBy("route").applyInArrow(
        _filter_colliding_entries, "bucket BIGINT, line_id BIGINT"
    )
    buckets = materialize(
        aggregate_by(collisions, ["line_id"], buckets="collect_list(bucket)"), "buckets"
    )
    bucketed = lines.select("line_id", "line", "copies").join(buckets, "line_id")
    return materialize(bucketed, "bucketed-lines", **BULK_WRITE_OPTIONS)


def _verify_pairs(pairs: Batches, similarity: LineSimilarity) -> Iterator[Columns]:
    for batch in pairs:
        for rows in iter_slices(batch["line"], batch["pivot_line"]):
            *passthrough_columns, lines, pivots = batch[rows].columns
            yield *passthrough_columns, similarity.of_pairs(
                decode_texts(lines), decode_texts(pivots)
            )


def _compare_with_pivots(bucketed: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line-pivot pair with its ``buckets``, ``jaccard`` score and ``matches`` flag."""
    members = bucketed.selectExpr(
        "explode(buckets) AS bucket",
        "struct(size(buckets), copies, line_id) AS standing",
    )
    pivots = aggregate_by(members, ["bucket"], pivot_id="max(standing).line_id")
    pairs = aggregate_by(
        join_groups(members, pivots, ["bucket"], "inner").filter(
            "standing.line_id <> pivot_id"
        ),
        ["standing.line_id AS line_id", "pivot_id"],
        buckets="collect_list(bucket)",
    )
    pairs_with_text = (
        pairs.join(bucketed.select("line_id", "line"), "line_id")
        .join(
            bucketed.selectExpr("line_id AS pivot_id", "line AS pivot_line"), "pivot_id"
        )
        .select(
            "line_id", "pivot_id", "buckets", F.length("line"), "line", "pivot_line"
        )
    )
    schema = "line_id BIGINT, pivot_id BIGINT, buckets ARRAY<BIGINT>, chars INT, jaccard DOUBLE"
    verified = map_batches(
        pairs_with_text, partial(_verify_pairs, similarity=similarity), schema
    )
    is_match = F.col("jaccard") >= similarity.threshold
    return materialize(verified.withColumn("matches", is_match), "pivot-matches")


def _get_unresolved_members(
    verified: DataFrame, tile_side_chars: int, skew_threshold: int
) -> tuple[DataFrame, bool]:
    """Return the members of buckets with unmatched lines, and whether any bucket is skewed.

    ``is_crowded`` flags skewed buckets. ``share`` is the fraction of a tile side a member fills.
    """
    members = verified.selectExpr(
        "explode(buckets) AS bucket",
        "line_id",
        "jaccard",
        "matches",
        f"least(1D, (chars + {_LINE_CHARS}) / {tile_side_chars}) AS share",
    )
    bucket_stats = aggregate_by(
        members,
        ["bucket"],
        members="count(*)",
        best_miss="max(IF(matches, NULL, jaccard))",
        worst_match="min(IF(matches, jaccard, NULL))",
        is_crowded=f"sum(IF(matches, 0, share)) > {skew_threshold}",
    )
    bucket_stats = materialize(
        bucket_stats.filter("best_miss IS NOT NULL AND members > 1"), "open-buckets"
    )
    has_skewed_buckets = not bucket_stats.filter("is_crowded").isEmpty()
    return join_groups(members, bucket_stats, ["bucket"], "inner"), has_skewed_buckets


def _tiles(
    unsettled: DataFrame, bucketed: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return one row per tile: a block of unmatched lines and a same-bucket block to compare it to.

    Skewed buckets only compare unmatched lines to matched ones; the next pivot pass covers the rest.
    """
    max_distance = f"{1 - similarity.threshold + _EPSILON}D"
    members = unsettled.filter(
        f"IF(matches, jaccard - best_miss <= {max_distance},"
        f" NOT is_crowded OR worst_match - jaccard <= {max_distance})"
    )
    tile_plan = aggregate_by(
        members,
        ["bucket", "is_crowded"],
        meeting="count(*)",
        open_parts="ceil(sum(IF(matches, 0, share)))",
        matched_parts="ceil(sum(IF(matches, share, 0)))",
    ).filter("open_parts > 0 AND meeting > 1 AND (matched_parts > 0 OR NOT is_crowded)")
    # Materialize the plan so its size is known; a small plan joins without shuffling by bucket.
    tile_plan = materialize(tile_plan.drop("is_crowded"), "tile-plan")
    tile_assignments = (
        join_groups(members, tile_plan, ["bucket"], "inner")
        .selectExpr(
            "bucket",
            "line_id",
            "IF(matches, open_parts + pmod(xxhash64(line_id), matched_parts),"
            " pmod(xxhash64(line_id), open_parts)) AS part",
            "explode(IF(matches, sequence(0, open_parts - 1),"
            " sequence(IF(is_crowded, open_parts, 0), open_parts + matched_parts - 1))) AS other",
        )
        .join(bucketed.select("line_id", "line"), "line_id")
    )
    return aggregate_by(
        tile_assignments,
        ["least(part, other) AS low", "greatest(part, other) AS high", "bucket"],
        members="collect_list(struct(line_id, line, part <= other, part >= other))",
    ).select("members")


def _search_tiles(tiles: Batches, similarity: LineSimilarity) -> Iterator[Columns]:
    for batch in tiles:
        line_ids, lines, *side_masks = batch["members"].flatten().flatten()
        side_masks = [mask.to_numpy(zero_copy_only=False) for mask in side_masks]
        components = DisjointSets(line_ids.to_numpy())
        for start, end in pairwise(
            run_offsets(batch["members"].value_lengths()).tolist()
        ):
            shingle_sets = similarity.shingle_sets(decode_texts(lines[start:end]))
            left, right = (np.flatnonzero(mask[start:end]) for mask in side_masks)
            left, right = similarity.matches_between(shingle_sets, left, right)
            components.unite(start + left, start + right)
        yield components.links()


def _get_skewed_bucket_lines(unsettled: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Return lines that did not match the pivot of a skewed bucket, with only those ``buckets``."""
    unmatched = unsettled.filter("is_crowded AND NOT matches")
    buckets = aggregate_by(unmatched, ["line_id"], buckets="collect_list(bucket)")
    return materialize(
        bucketed.drop("buckets").join(buckets, "line_id"),
        "crowds",
        **BULK_WRITE_OPTIONS,
    )


def find_similar_line_links(
    lines: DataFrame, similarity: LineSimilarity, tile_side_chars: int = TILE_SIDE_CHARS
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges between near-duplicate lines.

    ``lines`` must be a materialized table with ``line_id``, ``line`` and ``copies`` columns.
    """
    bucketed = _assign_lsh_buckets(lines, similarity)
    skew_threshold = _SKEW_THRESHOLD_SIDES
    edges = []
    while True:
        verified = _compare_with_pivots(bucketed, similarity)
        unsettled, has_skewed_buckets = _get_unresolved_members(
            verified, tile_side_chars, skew_threshold
        )
        tiles = _tiles(unsettled, bucketed, similarity)
        edges += [
            verified.filter("matches").selectExpr(
                "line_id AS node", "pivot_id AS parent"
            ),
            map_batches(
                tiles, partial(_search_tiles, similarity=similarity), EDGE_SCHEMA
            ),
        ]
        if not has_skewed_buckets:
            return reduce(DataFrame.union, edges)
        bucketed = _get_skewed_bucket_lines(unsettled, bucketed)
        skew_threshold = 2 * skew_threshold
