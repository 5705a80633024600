"""Shards of near-equal bytes that keep documents with similar metadata together: a k-d tree.

Every document becomes a point with one 62-bit key per dimension: its coordinate in the high bits
and a hash in the low bits, so that a cut can pass through a value that many documents share. The
tree grows a level at a time. Each node is cut along its widest dimension at the median weighted
by bytes, which is found by narrowing histograms. Only DataFrame functions touch the rows, and no
step sorts or shuffles them by node.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotbook.llm.corpus import nested_literal, digest
from lotbook.llm.ranking import with_rank
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16

_COORDINATE_BITS, _HASH_BITS = 20, 42
_BINS = 2048
# As shares of a shard: how far a cut may miss its median, and how much may be tied to one point.
_SPLIT_TOLERANCE = 0.001
_MAX_GROUP_FRACTION = 0.05


class _SplitSearch(NamedTuple):
    """The keys of one dimension among which a node's cut lies, after ``wanted`` of their bytes."""

    dimension: int
    low: int
    high: int
    wanted: int


class _Split(NamedTuple):
    """Keys above ``last_left`` move to the node ``right``. A node is named by its first shard."""

    dimension: int
    last_left: int
    right: int


def _lookup_by_node(entries: dict[int, tuple], fields: Sequence[str]) -> Column:
    """The entry of each row's ``node``, or null. There is at most one entry per shard."""
    listed = [
        dict(zip(fields, entries[node])) if node in entries else None
        for node in range(max(entries, default=-1) + 1)
    ]
    members = ", ".join(f"`{field}`: BIGINT" for field in fields)
    return F.get(
        nested_literal(listed, f"ARRAY<STRUCT<{members}>>"), F.col("node").cast("int")
    )


def _to_coordinate(documents: DataFrame, dimension: Column) -> Column:
    """A dimension as a finite number, or null. Other values than numbers are placed by a hash."""
    if not isinstance(documents.select(dimension).schema[0].dataType, NumericType):
        return F.xxhash64(dimension).cast("double")
    value = dimension.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _build_points(rows: DataFrame, totals: Row, shard_bytes: float) -> DataFrame:
    """The rows with their ``keys``. Equal texts share one point unless it would be too heavy."""
    heaviest = max(totals.largest or 0, _MAX_GROUP_FRACTION * shard_bytes)
    groups = aggregate_by(
        rows,
        ["text_digest"],
        copies="count(*)",
        weight="sum(size)",
        shared="min(position)",
    ).filter((F.col("copies") > 1) & (F.col("weight") <= heaviest))
    position = F.coalesce("shared", "position")
    spread = F.xxhash64("text_digest", F.when(F.isnull("shared"), F.col("doc_id")))

    def key(dimension: int, low: float | None, high: float | None) -> Column:
        scale = ((1 << _COORDINATE_BITS) - 1) / (high - low) if low != high else 0.0
        coordinate = F.coalesce(
            F.round((position[dimension] - F.lit(low)) * scale), F.lit(0)
        )
        high_bits = F.shiftleft(coordinate.cast("long"), _HASH_BITS)
        return high_bits + F.shiftrightunsigned(spread, 64 - _HASH_BITS)

    keys = (key(n, *extent) for n, extent in enumerate(zip(totals.lows, totals.highs)))
    return join_groups(rows, groups, ["text_digest"]).select(
        "doc_id", "size", "text_crc32", F.array(*keys).alias("keys")
    )


def _min_max_aggregates(values: str, dimensions: int) -> list[Column]:
    return [
        F.array(*(extreme(F.col(values)[n]) for n in range(dimensions))).alias(name)
        for name, extreme in (("lows", F.min), ("highs", F.max))
    ]


def _find_widest_dimensions(
    points: DataFrame, dimensions: int, leaves: dict[int, int]
) -> dict[int, _SplitSearch]:
    """Where to look for the cut of each node that has rows and is to have several ``leaves``."""
    nodes = points.groupBy("node").agg(
        F.sum("size"), *_min_max_aggregates("keys", dimensions)
    )
    searches = {}
    for node, weight, lows, highs in nodes.collect():
        if leaves[node] > 1:
            widths = [
                (high >> _HASH_BITS) - (low >> _HASH_BITS)
                for low, high in zip(lows, highs)
            ]
            widest = widths.index(max(widths))
            wanted = weight * (leaves[node] // 2) // leaves[node]
            searches[node] = _SplitSearch(widest, lows[widest], highs[widest], wanted)
    return searches


def _find_median_bins(
    points: DataFrame, searches: dict[int, _SplitSearch]
) -> list[Row]:
    """For each search, the bin of its keys in which the wanted bytes are reached."""
    bins = (
        points.withColumn("search", _lookup_by_node(searches, _SplitSearch._fields))
        .selectExpr("node", "size", "search.*", "keys[search.dimension] AS key")
        .filter("key BETWEEN low AND high")
        .groupBy(
            "node",
            "wanted",
            F.expr(f"(key - low) DIV ((high - low) DIV {_BINS} + 1) AS bin"),
        )
        .agg(
            F.sum("size").alias("weight"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    before = F.sum("weight").over(Window.partitionBy("node").orderBy("bin")) - F.col(
        "weight"
    )
    return (
        bins.select(
            "node", "low", "high", "weight", (F.col("wanted") - before).alias("missing")
        )
        .filter("missing >= 0 AND missing < weight")
        .collect()
    )


def _find_weighted_medians(
    points: DataFrame, searches: dict[int, _SplitSearch], tolerance: float
) -> dict[int, int]:
    """The last key on the left of each cut, to within one point or ``tolerance`` bytes."""
    medians = {}
    while searches:
        narrowed = {}
        for node, low, high, weight, missing in _find_median_bins(points, searches):
            if low == high or weight <= tolerance:
                medians[node] = high if 2 * missing >= weight else low - 1
            else:
                narrowed[node] = _SplitSearch(
                    searches[node].dimension, low, high, missing
                )
        searches = narrowed
    return medians


def _assign_leaves(
    points: DataFrame, dimensions: int, shards: int, tolerance: float
) -> DataFrame:
    """Grow the tree, and add to every point the leaf that it ends in as ``node``."""
    points = points.withColumn("node", F.lit(0))
    leaves = {0: shards}
    while max(leaves.values()) > 1 and (
        searches := _find_widest_dimensions(points, dimensions, leaves)
    ):
        cuts = {}
        for node, median in _find_weighted_medians(points, searches, tolerance).items():
            left = leaves[node] // 2
            cuts[node] = _Split(searches[node].dimension, median, node + left)
            leaves[node + left], leaves[node] = leaves[node] - left, left
        moved = "int(IF(keys[cut.dimension] > cut.last_left, cut.right, node))"
        points = points.withColumn("cut", _lookup_by_node(cuts, _Split._fields))
        # As a generator the step is computed once; a projection would be copied into the next.
        points = points.withColumn("node", F.explode(F.array(F.expr(moved)))).drop(
            "cut"
        )
    return points


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Each row's ``doc_id``, ``size`` and ``text_crc32``, with its ``shard`` and ``slot``.

    Give either the number of ``shards`` or the ``target_bytes`` of one. A document's size is its
    UTF-8 bytes plus 16. A node with an odd number of shards is cut in their proportion. Widths
    are relative to the whole table's, and on a tie the earlier of the ``dimensions`` is cut. Slots
    count from 0 without gaps, in a shuffled but repeatable order.

    Equal texts stay in one shard, unless together they outweigh both the largest document and a
    twentieth of a shard. A null text is empty. A null category is a value of its own, and a null
    or infinite number counts as the least. Rows equal in id and text, null ids included, each get
    a slot. With too few rows some shards stay empty. Other columns are ignored.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target_bytes"
        )
    if not dimensions:
        raise ValueError("give at least one dimension")
    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    columns = [F.col(name) if isinstance(name, str) else name for name in dimensions]
    measured = documents.select(
        "doc_id",
        (F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32("text").alias("text_crc32"),
        digest("text").alias("text_digest"),
        F.array(*(_to_coordinate(documents, column) for column in columns)).alias(
            "position"
        ),
    )
    rows = materialize(measured, "measures")
    totals = rows.agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        F.max("size").alias("largest"),
        *_min_max_aggregates("position", len(columns)),
    ).first()
    shards = shards or max(1, ceil(totals.bytes / target_bytes))
    shard_bytes = totals.bytes / shards

    points = materialize(_build_points(rows, totals, shard_bytes), "points")
    leaves = _assign_leaves(
        points, len(columns), shards, _SPLIT_TOLERANCE * shard_bytes
    )
    placed = leaves.selectExpr("doc_id", "size", "text_crc32", "node AS shard")
    ranked = with_rank(
        placed, "shard", F.lit(totals.rows / shards), ["doc_id", "text_crc32"]
    )
    return ranked.withColumnRenamed("rank", "slot")
