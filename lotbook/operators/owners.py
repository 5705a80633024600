"""Run several transformations on one shuffle by partitioning on an owner key, such as an account.

Spark compresses shuffle data in small blocks. Rows partitioned by a fine-grained key share little
with adjacent rows, so their ids compress poorly in every shuffle. Sorting and partitioning by
owner cuts the shuffle to a fraction of that size, and aggregations and windows whose keys include
the owner need no further shuffle.

The number of rows per owner is unbounded, so rows are counted first and owners too large for one
task are routed to a fallback plan that Spark can split. Both plans produce the same rows. The
count also determines how many tasks are needed to sort the repartitioned rows in memory.
"""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.operators.groups import order_keys_for_sort, aggregate_by
from lotbook.session import shuffle_partitions

# Upper bound on the target row count per task. A task sorts its rows several times, and once they
# no longer fit in memory, every sort spills to disk.
ROWS_PER_TASK = 200_000

# An owner is skewed if its row count exceeds both this value and the target row count per task.
MIN_CROWD = 2_000

# Maximum number of groups or owners in an IN filter. Above it, all rows use the fallback plan.
MAX_NAMED = 10_000

_ALL, _SHARED = 0, -1

type Work = Callable[[DataFrame], DataFrame]


def within(owner: str, keys: Sequence[str], order: Sequence[str] = ()) -> str:
    """Build a SQL window clause for owner-partitioned rows that sorts by the owner first."""
    partition_by = ", ".join(dict.fromkeys([owner, *order_keys_for_sort(keys)]))
    return f"OVER (PARTITION BY {partition_by} {'ORDER BY' if order else ''} {', '.join(order)})"


def _hash_columns(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _hash_is_in(columns: Sequence[str], hashes: Collection[int]) -> Column:
    in_list = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
    return F.expr(f"{_hash_columns(columns)} IN ({in_list})" if hashes else "false")


def presort_for_shuffle(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort each partition by ``order`` to improve compression in the next shuffle."""
    # Spark optimizes away a sort followed by a shuffle unless there is a generator between them.
    return rows.sortWithinPartitions(*order).withColumn(
        order[0], F.explode(F.array(order[0]))
    )


def _repartition_by_keys(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition up to ``count`` rows by ``keys``, raising the partition count if needed."""
    num_partitions = math.ceil(count / ROWS_PER_TASK)
    if num_partitions > shuffle_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *keys)
    # Spark coalesces small partitions only when no partition count is specified.
    return rows.repartition(*keys)


def _find_skewed_and_shared_keys(
    census: DataFrame, owner: Sequence[str], group: Sequence[str]
) -> tuple[int, list[dict[int, int]], list[int]]:
    """Return the total row count, the skewed keys for each ``owner`` prefix, and the shared groups.

    Skewed keys map key hashes to row counts. Shared groups span multiple owners and are hashed too.
    """
    depths = range(1, len(owner) + 1)
    hash_exprs = {depth: _hash_columns(owner[:depth]) for depth in depths}
    if group:
        partial_counts = aggregate_by(
            census,
            [f"{_hash_columns(group)} AS digest"],
            n="count(*)",
            highest=f"max({hash_exprs[1]})",
            **{
                f"lowest_{depth}": f"min({hash_expr})"
                for depth, hash_expr in hash_exprs.items()
            },
        )
        hash_exprs = {depth: f"lowest_{depth}" for depth in depths}
        hash_exprs[_SHARED] = "IF(lowest_1 < highest, digest, NULL)"
    else:
        partial_counts = census.selectExpr(*owner, "1L AS n")
    entries = [
        f"{kind}, {hash_expr}" for kind, hash_expr in {_ALL: "0L", **hash_exprs}.items()
    ]
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (kind, digest)"
    counts = aggregate_by(
        partial_counts.selectExpr(stack_expr, "n").dropna(),
        ["kind", "digest"],
        n="sum(n)",
    )
    key_stats = (
        counts.filter(f"kind = {_SHARED} OR n > {MIN_CROWD}")
        .orderBy(F.col("kind") != _SHARED, F.desc("n"))
        .limit(2 * MAX_NAMED)
        .collect()
    )
    total_rows = sum(n for kind, _, n in key_stats if kind == _ALL)
    skew_threshold = min(
        total_rows / shuffle_partitions(census.sparkSession), ROWS_PER_TASK
    )
    skewed_by_depth = [
        {h: n for kind, h, n in key_stats if kind == depth and n > skew_threshold}
        for depth in depths
    ]
    return (
        total_rows,
        skewed_by_depth,
        [key_hash for kind, key_hash, _ in key_stats if kind == _SHARED],
    )


def apply_per_owner(
    rows: DataFrame,
    owner: Sequence[str],
    transform: Work,
    fallback: Work | None = None,
    *,
    order: Sequence[str] = (),
    group: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to owners that fit in one task and ``fallback`` to the rest, then union.

    ``transform`` receives rows partitioned by the first ``owner`` column, so it can use ``within``
    windows. Skewed owners are split by the remaining ``owner`` columns, which must then be part of
    every key. Rows that are still skewed go unchanged to ``fallback`` (default: ``transform``).

    ``order`` clusters similar rows within an owner. ``group`` is a key that excludes the owner but
    must not be split across partitions: owners that share one of its values also use ``fallback``.
    ``census`` is a cheaper source of the ``owner`` and ``group`` columns, covering all of ``rows``.
    """
    census = rows if census is None else census
    fallback = fallback or transform
    row_count, skewed_by_depth, shared_hashes = _find_skewed_and_shared_keys(
        census, owner, group
    )
    if 0 < len(shared_hashes) <= MAX_NAMED:
        owner_hashes = (
            census.filter(_hash_is_in(group, shared_hashes))
            .selectExpr(_hash_columns(owner[:1]))
            .distinct()
        )
        shared_hashes = [
            key_hash for (key_hash,) in owner_hashes.limit(MAX_NAMED + 1).collect()
        ]
    if len(shared_hashes) > MAX_NAMED:
        return fallback(rows)

    has_shared_group = _hash_is_in(owner[:1], shared_hashes)
    is_remaining = F.lit(True)
    result = None
    for depth, skewed_counts in enumerate(skewed_by_depth, 1):
        is_skewed = _hash_is_in(owner[:depth], skewed_counts)
        non_skewed = rows.filter(is_remaining & ~is_skewed & ~has_shared_group)
        transformed = transform(
            _repartition_by_keys(
                presort_for_shuffle(non_skewed, [*owner, *order]),
                owner[:depth],
                row_count,
            )
        )
        is_remaining = is_remaining & is_skewed
        result = transformed if result is None else result.unionByName(transformed)
        if not skewed_counts:
            break
        row_count = sum(skewed_counts.values())
    if all(skewed_by_depth) or shared_hashes:
        return result.unionByName(
            fallback(rows.filter(is_remaining | has_shared_group))
        )
    return result
