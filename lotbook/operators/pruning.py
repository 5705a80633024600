"""Pushdown predicates that let a Parquet scan skip files and pages a join would discard."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.operators.groups import semi_join, aggregate_by

MAX_RANGES = 32

# String prefix lengths for bucketing timestamps by hour and for bucketing random ids.
HOUR_PREFIX_LENGTH = 13
ID_PREFIX_LENGTH = 3


def build_range_predicate(values: DataFrame, column: str, prefix: int) -> Column:
    """Build a predicate on ``column`` covering all ``values`` with at most ``MAX_RANGES`` ranges.

    Values whose string forms share the first ``prefix`` characters fall in the same range. The
    predicate only prunes the scan, so it must be followed by an exact filter or join.
    """
    selected = values.selectExpr(f"{column} AS value")
    data_type = selected.dtypes[0][1]
    prefix_bounds = aggregate_by(
        selected,
        [f"left(string(value), {prefix}) AS prefix"],
        low="min(value)",
        high="max(value)",
    )
    bucket_expr = (
        f"ntile({MAX_RANGES}) OVER (PARTITION BY low IS NULL ORDER BY low) AS number"
    )
    ranges = aggregate_by(
        prefix_bounds.selectExpr("*", bucket_expr),
        ["low IS NULL AS is_null", "number"],
        low="string(min(low))",
        high="string(max(high))",
    )
    conditions = (
        (
            F.isnull(column)
            if is_null
            else F.col(column).between(
                F.lit(low).cast(data_type), F.lit(high).cast(data_type)
            )
        )
        for is_null, _, low, high in sorted(ranges.collect())
    )
    return reduce(or_, conditions, F.lit(False))


def semi_join_with_time_pruning(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Run a ``semi_join`` optimized for wide rows stored in ``time_column`` order.

    A first pass reads only the keys and timestamps to find the hours that contain matching rows.
    The remaining columns are then read only for those hours.
    """
    key_timestamps = rows.selectExpr(*keys, time_column).distinct()
    time_predicate = build_range_predicate(
        semi_join(key_timestamps, groups, keys), time_column, HOUR_PREFIX_LENGTH
    )
    return semi_join(rows.filter(time_predicate), groups, keys)
