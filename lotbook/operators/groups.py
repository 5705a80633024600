"""Helpers for aggregating by key and joining the results back to the input rows.

A window processes each group in a single task. An aggregation is partially computed before the
shuffle, and a skewed join can be split, so an aggregation plus a join replaces the window
wherever group size is unbounded.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so that Spark sorts on the most selective key first.

    Spark's sorter stores an eight-byte prefix of the first key with each row pointer, and
    compares full rows only when the prefixes are equal.
    """
    return list(reversed(keys))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return one row per group, with its ``keys`` followed by the named SQL aggregates."""
    agg_exprs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    summary = rows.groupBy(*map(F.expr, order_keys_for_sort(keys))).agg(*agg_exprs)
    return summary.selectExpr(*reversed(summary.columns[: len(keys)]), *aggregates)


def has_multiple_values(value: str) -> str:
    """Return a SQL aggregate that checks for multiple distinct values, counting null as a value."""
    return f"(NOT min({value}) <=> max({value}) OR count({value}) BETWEEN 1 AND count(*) - 1)"


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to group-level data on ``keys``, using null-safe equality to match grouping.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which
    is not true of a side just aggregated by the join keys. A null-safe join hashes the keys
    differently, forcing a separate shuffle on that side so skew join optimization still applies.
    """
    key_aliases = {key: f"_group_{key}" for key in order_keys_for_sort(keys)}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    aliased_groups = groups.toDF(
        *(key_aliases.get(column, column) for column in groups.columns)
    )
    return rows.join(aliased_groups, F.expr(join_condition), how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``groups``, which may contain duplicate keys."""
    return join_groups(rows, groups.selectExpr(*keys).distinct(), keys, "left_semi")


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    """Build a small DataFrame inside the JVM from literal rows and named column ``types``."""
    rows_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    parsed = F.from_json(F.lit(rows_json), f"ARRAY<STRUCT<{fields_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def fill_missing_groups(
    summary: DataFrame, key: str, values: Iterable[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Return a summary row for each of ``values``, filling nulls in the ``zero`` columns with 0."""
    expected_keys = constant_rows(
        summary.sparkSession, ([value] for value in values), **{key: "STRING"}
    )
    all_groups = expected_keys.join(summary, key, "left")
    return all_groups.fillna(0, list(zero)) if zero else all_groups
