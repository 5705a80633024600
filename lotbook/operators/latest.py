"""Helpers for selecting the latest rows and values per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotbook.functions.sql import struct_of
from lotbook.operators.groups import order_keys_for_sort, join_groups, aggregate_by


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL sort terms ``order``, numbered in ``place``.

    Spark applies the limit to each input partition before the shuffle, so even a hot key
    shuffles only a few rows per partition.
    """
    window = f"PARTITION BY {', '.join(order_keys_for_sort(keys))} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {n}"
    )


def get_latest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the single latest row per group, according to the ``order`` columns."""
    return top_n_per_group(rows, keys, [f"{column} DESC" for column in order], 1).drop(
        "place"
    )


def _get_latest_per_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rows superseded within their input partition. Spark applies this filter map-side."""
    order_desc = ", ".join(f"{column} DESC" for column in order)
    window = f"PARTITION BY {', '.join(order_keys_for_sort(keys))}, _task ORDER BY {order_desc}"
    return (
        rows.selectExpr("*", "spark_partition_id() AS _task")
        .selectExpr("*", f"rank() OVER ({window}) AS _rank")
        .filter("_rank = 1")
        .drop("_task", "_rank")
    )


def get_latest_rows_with_ties(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest rows per group by ``order``, including ties. Scans ``rows`` twice.

    The number of ties is unbounded, so this uses a join rather than ranking in a single task.
    When a group's rows are stored together, very few of its older versions are shuffled.
    """
    max_versions = aggregate_by(rows, keys, _newest=f"max({struct_of(order)})")
    latest_keys = max_versions.selectExpr(*keys, "_newest.*")
    candidates = _get_latest_per_partition(rows, keys, order)
    return join_groups(candidates, latest_keys, [*keys, *order], "left_semi")


def latest_timestamped_value(value: str, timestamp: str) -> str:
    """Return a SQL aggregate for the maximum ``(time, value)`` struct, ignoring null values."""
    return (
        f"max(IF({value} IS NULL, NULL, struct({timestamp} AS time, {value} AS value)))"
    )


def latest_non_null(value: str, timestamp: str) -> str:
    """Return a SQL aggregate for the latest non-null value, breaking ties by greatest value."""
    return f"{latest_timestamped_value(value, timestamp)}.value"
