"""Lag, lead and running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.sql import struct_of
from lotbook.operators.groups import order_keys_for_sort, join_groups, aggregate_by
from lotbook.sources.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL window clause. Use it directly only when group size is bounded."""
    partition_by = ", ".join(order_keys_for_sort(keys))
    return f"OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order)} {frame})"


def running_sum(value: str, keys: Sequence[str], order: Sequence[str]) -> str:
    """Return SQL for the sum of ``value`` through the current row, for groups of bounded size."""
    return f"sum({value}) {over(keys, order, _FRAME_THROUGH_CURRENT_ROW)}"


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add ``prev`` and ``next`` structs with the ``values`` of adjacent rows in the group, or null.

    ``order`` must start with a timestamp and be unique within a group. Lag and lead are first
    computed within hourly buckets. Only the first and last row of each bucket then enter the
    cross-bucket window, so its size is bounded by the number of hours the group spans.
    """
    values_struct = struct_of(values)
    hourly_window = over([*keys, "_hour"], order)
    boundary_window = over([*keys, "_inner_hour"], order)
    return (
        rows.selectExpr("*", f"unix_seconds({order[0]}) DIV 3600 AS _hour")
        .selectExpr(
            "*",
            f"lag({values_struct}) {hourly_window} AS _prev",
            f"lead({values_struct}) {hourly_window} AS _next",
        )
        .selectExpr(
            "*", "IF(_prev IS NULL OR _next IS NULL, NULL, _hour) AS _inner_hour"
        )
        .selectExpr(
            *rows.columns,
            f"coalesce(_prev, lag({values_struct}) {boundary_window}) AS prev",
            f"coalesce(_next, lead({values_struct}) {boundary_window}) AS next",
        )
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add named running ``sums`` and ``maxima`` of SQL expressions, including the current row.

    ``order`` is ascending with nulls last and must be unique within a group. Rows are evenly
    range-partitioned regardless of group size. Each partition computes its own running
    aggregates, then combines them with the group's totals from the preceding partitions.
    """
    measures = {
        **{
            name: ("sum", f"coalesce({value}, 0)")
            for name, value in (sums or {}).items()
        },
        **{name: ("max", value) for name, value in (maxima or {}).items()},
    }
    # Range boundaries are sampled, so materialize the rows to give both passes the same ranges.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *map(F.asc_nulls_last, order)).selectExpr(
            "*", "spark_partition_id() AS _range"
        ),
        "ranges",
    )
    range_totals = aggregate_by(
        partitioned,
        [*keys, "_range"],
        **{
            f"_{name}": f"{function}({value})"
            for name, (function, value) in measures.items()
        },
    )
    # Cast back: summing decimal sums widens the type until a further addition loses a decimal place.
    preceding_window = over(keys, ["_range"], _FRAME_BEFORE_CURRENT_ROW)
    dtypes = dict(range_totals.dtypes)
    preceding_totals = range_totals.selectExpr(
        *keys,
        "_range",
        *(
            f"CAST({function}(_{name}) {preceding_window} AS {dtypes[f'_{name}']}) AS _{name}"
            for name, (function, _) in measures.items()
        ),
    ).dropna(how="all", subset=[f"_{name}" for name in measures])

    running_window = over(
        [*keys, "_range"],
        [f"{column} NULLS LAST" for column in order],
        _FRAME_THROUGH_CURRENT_ROW,
    )
    merge_templates = {
        "sum": "{local} + coalesce({carried}, 0)",
        "max": "greatest({local}, {carried})",
    }
    running_exprs = (
        merge_templates[function].format(
            local=f"{function}({value}) {running_window}", carried=f"_{name}"
        )
        + f" AS {name}"
        for name, (function, value) in measures.items()
    )
    return join_groups(partitioned, preceding_totals, [*keys, "_range"]).selectExpr(
        *rows.columns, *running_exprs
    )
