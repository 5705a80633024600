"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.sequences import with_running_aggregates


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], column: str, **fractions: float
) -> DataFrame:
    """Compute ``row_count`` and each named percentile per group, using linear interpolation.

    Spark's built-in ``percentile`` collects a group's distinct values in one task. This instead
    builds a histogram, computes cumulative counts over range partitions, and selects the two
    values on either side of each percentile position. Null values are ignored.
    """
    histogram = aggregate_by(
        rows.dropna(subset=column), [*keys, column], _count="count(*)"
    )
    cumulative = with_running_aggregates(
        histogram, keys, [column], sums={"_reached": "_count"}
    )
    with_totals = join_groups(
        cumulative, aggregate_by(cumulative, keys, row_count="max(_reached)"), keys
    )

    def build_percentile_expr(fraction: float) -> str:
        position = f"({fraction} * (row_count - 1))"
        lower = f"double(min(IF(_reached > floor({position}), {column}, NULL)))"
        upper = f"double(min(IF(_reached > ceil({position}), {column}, NULL)))"
        return f"{lower} + ({upper} - {lower}) * double({position} - floor({position}))"

    return aggregate_by(
        with_totals,
        [*keys, "row_count"],
        **{
            name: build_percentile_expr(fraction)
            for name, fraction in fractions.items()
        },
    )
