"""Reports on the data quality flags in the published fact tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.flags import MISSING_SUFFIX
from lotbook.functions.sql import string_literal
from lotbook.operators.groups import aggregate_by

CLEAN_FLAG = "row:clean"


def count_flags(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with each flag, or no flags, per table, institution and product family."""
    group_cols = ["table_name", "institution_id", "product_family"]
    exploded_dfs = (
        df.selectExpr(
            f"{string_literal(name)} AS table_name",
            "institution_id",
            "product_family",
            "posexplode_outer(data_quality_flags) AS (ordinal, raised)",
        )
        for name, df in fact_tables.items()
    )
    counts = aggregate_by(
        reduce(DataFrame.unionByName, exploded_dfs),
        [*group_cols, f"coalesce(raised, '{CLEAN_FLAG}') AS flag"],
        flagged_rows="count(*)",
        first_flags="count_if(ordinal IS NULL OR ordinal = 0)",
    )
    return counts.selectExpr(
        *group_cols,
        "flag",
        "substring_index(flag, ':', 1) AS subject",
        "substring_index(flag, ':', -1) AS verdict",
        "flagged_rows",
        f"sum(first_flags) OVER (PARTITION BY {', '.join(group_cols)}) AS total_rows",
    )


def find_holdings_with_missing_fields(holdings: DataFrame) -> DataFrame:
    """Return holdings that lack expected fields, listing those separately from other flags."""
    is_missing = f"endswith(flag, '{MISSING_SUFFIX}')"
    missing_flags = f"filter(data_quality_flags, flag -> {is_missing})"
    missing_fields = (
        f"transform({missing_flags}, flag -> substring_index(flag, ':', 1))"
    )
    return holdings.filter(
        f"exists(data_quality_flags, flag -> {is_missing})"
    ).selectExpr(
        *grains.HOLDING_IN_SYNC,
        "party_id",
        "gross_amount_reported",
        f"sort_array({missing_fields}) AS missing_fields",
        f"filter(data_quality_flags, flag -> NOT {is_missing}) AS other_flags",
    )
