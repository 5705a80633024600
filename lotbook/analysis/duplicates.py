"""Analyze holdings reported under multiple ids in one sync, before repair or admission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.families import FAMILIES, KEY_FIELDS
from lotbook.domain.fields import BALANCES, DETAIL, FIELDS
from lotbook.functions.sql import case_by, labels_where
from lotbook.operators.groups import (
    constant_rows,
    join_groups,
    aggregate_by,
    has_multiple_values,
)
from lotbook.plans.lots import flatten_sides, lot_sides, newest_sides, security_key
from lotbook.sources.scratch import materialize

# Grouping keys for a raw security in an account: across all syncs, and within one sync.
RAW_HOLDING_KEYS = ("product_family", "account_id", "raw_key")
RAW_GROUP_KEYS = ("product_family", "snapshot_id", "account_id", "raw_key")

HARD_DUP = "hard_dup"
PARTITION = "partition"
CONFLICT = "conflict"

PARTITION_WITH_ZERO_LOT = f"subclass = '{PARTITION}' AND n_zero_gross > 0"

_RAW_KEY_EXPR = security_key(lambda expr: f"IF(trim({expr}) = '', NULL, {expr})")


def build_raw_lots(
    raw_positions: DataFrame,
    balance_columns: Sequence[str] = ("quantity", "gross_amount"),
) -> DataFrame:
    """Build lots without repairs. ``raw_key`` is the source natural key, or null if any part is blank."""
    latest_sides = newest_sides(lot_sides(raw_positions, KEY_FIELDS, balance_columns))
    return flatten_sides(latest_sides).selectExpr(
        *grains.LOT,
        "snapshot_created_at",
        "institution_name",
        "account_id",
        "has_detail",
        "has_balances",
        f"{_RAW_KEY_EXPR} AS raw_key",
        *balance_columns,
    )


def classify_duplicate_groups(lots: DataFrame) -> DataFrame:
    """Return one row per security reported under multiple ids in a sync, with its ``subclass``.

    A group with different quantities is a ``partition`` into separate lots. Otherwise it is a
    ``hard_dup`` if the values match and a ``conflict`` if they differ. Classification needs only
    min and max, so member ids are collected only if the caller selects ``investment_ids``.
    """
    groups = aggregate_by(
        lots.filter("raw_key IS NOT NULL"),
        RAW_GROUP_KEYS,
        n_ids="count(*)",
        investment_ids="sort_array(collect_list(investment_id))",
        institution_name="max(institution_name)",
        n_qty="count(DISTINCT quantity)",
        n_gross="count(DISTINCT gross_amount)",
        n_zero_gross="count_if(gross_amount = 0)",
        n_positive_gross="count_if(gross_amount > 0)",
        min_quantity="min(quantity)",
        subclass=f"""
            CASE
                WHEN min(quantity) < max(quantity) THEN '{PARTITION}'
                WHEN min(gross_amount) < max(gross_amount) THEN '{CONFLICT}'
                ELSE '{HARD_DUP}'
            END""",
    )
    return groups.filter("n_ids > 1")


def get_duplicate_group_members(lots: DataFrame) -> DataFrame:
    """Return the lots in duplicate groups, with each group's ``subclass`` and ``n_ids``."""
    groups = classify_duplicate_groups(lots).select(
        *RAW_GROUP_KEYS, "subclass", "n_ids"
    )
    return join_groups(lots, groups, RAW_GROUP_KEYS, "inner")


def count_groups_by_class(groups: DataFrame) -> DataFrame:
    """Count groups by class, family and institution. Family totals have a null institution name."""
    rollup_rows = groups.selectExpr(
        "product_family",
        "explode(array(institution_name, NULL)) AS institution_name",
        "subclass",
        "n_zero_gross",
    )
    all_families = constant_rows(
        groups.sparkSession, zip(FAMILIES), product_family="STRING"
    )
    return aggregate_by(
        rollup_rows.unionByName(all_families, allowMissingColumns=True),
        ["product_family", "institution_name"],
        **{
            f"{c}_groups": f"count_if(subclass = '{c}')"
            for c in (HARD_DUP, PARTITION, CONFLICT)
        },
        total_groups="count(subclass)",
        partition_with_zero_lot=f"count_if({PARTITION_WITH_ZERO_LOT})",
    )


def find_field_differences(raw_positions: DataFrame) -> DataFrame:
    """Return each lot's value for every payload field that differs within its duplicate group."""
    field_paths = [
        f"{kind}.{field.name}" for kind in (DETAIL, BALANCES) for field in FIELDS[kind]
    ]
    lots = materialize(
        newest_sides(lot_sides(raw_positions, None, None))
        .selectExpr("*", *(f"detail.fields.{field}" for field in KEY_FIELDS))
        .selectExpr(
            *grains.LOT,
            "owner.account_id",
            "owner.institution_name",
            f"{_RAW_KEY_EXPR} AS raw_key",
            "balances.fields.quantity",
            "balances.fields.gross_amount",
            "detail.fields AS detail",
            "balances.fields AS balances",
        ),
        "delivered",
    )
    group_differences = aggregate_by(
        get_duplicate_group_members(lots),
        ["subclass", *RAW_GROUP_KEYS],
        differing=labels_where(
            {path: has_multiple_values(path) for path in field_paths}
        ),
    )
    # Unlike cast, try_cast never formats small decimals in scientific notation.
    value_expr = case_by(
        "field", {path: f"try_cast({path} AS STRING)" for path in field_paths}
    )
    return (
        join_groups(lots, group_differences, RAW_GROUP_KEYS, "inner")
        .selectExpr("*", "explode(differing) AS field")
        .selectExpr(
            *RAW_GROUP_KEYS,
            "subclass",
            "investment_id",
            "field",
            f"{value_expr} AS value",
        )
    )
