"""Schema migrations for published tables. New logic and its table contract must ship together.

A change is backfilled from the canonical layer and stored as a new version alongside the
current table, so consumers can migrate when they are ready.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain.published import FCT_HOLDINGS_V2, TableContract
from lotbook.functions.sql import string_literal
from lotbook.operators.groups import order_keys_for_sort, aggregate_by
from lotbook.operators.owners import apply_per_owner
from lotbook.plans.holdings import QUANTITY_SOURCE, build_holding_facts
from lotbook.quality.gates import check_published
from lotbook.warehouse.layout import LOTS, MOVEMENTS, Warehouse


@dataclass(frozen=True)
class SchemaChange:
    """A table's new contract and the function that builds its rows from a warehouse."""

    declaration: TableContract
    rows: Callable[[Warehouse], DataFrame]


def _holdings_with_quantity_source(warehouse: Warehouse) -> DataFrame:
    holdings = build_holding_facts(warehouse.read(LOTS), warehouse.read(MOVEMENTS))
    return holdings.withColumn("quantity_source", F.expr(QUANTITY_SOURCE))


ADD_QUANTITY_SOURCE = SchemaChange(FCT_HOLDINGS_V2, _holdings_with_quantity_source)


def replay_change(
    warehouse: Warehouse, change: SchemaChange, strict: bool = False
) -> DataFrame:
    """Backfill the new schema version, commit it and return its rows.

    The change is rejected if the output schema does not match the contract. With ``strict``, it
    is also rejected if any row violates the contract's unique key or not-null constraints.
    """
    contract = change.declaration
    current_version = warehouse.declarations[contract.name].schema_version
    if contract.schema_version <= current_version:
        raise ValueError(
            f"a change of {contract.name} needs a schema version above {current_version}"
        )
    pending_write = warehouse.table_of(contract).draft(change.rows(warehouse))
    if strict:
        check_published({contract.name: pending_write.rows}, [contract], strict=True)
    pending_write.commit()
    return pending_write.rows


def compare_versions(warehouse: Warehouse, new: TableContract) -> DataFrame:
    """Report schema and row differences per family between the current version and ``new``.

    Rows are compared on the columns that have the same name and type in both stored versions.
    """
    old = warehouse.declarations[new.name]
    common_columns = [
        column
        for column, data_type in old.columns.items()
        if new.columns.get(column) == data_type
    ]
    old_df, new_df = (
        warehouse.table_of(contract)
        .read()
        .selectExpr(*common_columns, f"{is_new} AS is_new")
        for contract, is_new in ((old, False), (new, True))
    )
    combined = old_df.unionByName(new_df)
    partition_keys = [c for c in old.clustered_by[:1] if c in common_columns]

    def count_by_version(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            common_columns,
            old_rows="count_if(NOT is_new)",
            new_rows="count_if(is_new)",
        )

    sort_keys = [
        column for column in order_keys_for_sort(old.unique) if column in common_columns
    ]
    counts = (
        apply_per_owner(combined, partition_keys, count_by_version, order=sort_keys)
        if partition_keys
        else count_by_version(combined)
    )

    def exclusive_columns_expr(contract: TableContract) -> str:
        names = (
            string_literal(column)
            for column in contract.columns
            if column not in common_columns
        )
        return f"CAST(array({', '.join(names)}) AS ARRAY<STRING>)"

    return aggregate_by(
        counts,
        [f"{string_literal(new.name)} AS table_name", "product_family"],
        old_version=f"{old.schema_version}L",
        new_version=f"{new.schema_version}L",
        columns_added=exclusive_columns_expr(new),
        columns_removed=exclusive_columns_expr(old),
        old_row_count="sum(old_rows)",
        new_row_count="sum(new_rows)",
        unchanged_rows="sum(least(old_rows, new_rows))",
    )
