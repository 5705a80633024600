"""Rebuild the published tables from the canonical tables and generate their column catalog."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from lotbook.functions.sql import string_literal
from lotbook.plans.dimension import security_dimension
from lotbook.plans.holdings import build_holding_facts
from lotbook.plans.movements import build_movement_facts
from lotbook.session import run_concurrently
from lotbook.sources.scratch import scratch_scope
from lotbook.sources.tables import PendingWrite, Table
from lotbook.warehouse.layout import (
    DIMENSION,
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    TRANSACTIONS,
    Warehouse,
)

PUBLISHED_TABLES = (MOVEMENTS, HOLDINGS, DIMENSION)


def stage_published_tables(
    warehouse: Warehouse, names: Collection[str] = PUBLISHED_TABLES
) -> dict[str, PendingWrite]:
    """Write uncommitted versions of the named tables, with clustering and descriptions."""
    lots = warehouse.read(LOTS)
    transactions = warehouse.read(TRANSACTIONS)
    source_versions = warehouse.versions(LOTS, TRANSACTIONS)
    pending_writes: dict[str, PendingWrite] = {}

    def stage_table(name: str, df: DataFrame) -> None:
        pending_writes[name] = warehouse.table(name).draft(df, notes=source_versions)

    def stage_facts() -> None:
        movements = build_movement_facts(transactions, lots)
        run_concurrently(
            warehouse.spark,
            lambda: MOVEMENTS in names and stage_table(MOVEMENTS, movements),
            lambda: HOLDINGS in names
            and stage_table(HOLDINGS, build_holding_facts(lots, movements)),
        )

    def stage_dimension() -> None:
        if DIMENSION in names:
            stage_table(DIMENSION, security_dimension(lots))

    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, stage_facts, stage_dimension)
    return {
        name: pending_writes[name]
        for name in PUBLISHED_TABLES
        if name in pending_writes
    }


def commit_published_tables(
    warehouse: Warehouse, pending_writes: Mapping[str, PendingWrite]
) -> None:
    """Commit the pending writes, unless their canonical source tables have since changed."""
    warehouse.require_current(LOTS, TRANSACTIONS)
    for pending_write in pending_writes.values():
        pending_write.commit()


def publish(warehouse: Warehouse, names: Collection[str] = PUBLISHED_TABLES) -> None:
    """Fully rebuild the named tables, staging all of them before committing any."""
    commit_published_tables(warehouse, stage_published_tables(warehouse, names))


def _build_table_catalog(name: str, table: Table) -> DataFrame:
    metadata = table.head
    cluster_positions = {
        column: position for position, column in enumerate(metadata.clustered_by, 1)
    }
    entries = (
        f"""named_struct(
            'table_name', {string_literal(name)},
            'column_name', {string_literal(column)},
            'column_position', {position}L,
            'data_type', {string_literal(data_type)},
            'cluster_position', bigint({cluster_positions.get(column, "NULL")}),
            'row_count', count(*),
            'null_count', count_if({column} IS NULL),
            'table_description', {string_literal(metadata.description)},
            'column_description', {string_literal(metadata.meanings.get(column, ""))})"""
        for position, (column, data_type) in enumerate(metadata.columns.items(), 1)
    )
    column_stats = table.read().selectExpr(f"array({', '.join(entries)}) AS entries")
    return column_stats.selectExpr("inline(entries)")


def build_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per published column, with its metadata, row count and null count."""
    catalogs = (
        _build_table_catalog(name, warehouse.table(name)) for name in PUBLISHED_TABLES
    )
    return reduce(DataFrame.unionByName, catalogs)
