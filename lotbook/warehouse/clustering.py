"""Cluster the fact tables so that a single-customer lookup reads few files.

Partitioning by customer would create millions of small files. Sorted, evenly sized files give the
same pruning, since each file's statistics show which customers and time range it covers.
"""

import math

from pyspark.sql import DataFrame

from lotbook.functions.sql import string_literal
from lotbook.operators.groups import aggregate_by
from lotbook.operators.owners import presort_for_shuffle
from lotbook.warehouse.layout import HOLDINGS, MOVEMENTS, Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def cluster_table(
    warehouse: Warehouse, name: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table and its patches, in its sort order, into files of about ``file_bytes``."""
    table = warehouse.table(name)
    sort_keys = table.layout.order

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        num_files = max(1, math.ceil(table.stored_bytes() / file_bytes))
        return (
            presort_for_shuffle(df, sort_keys)
            .repartitionByRange(num_files, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

    table.compact(repartition_and_sort if sort_keys else None)


def customer_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return control totals and the number of files a lookup reads, per fact table and customer."""

    def read_with_file_name(
        name: str, time_column: str, gross_column: str
    ) -> DataFrame:
        return warehouse.read(name).selectExpr(
            f"{string_literal(name)} AS table_name",
            "party_id",
            f"date({time_column}) AS day",
            f"{gross_column} AS gross",
            "input_file_name() AS file",
        )

    return aggregate_by(
        read_with_file_name(
            HOLDINGS, "snapshot_created_at", "gross_amount_reported"
        ).unionByName(
            read_with_file_name(MOVEMENTS, "transaction_date", "gross_amount")
        ),
        ["table_name", "party_id"],
        row_count="count(*)",
        first_date="min(day)",
        last_date="max(day)",
        gross_total="sum(gross)",
        file_count="count(DISTINCT file)",
    )
