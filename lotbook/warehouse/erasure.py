"""Permanently erase customers from all stored tables, their earlier versions and future loads."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotbook.operators.groups import constant_rows, aggregate_by
from lotbook.plans.dimension import dated_attributes, security_dimension
from lotbook.sources.feeds import Feeds
from lotbook.sources.scratch import materialize
from lotbook.warehouse.canonical import NO_WATERMARKS
from lotbook.warehouse.intake import (
    customer_digest,
    can_filter_erased_without_shuffle,
    exclude_erased_customers,
)
from lotbook.warehouse.layout import (
    DIMENSION,
    ERASED_CUSTOMERS,
    LEDGERS,
    LOTS,
    RAW_TABLES,
    SECURITY_ATTRIBUTES,
    TRANSACTIONS,
    Warehouse,
)

# The audit ledgers have no customer column; these ids reference a customer indirectly.
_REFERENCE_COLUMNS = ("snapshot_id", "investment_id")
# Built from all customers' lots; an unidentified security is keyed by its owner's investment id.
_LOT_DERIVED_BUILDERS = {
    DIMENSION: security_dimension,
    SECURITY_ATTRIBUTES: dated_attributes,
}

_COUNT_COLUMN_TYPES = dict.fromkeys(
    ("rows_before", "rows_erased", "rows_after", "customers_after"), "BIGINT"
)


class RemovalResult(NamedTuple):
    """The result of an erasure or purge.

    ``left_to_expire`` lists the superseded folders written by earlier runs. The library no longer
    reads them, but they may still contain deleted rows until the storage owner expires them.
    """

    report: DataFrame
    left_to_expire: list[str]


def find_customers_to_erase(
    party_requests: DataFrame, consents: DataFrame
) -> DataFrame:
    """Return the customers who requested erasure or revoked all of their consents."""
    erasure_requests = party_requests.filter("request_kind = 'erase'").select(
        "party_id"
    )
    consent_status = aggregate_by(
        consents, ["party_id"], withdrawn="every(revoked_at IS NOT NULL)"
    )
    return (
        erasure_requests.union(consent_status.filter("withdrawn").select("party_id"))
        .dropna()
        .distinct()
    )


def _find_customer_column(df: DataFrame) -> str | None:
    """Return the path of the ``party_id`` column or struct field, or None if there is none."""
    for column in df.schema:
        if column.name == "party_id":
            return column.name
        if (
            isinstance(column.dataType, StructType)
            and "party_id" in column.dataType.names
        ):
            return f"{column.name}.party_id"
    return None


def _record_erased_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Record customers as erased. Every in-flight job fails its next commit and restarts."""
    digests = customers.filter("party_id IS NOT NULL").select(
        customer_digest("party_id")
    )
    warehouse.table(ERASED_CUSTOMERS).upsert(digests.distinct(), digests.columns)


def _erase_from_ledgers(
    warehouse: Warehouse, ledgers: list[str], sources: list[DataFrame]
) -> None:
    """Delete findings for syncs and investments owned only by erased customers in ``sources``."""
    stack_args = ", ".join(f"'{column}', {column}" for column in _REFERENCE_COLUMNS)
    references = constant_rows(
        warehouse.spark, [], party_id="STRING", pointer="STRING", value="STRING"
    )
    for source in sources:
        references = references.union(
            source.selectExpr("party_id", f"stack(2, {stack_args})")
        )
    joined_df = references.distinct().join(
        warehouse.read(ERASED_CUSTOMERS),
        customer_digest("party_id") == F.col("party_digest"),
        "left",
    )
    orphaned_ids = aggregate_by(
        joined_df, ["pointer", "value"], erased="every(party_digest IS NOT NULL)"
    )
    orphaned_ids = materialize(orphaned_ids.filter("erased"), "orphans")
    for name in ledgers:
        df = warehouse.read(name)
        for column in _REFERENCE_COLUMNS:
            erased_ids = orphaned_ids.filter(f"pointer = '{column}'").selectExpr(
                "value AS erased_id"
            )
            df = df.join(erased_ids, F.expr(f"{column} = erased_id"), "left_anti")
        warehouse.table(name).replace(df, withdraw=True)


def _erase_from_table(warehouse: Warehouse, name: str) -> tuple:
    """Remove erased customers from a table with a customer column, and return its report row."""
    df = warehouse.read(name)
    customer_column = _find_customer_column(df)
    rows_before = df.count()
    # An erased delivery may have superseded another customer's, which only a full read restores.
    metadata = NO_WATERMARKS if name in (LOTS, TRANSACTIONS) else None
    table = warehouse.table(name)
    retained_df = exclude_erased_customers(warehouse, df, customer_column)
    if can_filter_erased_without_shuffle(warehouse):
        written_df = table.retain(retained_df, metadata)
    else:
        written_df = table.replace(retained_df, metadata, withdraw=True)
    rows_after, customers_after = written_df.selectExpr(
        "count(*)", f"count(DISTINCT {customer_column})"
    ).first()
    return name, rows_before, rows_before - rows_after, rows_after, customers_after


def _erase_from_tables(
    warehouse: Warehouse, customers: DataFrame, feeds: Feeds | None
) -> tuple[list[tuple], list[str]]:
    """Erase the customers and return the report rows and the names of the rewritten tables."""
    stored_tables = warehouse.stored_tables()
    customer_tables = [
        name for name in stored_tables if _find_customer_column(warehouse.read(name))
    ]
    ledgers = [name for name in stored_tables if name in LEDGERS]
    if not (customer_tables or (ledgers and feeds)):
        raise FileNotFoundError(f"no table under {warehouse.root} names customers")
    _record_erased_customers(warehouse, customers)
    if ledgers:
        source_tables = (
            name for name in stored_tables if name in (*RAW_TABLES, LOTS, TRANSACTIONS)
        )
        input_feeds = feeds.current() if feeds else ()
        _erase_from_ledgers(
            warehouse, ledgers, [*map(warehouse.read, source_tables), *input_feeds]
        )
    # Erase in layer order, so no job can repopulate a cleaned table from an uncleaned upstream one.
    report = [_erase_from_table(warehouse, name) for name in customer_tables]
    derived_tables = [
        name
        for name in stored_tables
        if name in _LOT_DERIVED_BUILDERS and LOTS in stored_tables
    ]
    for name in derived_tables:
        warehouse.table(name).replace(
            _LOT_DERIVED_BUILDERS[name](warehouse.read(LOTS)), withdraw=True
        )

    # Jobs that started during the erasure may have read erased rows and written them to new tables.
    _record_erased_customers(warehouse, customers.limit(0))
    warehouse.require_current(*set(warehouse.written_tables()) - set(stored_tables))
    return report, [*ledgers, *customer_tables, *derived_tables]


def delete_superseded_folders(warehouse: Warehouse, names: list[str]) -> list[str]:
    """Delete the tables' superseded folders written by this ``warehouse`` object; list the rest."""
    for name in names:
        warehouse.table(name).purge()
    return [folder for name in names for folder in warehouse.table(name).superseded()]


def erase_customers(
    warehouse: Warehouse, customers: DataFrame, feeds: Feeds | None = None
) -> RemovalResult:
    """Delete the rows of ``customers`` and report on each table that has a customer column.

    Only a digest of each id is kept, which later loads, builds and streams use to exclude them.
    Earlier versions of the tables can no longer be read. Other customers' facts are not
    recomputed, and the input feeds are not modified.

    Audit findings reference syncs and investments, not customers. If a finding's source rows were
    never stored, as after a strict gate failure, only the input ``feeds`` link it to a customer.
    """
    report, rewritten_tables = warehouse.run_job(
        lambda: _erase_from_tables(warehouse, customers, feeds)
    )
    uncommitted_tables = [
        name for name in warehouse.written_tables() if not warehouse.table(name).exists
    ]
    return RemovalResult(
        constant_rows(
            warehouse.spark, report, table_name="STRING", **_COUNT_COLUMN_TYPES
        ),
        delete_superseded_folders(warehouse, [*rewritten_tables, *uncommitted_tables]),
    )
