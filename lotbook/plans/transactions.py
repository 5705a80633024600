"""Build canonical transactions by deduplicating to the latest delivery of each transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain import fields, grains
from lotbook.functions.repairs import nullify_placeholder_date
from lotbook.operators.latest import get_latest_row
from lotbook.operators.owners import apply_per_owner
from lotbook.plans.staging import (
    ENVELOPE_COLUMNS,
    select_transaction_records,
    parse_delivery_records,
    with_payload_fields,
)

# Keep the latest ingested delivery. The other columns break ties so rebuilds are deterministic.
DELIVERY_ORDER = (
    "ingested_at",
    "snapshot_id",
    "payload_source",
    "investment_id",
    "transaction_json",
)

MOVEMENT_COLUMNS = (
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "transaction_date",
    "price",
    "quantity",
    "gross_amount",
    "net_amount",
    "income_tax_amount",
    "financial_transaction_tax_amount",
)
TYPED_COLUMNS = (*MOVEMENT_COLUMNS, "gross_amount_currency")


def identified_deliveries(
    raw_transactions: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return records with a non-null ``transaction_id``, parsing only the id and ``columns``."""
    records = select_transaction_records(raw_transactions).drop("record_kind")
    parsed_deliveries = parse_delivery_records(records, ["transaction_id", *columns])
    return parsed_deliveries.filter("transaction_id IS NOT NULL")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each transaction."""
    return apply_per_owner(
        deliveries,
        grains.ACCOUNT,
        lambda rows: get_latest_row(
            rows, [*grains.TRANSACTION, *grains.ACCOUNT], DELIVERY_ORDER
        ),
        lambda rows: get_latest_row(rows, grains.TRANSACTION, DELIVERY_ORDER),
        order=[*grains.INVESTMENT, "transaction_id"],
        group=grains.TRANSACTION,
    )


def to_canonical(parsed_deliveries: DataFrame) -> DataFrame:
    """Convert deduplicated deliveries with parsed ``TYPED_COLUMNS`` to the canonical schema."""
    return parsed_deliveries.withColumn(
        "transaction_date", F.expr(nullify_placeholder_date("transaction_date"))
    ).selectExpr(
        *grains.TRANSACTION,
        *ENVELOPE_COLUMNS,
        "payload_source",
        *MOVEMENT_COLUMNS,
        "gross_amount_currency AS currency",
    )


def build_canonical_transactions(latest_deliveries: DataFrame) -> DataFrame:
    """Parse the latest deliveries into canonical rows; superseded ones are never fully parsed."""
    return to_canonical(
        with_payload_fields(latest_deliveries, fields.TRANSACTION, TYPED_COLUMNS)
    )


def latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Build a feed's canonical transaction table, with one row per family and transaction id."""
    return build_canonical_transactions(
        latest_deliveries(identified_deliveries(raw_transactions))
    )
