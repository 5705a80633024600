"""Purge old, superseded raw records that a rebuild would discard anyway."""

from datetime import date

from pyspark.sql import DataFrame

from lotbook.domain.families import FAMILIES, raw_in_families
from lotbook.domain.fields import BALANCES, DETAIL
from lotbook.functions.parsing import as_envelope_timestamp, parse_json_object
from lotbook.functions.sql import string_literal, is_in, struct_of, format_timestamp
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.plans.staging import ENVELOPE_TIME_COLUMNS
from lotbook.plans.transactions import DELIVERY_ORDER
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.sources.scratch import materialize
from lotbook.warehouse.erasure import RemovalResult, delete_superseded_folders
from lotbook.warehouse.layout import RAW_TABLES, Warehouse

# Valid records have well-formed timestamps, which can be compared as strings.
_IS_VALID_RECORD = " AND ".join(
    [
        raw_in_families(FAMILIES),
        *(
            f"{as_envelope_timestamp(column)} IS NOT NULL"
            for column in ENVELOPE_TIME_COLUMNS
        ),
    ]
)
_REPORT_KEYS = ("feed", "investment_type")


def _drop_superseded(
    df: DataFrame, is_eligible: str, keys: list[str], order_expr: str, cutoff: date
) -> DataFrame:
    """Drop eligible rows ingested before ``cutoff`` whose key has a later eligible row."""
    key_stats = aggregate_by(
        df.filter(is_eligible), keys, best=f"max({order_expr})", rivals="count(*)"
    )
    is_purged = f"{is_eligible} AND ingested_at < {string_literal(format_timestamp(cutoff))} AND {order_expr} < best"
    joined = join_groups(df, key_stats.filter("rivals > 1"), keys)
    return joined.filter(f"({is_purged}) IS NOT TRUE").select(*df.columns)


def apply_retention(feeds: Feeds, cutoff: date) -> Feeds:
    """Drop superseded records ingested before ``cutoff``, leaving all other raw rows unchanged."""
    positions = _drop_superseded(
        feeds.positions,
        f"{_IS_VALID_RECORD} AND {is_in('payload_kind', (DETAIL, BALANCES))}",
        ["investment_type", "payload_kind", "snapshot_id", "investment_id"],
        "ingested_at",
        cutoff,
    )
    payload = parse_json_object("transaction_json", "STRUCT<transactionId: STRING>")
    deliveries = feeds.transactions.selectExpr(
        "*", f"{payload}.transactionId AS transaction_id"
    )
    transactions = _drop_superseded(
        materialize(deliveries, "deliveries"),
        f"{_IS_VALID_RECORD} AND transaction_id IS NOT NULL",
        ["investment_type", "transaction_id"],
        struct_of(DELIVERY_ORDER),
        cutoff,
    )
    return Feeds(positions, transactions.drop("transaction_id"))


def purge_raw(warehouse: Warehouse, cutoff: date) -> RemovalResult:
    """Purge the raw tables with ``apply_retention`` and report counts by feed and investment type.

    Each table is replaced in one commit, after which its earlier versions can no longer be read.
    """
    counts_before = aggregate_by(
        warehouse.raw_feeds().combined(), _REPORT_KEYS, rows_before="count(*)"
    )
    counts_before = materialize(counts_before, "counts")

    def purge() -> None:
        retained_feeds = apply_retention(warehouse.raw_feeds(), cutoff)
        positions, transactions = map(warehouse.table, RAW_TABLES)
        run_concurrently(
            warehouse.spark,
            lambda: positions.replace(retained_feeds.positions, withdraw=True),
            lambda: transactions.replace(retained_feeds.transactions, withdraw=True),
        )

    warehouse.run_job(purge)
    counts_after = aggregate_by(
        warehouse.raw_feeds().combined(),
        _REPORT_KEYS,
        rows_after="count(*)",
        payload_chars_after="sum(length(coalesce(payload_json, transaction_json, '')))",
    )
    report = join_groups(counts_before, counts_after, _REPORT_KEYS).selectExpr(
        *_REPORT_KEYS,
        "rows_before",
        "rows_before - rows_after AS rows_purged",
        "rows_after",
        "payload_chars_after",
    )
    return RemovalResult(report, delete_superseded_folders(warehouse, list(RAW_TABLES)))
