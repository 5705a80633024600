"""Filter incoming feeds by consent and erasure status, and load them into the raw layer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.parsing import as_envelope_timestamp
from lotbook.operators.groups import aggregate_by
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.sources.tables import Table
from lotbook.warehouse.layout import ERASED_CUSTOMERS, RAW_TABLES, Warehouse

ACCEPTED = "accepted"

# Erased customer digests are broadcast up to this size (about a million customers).
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_CONSENT_STATUS_EXPR = f"""
    CASE
        WHEN granted_at IS NULL THEN 'no_consent'
        WHEN synced_at >= revoked_at THEN 'revoked'
        WHEN synced_at IS NULL OR synced_at < granted_at OR synced_at >= expires_at
            THEN 'outside_term'
        WHEN array_contains(scopes, investment_type) THEN '{ACCEPTED}'
        ELSE 'out_of_scope'
    END"""


def customer_digest(party_id: str) -> Column:
    """Return the SHA-256 digest of a customer id, the only value retained after erasure."""
    return F.unhex(F.sha2(party_id, 256)).alias("party_digest")


def can_filter_erased_without_shuffle(warehouse: Warehouse) -> bool:
    """Return whether ``exclude_erased_customers`` uses a broadcast join instead of a shuffle."""
    return warehouse.table(ERASED_CUSTOMERS).stored_bytes() <= MAX_BROADCAST_BYTES


def exclude_erased_customers(
    warehouse: Warehouse, df: DataFrame, party_id: str = "party_id"
) -> DataFrame:
    """Filter out the rows of customers who have been erased from the warehouse."""
    if not warehouse.table(ERASED_CUSTOMERS).exists:
        return df
    erased_digests = warehouse.table(ERASED_CUSTOMERS).read_with_replaced()
    if can_filter_erased_without_shuffle(warehouse):
        erased_digests = F.broadcast(erased_digests)
    return df.join(
        erased_digests, customer_digest(party_id) == F.col("party_digest"), "left_anti"
    )


def admissible(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Apply the consent and erasure filters to raw rows. Used by all loads, builds and streams."""
    consented_df = (
        _filter_consented_rows(raw, warehouse.consents()) if warehouse.consents else raw
    )
    return exclude_erased_customers(warehouse, consented_df)


def filter_admissible_feeds(warehouse: Warehouse, feeds: Feeds) -> Feeds:
    """Return the ``admissible`` rows from the current contents of both feeds."""
    return feeds.current().each(partial(admissible, warehouse))


def _store_raw(warehouse: Warehouse, feeds: Feeds, write: Callable) -> None:
    def write_raw_tables() -> None:
        table_inputs = zip(
            RAW_TABLES, filter_admissible_feeds(warehouse, feeds), strict=True
        )
        tasks = (partial(write, warehouse.table(name), df) for name, df in table_inputs)
        run_concurrently(warehouse.spark, *tasks)

    warehouse.run_job(write_raw_tables)


def load_raw(warehouse: Warehouse, feeds: Feeds) -> None:
    """Overwrite both raw tables with the feeds' admissible rows, leaving values unchanged."""
    _store_raw(warehouse, feeds, Table.replace)


def append_raw(warehouse: Warehouse, feeds: Feeds) -> None:
    """Upsert complete landed objects into the raw tables. Reloading an object replaces its rows."""
    _store_raw(warehouse, feeds, partial(Table.upsert, keys=["ingested_at", "s3_uri"]))


def raw_inventory(feeds: Feeds) -> DataFrame:
    """Return counts and total payload size per feed, delivered investment type and kind."""
    return aggregate_by(
        feeds.combined(),
        ["feed", "investment_type", "coalesce(payload_kind, payload_source) AS kind"],
        row_count="count(*)",
        investment_count="count(DISTINCT investment_id)",
        snapshot_count="count(DISTINCT snapshot_id)",
        payload_chars="sum(length(coalesce(payload_json, transaction_json, '')))",
    )


def with_consent_status(df: DataFrame, consents: DataFrame) -> DataFrame:
    """Add ``verdict``: whether the connection's consent covered the row when its sync began."""
    consent_terms = consents.select(
        "connection_id", "scopes", "granted_at", "expires_at", "revoked_at"
    )
    return (
        df.selectExpr(
            "*", f"{as_envelope_timestamp('snapshot_created_at')} AS synced_at"
        )
        .join(consent_terms, "connection_id", "left")
        .selectExpr(*df.columns, f"{_CONSENT_STATUS_EXPR} AS verdict")
    )


def _filter_consented_rows(raw: DataFrame, consents: DataFrame) -> DataFrame:
    return (
        with_consent_status(raw, consents)
        .filter(f"verdict = '{ACCEPTED}'")
        .drop("verdict")
    )


def filter_consented_feeds(feeds: Feeds, consents: DataFrame) -> Feeds:
    """Return the raw rows covered by a consent, unchanged."""
    return feeds.each(lambda raw: _filter_consented_rows(raw, consents))


def count_by_consent_status(feeds: Feeds, consents: DataFrame) -> DataFrame:
    """Count rows and connections per feed, institution and consent status.

    Rows with the same sync and investment type share a status, so they are counted before the join.
    """
    delivery_counts = aggregate_by(
        feeds.combined(),
        [
            "feed",
            "institution_id",
            "connection_id",
            "snapshot_created_at",
            "investment_type",
        ],
        delivered="count(*)",
    )
    return aggregate_by(
        with_consent_status(delivery_counts, consents),
        ["feed", "institution_id", "verdict"],
        row_count="sum(delivered)",
        connection_count="count(DISTINCT connection_id)",
    )
