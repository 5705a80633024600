"""Profile feed sources, volumes and ingestion lag from envelopes, with minimal payload parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain.fields import BALANCES, DETAIL
from lotbook.functions.parsing import parse_json_object
from lotbook.functions.sql import is_in
from lotbook.operators.groups import fill_missing_groups, aggregate_by
from lotbook.operators.percentiles import exact_percentiles
from lotbook.plans.staging import (
    select_position_records,
    with_both_times,
    parse_envelope_timestamps,
)
from lotbook.sources.feeds import FEED_NAMES, Feeds

# A rank error of 0.1% for approximate percentiles.
PERCENTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

_LAG_SECONDS = "unix_seconds(ingested_at) - unix_seconds(snapshot_created_at)"


def profile_institutions(raw_positions: DataFrame) -> DataFrame:
    """Count records, customers and syncs per institution id and name variant."""
    institution_keys = ["institution_id", "institution_name"]
    sync_stats = aggregate_by(
        parse_envelope_timestamps(raw_positions),
        [*institution_keys, "party_id", "snapshot_id"],
        records="count(*)",
        first="min(snapshot_created_at)",
        last="max(snapshot_created_at)",
    )
    return aggregate_by(
        sync_stats,
        institution_keys,
        record_count="sum(records)",
        customer_count="count(DISTINCT party_id)",
        snapshot_count="count(DISTINCT snapshot_id)",
        first_snapshot="min(first)",
        last_snapshot="max(last)",
    )


def find_institution_name_conflicts(raw_positions: DataFrame) -> DataFrame:
    """Find institution ids with multiple names and names with multiple ids."""
    unpivot_expr = """stack(2,
        'id_has_many_names', institution_id, institution_name,
        'name_has_many_ids', institution_name, institution_id) AS (conflict, value, counterpart)"""
    id_name_pairs = raw_positions.select(
        "institution_id", "institution_name"
    ).distinct()
    return aggregate_by(
        id_name_pairs.selectExpr(unpivot_expr),
        ["conflict", "value"],
        counterpart_count="count(counterpart)",
        counterparts="sort_array(collect_list(counterpart))",
    ).filter("counterpart_count > 1")


def compute_feed_cardinalities(feeds: Feeds) -> DataFrame:
    """Compute each feed's time range and exact customer, connection, account and sync counts.

    Rows are pre-aggregated by sync, so the five distinct counts process far fewer rows.
    """
    sync_stats = aggregate_by(
        parse_envelope_timestamps(feeds.combined()),
        [
            "feed",
            "party_id",
            "institution_id",
            "connection_id",
            "account_id",
            "snapshot_id",
        ],
        delivered="count(*)",
        first_sync="min(snapshot_created_at)",
        last_sync="max(snapshot_created_at)",
        first_arrival="min(ingested_at)",
        last_arrival="max(ingested_at)",
    )
    count_exprs = {
        "row_count": "sum(delivered)",
        "customer_count": "count(DISTINCT party_id)",
        "connection_count": "count(DISTINCT connection_id)",
        "account_count": "count(DISTINCT account_id)",
        "snapshot_count": "count(DISTINCT snapshot_id)",
        "customer_institution_pairs": "count(DISTINCT struct(party_id, institution_id))",
    }
    summary = aggregate_by(
        sync_stats,
        ["feed"],
        **count_exprs,
        rows_per_snapshot="try_divide(sum(delivered), count(DISTINCT snapshot_id))",
        earliest_snapshot="min(first_sync)",
        latest_snapshot="max(last_sync)",
        earliest_ingest="min(first_arrival)",
        latest_ingest="max(last_arrival)",
    )
    return fill_missing_groups(summary, "feed", FEED_NAMES, zero=list(count_exprs))


def account_histogram(raw_positions: DataFrame) -> DataFrame:
    """Count customers by their number of accounts."""
    account_counts = aggregate_by(
        raw_positions, ["party_id"], accounts_per_customer="count(DISTINCT account_id)"
    )
    return aggregate_by(
        account_counts, ["accounts_per_customer"], customer_count="count(*)"
    )


def payload_count_histogram(raw_positions: DataFrame) -> DataFrame:
    """Return the distribution of payload counts per investment and sync. One of each kind is expected."""
    payload_counts = aggregate_by(
        raw_positions.filter(is_in("payload_kind", (BALANCES, DETAIL))),
        ["snapshot_id", "investment_id"],
        balances_per_holding=f"nullif(count_if(payload_kind = '{BALANCES}'), 0)",
        details_per_holding=f"nullif(count_if(payload_kind = '{DETAIL}'), 0)",
    )
    return aggregate_by(
        payload_counts,
        ["balances_per_holding", "details_per_holding"],
        holding_snapshot_count="count(*)",
    )


def count_transaction_types(raw_transactions: DataFrame) -> DataFrame:
    """Count records by investment type and transaction type, including unrecognized types."""
    payload_expr = parse_json_object(
        "transaction_json", "STRUCT<transactionType: STRING>"
    )
    return aggregate_by(
        raw_transactions,
        ["investment_type", f"{payload_expr}.transactionType AS transaction_type"],
        record_count="count(*)",
        current_count="count_if(payload_source = 'transactions-current')",
    )


def compute_lag_percentiles(raw_positions: DataFrame) -> DataFrame:
    """Compute the exact median and p95 ingestion lag in minutes per institution name."""
    lags = parse_envelope_timestamps(raw_positions).selectExpr(
        "institution_name", f"({_LAG_SECONDS}) / 60 AS minutes"
    )
    return exact_percentiles(
        lags,
        ["institution_name"],
        "minutes",
        median_lag_minutes=0.5,
        p95_lag_minutes=0.95,
    )


def compute_weekly_lag(feeds: Feeds) -> DataFrame:
    """Summarize ingestion lag per feed, institution and week using fixed-size quantile sketches."""
    percentiles_expr = (
        f"percentile_approx({_LAG_SECONDS}, array(0.5, 0.95), {PERCENTILE_ACCURACY})"
    )
    return aggregate_by(
        with_both_times(parse_envelope_timestamps(feeds.combined())),
        ["feed", "institution_id", "trunc(date(ingested_at), 'week') AS week_start"],
        row_count="count(*)",
        max_lag_seconds=f"max({_LAG_SECONDS})",
        median_lag_seconds=f"{percentiles_expr}[0]",
        p95_lag_seconds=f"{percentiles_expr}[1]",
    )


def estimate_daily_distinct_counts(raw_positions: DataFrame) -> DataFrame:
    """Estimate distinct customers, accounts and investments per institution and day.

    Subtotal and grand total rows have nulls in the rolled-up columns. They are computed by merging
    the daily sketches, which avoids rescanning the feed or duplicating its rows.
    """
    id_columns_by_metric = {
        "customers": "party_id",
        "accounts": "account_id",
        "investments": "investment_id",
    }
    sketches = aggregate_by(
        select_position_records(raw_positions),
        ["institution_id", "date(snapshot_created_at) AS sync_day"],
        records="count(*)",
        **{
            name: f"hll_sketch_agg({column}, {SKETCH_BITS})"
            for name, column in id_columns_by_metric.items()
        },
    )
    return sketches.cube("institution_id", "sync_day").agg(
        F.sum("records").alias("record_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns_by_metric
        ),
    )
