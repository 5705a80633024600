"""Data quality gates, ledgers and summaries for the feeds in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotbook.plans.admission import judged_lots
from lotbook.quality import defects, gates, probes, published_flags, resolution
from lotbook.quality.freshness import (
    DEFAULT_THRESHOLDS,
    FreshnessThresholds,
    check_feed_freshness,
)
from lotbook.sources.feeds import read_feeds, read_positions
from lotbook.warehouse.build import store_defect_ledger, store_redelivery_ledger
from lotbook.warehouse.layout import HOLDINGS, LOTS, MOVEMENTS, TRANSACTIONS, Warehouse
from lotbook.warehouse.publish import PUBLISHED_TABLES
from lotbook.warehouse.temporary import build_temporary_warehouse


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 11, 1),
    limits: FreshnessThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check whether each feed is stale at ``as_of``, based on its latest ingestion time."""
    return check_feed_freshness(read_feeds(spark, data_dir), as_of, limits)


def envelope_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the error-level checks on delivery metadata and grain."""
    return gates.check_envelopes(read_feeds(spark, data_dir), strict)


def canonical_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the error-level checks on the canonical lots, transactions and holdings."""
    warehouse = build_temporary_warehouse(spark, data_dir, [])
    return gates.check_canonical(
        warehouse.read(LOTS), warehouse.read(TRANSACTIONS), strict
    )


def output_contract_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the error-level checks on the published tables' schema, grain and required values."""
    warehouse = build_temporary_warehouse(spark, data_dir, PUBLISHED_TABLES)
    tables = {name: warehouse.read(name) for name in PUBLISHED_TABLES}
    return gates.check_published(tables, strict=strict)


def defect_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of all provider defects found in payloads."""
    return store_defect_ledger(Warehouse.temporary(spark), read_feeds(spark, data_dir))


def lot_redelivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of lots whose payload was delivered more than once in a sync."""
    return store_redelivery_ledger(
        Warehouse.temporary(spark), read_positions(spark, data_dir)
    )


def defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure count of each warning-level check and its rate within the record kind."""
    return defects.compute_failure_rates(read_feeds(spark, data_dir))


def defect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each defect to its source institutions so it can be reported to them."""
    return defects.attribute_defects_to_institutions(
        defects.build_defect_ledger(read_feeds(spark, data_dir))
    )


def enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each invalid enum value."""
    return defects.count_invalid_enum_values(read_feeds(spark, data_dir))


def top_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common malformed values per tax id, ISIN and purchase date field."""
    return defects.get_top_malformed_values(read_positions(spark, data_dir))


def cnpj_decimal_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tax ids that gained a decimal point from being cast to a numeric type."""
    return probes.count_dotted_tax_ids(read_positions(spark, data_dir))


def record_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a negative amount, a date after their sync, or value but zero quantity."""
    return probes.find_implausible_records(read_feeds(spark, data_dir))


def balance_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each balance's gross amount is within 0.02% of quantity times price."""
    return probes.check_balance_arithmetic(read_positions(spark, data_dir))


def repair_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that each repair corrects or sets to null."""
    return resolution.summarize_repairs(read_positions(spark, data_dir))


def admission_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lot counts and reported value by institution and admission status."""
    return resolution.summarize_admissions(judged_lots(read_positions(spark, data_dir)))


def filler_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placeholder values that providers send instead of a real quantity or tax."""
    return probes.find_placeholder_values(read_positions(spark, data_dir))


def flag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quality flag in the published fact tables, per institution and product family."""
    fact_tables = (HOLDINGS, MOVEMENTS)
    warehouse = build_temporary_warehouse(spark, data_dir, fact_tables)
    return published_flags.count_flags(
        {name: warehouse.read(name) for name in fact_tables}
    )


def holdings_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published holdings for which the provider left an expected field empty."""
    holdings = build_temporary_warehouse(spark, data_dir, [HOLDINGS]).read(HOLDINGS)
    return published_flags.find_holdings_with_missing_fields(holdings)
