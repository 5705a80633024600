"""Queries that compute each layer of the model from the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.domain import grains
from lotbook.plans import (
    admission,
    dimension,
    holdings,
    lots,
    movements,
    staging,
    transactions,
)
from lotbook.plans.replay import replay_movements
from lotbook.sources.feeds import read_positions, read_transactions
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, LOTS, MOVEMENTS, Warehouse
from lotbook.warehouse.temporary import (
    build_ledger_inputs,
    build_temporary_warehouse,
    build_temporary_movements,
)


def _materialize_by_family(name: str, staged: DataFrame) -> DataFrame:
    """Write staged records as one dataset per family and read them back as one DataFrame."""
    return Warehouse.temporary(staged.sparkSession).table(name).replace(staged)


def stage_position_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every instrument payload as typed columns, without repairs."""
    return _materialize_by_family(
        "staged_details", staging.parse_details(read_positions(spark, data_dir))
    )


def stage_position_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every valuation payload as typed columns, without repairs."""
    return _materialize_by_family(
        "staged_balances", staging.parse_balances(read_positions(spark, data_dir))
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every transaction delivery as typed columns, without repairs."""
    staged = staging.parse_transactions(read_transactions(spark, data_dir))
    return _materialize_by_family("staged_transactions", staged)


def canonical_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's latest detail and balances, repaired, with its security's natural key."""
    return lots.build_canonical_lots(read_positions(spark, data_dir))


def lot_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's status: admitted, rejected as duplicate or stale, or quarantined."""
    lot_admissions = admission.with_holding_key(
        admission.get_lot_admissions(read_positions(spark, data_dir))
    )
    return lot_admissions.select(
        *grains.LOT,
        "account_id",
        "natural_key",
        "holding_key",
        "quantity",
        "gross_amount",
        "admission",
        "zero_copy_dropped",
    )


def lot_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's data quality flags for defects that could not be repaired."""
    flagged_lots = admission.judged_lots(read_positions(spark, data_dir))
    return flagged_lots.select(*grains.LOT, "admission", "data_quality_flags")


def canonical_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each transaction."""
    return transactions.latest_transactions(read_transactions(spark, data_dir))


def fct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the movement ledger, excluding reissued duplicates."""
    return build_temporary_movements(spark, data_dir)


def dropped_movement_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reissued duplicates dropped from the ledger, with the retained row's ids."""
    return movements.get_dropped_duplicates(*build_ledger_inputs(spark, data_dir))


def holding_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each holding's quantity from its movements and flag incomplete ledgers."""
    return replay_movements(fct_movements(spark, data_dir))


def holding_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admitted lots by sync, account and security, with a weighted price."""
    valuations = holdings.compute_valuation(
        admission.judged_lots(read_positions(spark, data_dir))
    )
    return holdings.cast_derived_measures_to_float(valuations.drop("lot_flags"))


def holding_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each holding's data quality flags from its lots, adjacent syncs and ledger."""
    warehouse = build_temporary_warehouse(spark, data_dir, [MOVEMENTS])
    flagged_holdings = holdings.flag_holdings(
        warehouse.read(LOTS), warehouse.read(MOVEMENTS)
    )
    return flagged_holdings.select(
        *grains.HOLDING_IN_SYNC, "snapshot_created_at", "data_quality_flags"
    )


def fct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per holding and sync, with resolved and provider-reported values."""
    published = build_temporary_warehouse(spark, data_dir, [HOLDINGS]).read(HOLDINGS)
    return holdings.cast_derived_measures_to_float(published)


def dim_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each security's latest known attributes."""
    securities = dimension.security_dimension(
        admission.judged_lots(read_positions(spark, data_dir))
    )
    return Warehouse.temporary(spark).table(DIMENSION).replace(securities)
