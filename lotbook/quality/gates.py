"""Error-level quality gates between layers. Each gate returns a report with one row per check.

In strict mode, a gate raises ``QualityGateError`` if any check reports an error.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain import flags, grains
from lotbook.domain.families import FAMILIES, in_families
from lotbook.domain.fields import BALANCES, DETAIL, INDEXERS, TRANSACTION
from lotbook.domain.published import PUBLISHED, TableContract
from lotbook.functions.parsing import is_full_match
from lotbook.functions.repairs import CNPJ_PATTERN, MINIMUM_DATE
from lotbook.functions.sql import string_literal, is_in
from lotbook.operators.checks import (
    diff_schemas,
    not_null,
    enforce_quality_gate,
    run_checks,
)
from lotbook.plans.holdings import compute_valuation
from lotbook.plans.lots import CNPJ_COLUMNS
from lotbook.plans.staging import (
    ENVELOPE_COLUMNS,
    position_envelopes,
    transaction_envelopes,
    parse_delivery_records,
)
from lotbook.sources.feeds import Feeds

# Columns that uniquely identify a delivery within a family and record kind.
POSITION_GRAIN = ("snapshot_id", "investment_id", "ingested_at")
DELIVERY_GRAIN = ("snapshot_id", "payload_source", "investment_id", "transaction_id")

_LOT_REQUIRED_COLUMNS = (
    "snapshot_id",
    "investment_id",
    "ingested_at",
    "admission",
    "data_quality_flags",
)

_LOT_CHECKS = {
    "lot_required": " OR ".join(not_null(_LOT_REQUIRED_COLUMNS).values()),
    "admission_enum": f"NOT {is_in('admission', flags.ADMISSIONS)}",
    "cnpj_clean": " OR ".join(
        f"NOT {is_full_match(column, CNPJ_PATTERN)}" for column in CNPJ_COLUMNS
    ),
    "purchase_date_clean": f"purchase_date = {MINIMUM_DATE}",
    "indexer_enum": f"NOT {is_in('indexer', INDEXERS)}",
}


def _evaluate_gate(name: str, reports: Sequence[DataFrame], strict: bool) -> DataFrame:
    report = reduce(DataFrame.unionByName, reports)
    if strict:
        enforce_quality_gate(name, report)
    return report


def check_envelopes(feeds: Feeds, strict: bool = False) -> DataFrame:
    """Check that deliveries are unique and have complete metadata, per family and record kind."""
    deliveries = parse_delivery_records(
        transaction_envelopes(feeds.transactions), ["transaction_id"]
    )
    return _check_envelopes(position_envelopes(feeds.positions), deliveries, strict)


def check_typed_envelopes(
    positions: DataFrame, deliveries: DataFrame, strict: bool = False
) -> DataFrame:
    """Run the envelope checks on records with timestamps and ``transaction_id`` already parsed."""
    return _check_envelopes(positions, deliveries, strict, owner="snapshot_id")


def _check_envelopes(
    positions: DataFrame, deliveries: DataFrame, strict: bool, owner: str | None = None
) -> DataFrame:
    reports = [
        run_checks(
            positions,
            unique=("grain", POSITION_GRAIN),
            failing=not_null(ENVELOPE_COLUMNS),
            per={"product_family": FAMILIES, "record_kind": [DETAIL, BALANCES]},
            owner=owner,
        ),
        run_checks(
            deliveries,
            unique=("grain", DELIVERY_GRAIN),
            failing=not_null([*ENVELOPE_COLUMNS, "transaction_id"]),
            per={"product_family": FAMILIES, "record_kind": [TRANSACTION]},
            owner=owner,
        ),
    ]
    return _evaluate_gate("envelope_gate", reports, strict)


def check_canonical(
    lots: DataFrame, transactions: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate the output of repair, admission and deduplication for each family."""
    by_family = {"product_family": FAMILIES}
    reports = [
        run_checks(
            lots, unique=("lot_key", grains.LOT), failing=_LOT_CHECKS, per=by_family
        ),
        run_checks(
            transactions, unique=("transaction_key", grains.TRANSACTION), per=by_family
        ),
        run_checks(
            compute_valuation(lots),
            unique=("holding_key", grains.HOLDING_IN_SYNC),
            per=by_family,
        ),
    ]
    return _evaluate_gate("canonical_gate", reports, strict)


def _check_table_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    missing_columns = {
        column: F.lit(None) for column in contract.columns if column not in df.columns
    }
    report = run_checks(
        df.withColumns(missing_columns),
        unique=("unique", contract.unique),
        failing={
            "family_enum": f"NOT {in_families(FAMILIES)}",
            **not_null(contract.not_null),
        },
        known={"schema": len(diff_schemas(dict(df.dtypes), contract.columns))},
        owner="account_id" if "account_id" in contract.unique else None,
    )
    return report.selectExpr(f"{string_literal(contract.name)} AS table_name", "*")


def check_published(
    tables: Mapping[str, DataFrame],
    contracts: Sequence[TableContract] = PUBLISHED,
    strict: bool = False,
) -> DataFrame:
    """Validate each published table's schema, grain and required values against its contract."""
    reports = [
        _check_table_contract(tables[contract.name], contract) for contract in contracts
    ]
    return _evaluate_gate("output_contract_gate", reports, strict)
