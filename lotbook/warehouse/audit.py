"""Audit history: the data quality findings that are new in each incremental run.

Every raw-row check is scoped to a single sync. A run therefore rechecks each sync that received
a row in full, and stores only the counts in excess of those already stored for that sync. A
conflict between two deliveries is counted when the second arrives, and reruns add nothing.
"""

from functools import reduce

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.fields import TRANSACTION
from lotbook.functions.sql import labels_where, string_literal
from lotbook.operators.checks import not_null, enforce_quality_gate
from lotbook.operators.groups import semi_join, aggregate_by
from lotbook.operators.owners import apply_per_owner
from lotbook.plans.staging import (
    ENVELOPE_COLUMNS,
    position_envelopes,
    transaction_envelopes,
)
from lotbook.quality import defects, gates
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.warehouse.canonical import Watermarks, arrived_since, filter_by_syncs
from lotbook.warehouse.layout import ENVELOPE_GATE, RUN_FINDINGS, RUN_GATES, Warehouse
from lotbook.warehouse.staged import Staged

ERROR, WARN = "error", "warn"
# The check name and severity used to store a sync's total record count.
_RECORDS, _INFO = "records", "info"

_SYNC_KEYS = (*defects.RECORD_TYPE_KEY, "snapshot_id")
_NULL_INGESTED_AT_CHECK = "not_null:ingested_at"


def _count_check_failures(staged: Staged) -> DataFrame:
    """Count each check's failures in complete syncs as ``n``, at the finest available grain."""

    def count_rows(df: DataFrame, severity: str, *group_exprs: str) -> DataFrame:
        keys = [*_SYNC_KEYS, *group_exprs, f"'{severity}' AS severity"]
        return aggregate_by(df, list(dict.fromkeys(keys)), n="count(*)")

    def count_duplicate_keys(
        df: DataFrame, severity: str, check: str, *keys: str
    ) -> DataFrame:
        key_counts = apply_per_owner(
            df,
            ["snapshot_id"],
            lambda syncs: count_rows(
                syncs, severity, f"'{check}' AS check_name", *keys
            ),
            order=keys,
        )
        return key_counts.filter("n > 1").selectExpr("* EXCEPT (n)", "1L AS n")

    def count_nulls(df: DataFrame, *required_columns: str) -> DataFrame:
        failed_checks_expr = (
            f"explode({labels_where(not_null(required_columns))}) AS check_name"
        )
        return count_rows(
            df.selectExpr(*_SYNC_KEYS, failed_checks_expr), ERROR, "check_name"
        )

    records = staged.records()
    ledger = defects.build_defect_ledger_from_typed(*records)
    count_dfs = [
        *(count_rows(df, _INFO, f"'{_RECORDS}' AS check_name") for df in records),
        count_nulls(staged.positions, *ENVELOPE_COLUMNS),
        count_nulls(staged.deliveries, *ENVELOPE_COLUMNS, "transaction_id"),
        count_duplicate_keys(staged.positions, ERROR, "grain", *gates.POSITION_GRAIN),
        count_duplicate_keys(staged.deliveries, ERROR, "grain", *gates.DELIVERY_GRAIN),
        count_duplicate_keys(records.positions, WARN, "redelivery", "investment_id"),
        count_rows(ledger, WARN, *ledger.columns),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs)


def select_rows_to_audit(
    warehouse: Warehouse, feeds: Feeds, feed_watermarks: list[Watermarks]
) -> Feeds:
    """Return complete syncs with a row since the watermark or a new invalid ``ingested_at``."""
    history = warehouse.table(RUN_FINDINGS)

    def filter_feed(
        raw: DataFrame, watermarks: Watermarks, is_transactions: bool
    ) -> DataFrame:
        if not watermarks:
            return raw
        parse_envelopes = (
            transaction_envelopes if is_transactions else position_envelopes
        )
        null_counts = (
            parse_envelopes(raw)
            .filter("ingested_at IS NULL")
            .selectExpr(*grains.SYNC, "1L AS n")
        )
        if history.exists:
            feed_filter = f"(record_kind = '{TRANSACTION}') = {is_transactions}"
            stored_counts = history.read_with_replaced().filter(
                f"check_name = '{_NULL_INGESTED_AT_CHECK}' AND {feed_filter}"
            )
            null_counts = null_counts.union(
                stored_counts.selectExpr(*grains.SYNC, "-n")
            )
        syncs_with_new_nulls = (
            aggregate_by(null_counts, grains.SYNC, n="sum(n)").filter("n > 0").drop("n")
        )
        updated_syncs = parse_envelopes(arrived_since(raw, watermarks)).select(
            *grains.SYNC
        )
        return filter_by_syncs(raw, updated_syncs.union(syncs_with_new_nulls))

    return Feeds(
        *run_concurrently(
            warehouse.spark,
            lambda: filter_feed(
                feeds.positions, feed_watermarks[0], is_transactions=False
            ),
            lambda: filter_feed(
                feeds.transactions, feed_watermarks[1], is_transactions=True
            ),
        )
    )


def _store_findings(warehouse: Warehouse, counts: DataFrame, run_number: int) -> None:
    group_keys = [name for name in counts.columns if name != "n"]
    new_findings = aggregate_by(counts, group_keys, n="sum(n)").filter("n > 0")
    run_findings = new_findings.selectExpr(f"{run_number}L AS run_number", "*")
    warehouse.table(RUN_FINDINGS).upsert(
        run_findings, ["run_number"], notes={"run": run_number}
    )


def record_findings(warehouse: Warehouse, staged: Staged, strict: bool = False) -> None:
    """Store new findings for the complete syncs in ``staged`` under the next run number.

    With ``strict``, any error in those syncs, new or not, then raises ``QualityGateError``.
    """
    history = warehouse.table(RUN_FINDINGS)
    counts = _count_check_failures(staged)
    if history.exists:
        audited_syncs = staged.positions.select(*_SYNC_KEYS).union(
            staged.deliveries.select(*_SYNC_KEYS)
        )
        stored_counts = semi_join(
            history.read_with_replaced(), audited_syncs, _SYNC_KEYS
        ).select(*counts.columns)
        counts = counts.unionByName(stored_counts.selectExpr("* EXCEPT (n)", "-n AS n"))
    _store_findings(warehouse, counts, history.notes.get("run", 0) + 1)
    if strict:
        enforce_quality_gate(ENVELOPE_GATE, gates.check_typed_envelopes(*staged))


def record_batch_findings(
    warehouse: Warehouse, staged: Staged, run_number: int, strict: bool = False
) -> None:
    """Store a micro-batch's findings, replacing any earlier attempt with the same ``run_number``.

    A stream does not reread a sync's earlier rows, so conflicts across batches are not detected.
    """
    _store_findings(warehouse, _count_check_failures(staged), run_number)
    if strict:
        enforce_quality_gate(ENVELOPE_GATE, gates.check_typed_envelopes(*staged))


def record_gate_report(
    warehouse: Warehouse, gate: str, report: DataFrame, strict: bool = False
) -> None:
    """Store a quality gate's report on the rows changed by the latest run.

    The report's first column (product family or table name) is stored as ``subject``.
    """
    run_number, (subject_column, *result_columns) = (
        warehouse.table(RUN_FINDINGS).notes["run"],
        report.columns,
    )
    run_report = report.selectExpr(
        f"{run_number}L AS run_number",
        f"{string_literal(gate)} AS gate",
        f"{subject_column} AS subject",
        *result_columns,
    )
    stored_report = warehouse.table(RUN_GATES).upsert(
        run_report, ["run_number", "gate"]
    )
    if strict:
        enforce_quality_gate(gate, stored_report)


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return ``new_failures`` and ``new_records`` per run, family, record kind and check."""
    run_keys = ["run_number", *defects.RECORD_TYPE_KEY]
    totals = aggregate_by(
        warehouse.read(RUN_FINDINGS),
        [*run_keys, "check_name", "severity"],
        new_failures="sum(n)",
    )
    record_count_expr = f"sum(IF(check_name = '{_RECORDS}', new_failures, 0))"
    return totals.selectExpr(
        "*",
        f"{record_count_expr} OVER (PARTITION BY {', '.join(run_keys)}) AS new_records",
    ).filter(f"check_name <> '{_RECORDS}'")
