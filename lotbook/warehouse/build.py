"""Build canonical and published tables from raw feeds, with a quality gate after each layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.families import FAMILIES, case_by_family
from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.sql import string_literal
from lotbook.operators.checks import enforce_quality_gate
from lotbook.operators.groups import aggregate_by
from lotbook.plans.admission import judged_lots
from lotbook.plans.transactions import latest_transactions
from lotbook.quality import defects, gates
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.warehouse import audit
from lotbook.warehouse.canonical import (
    get_watermarks,
    store_run,
    upsert_lots,
    upsert_transactions,
)
from lotbook.warehouse.intake import filter_admissible_feeds
from lotbook.warehouse.layout import (
    CANONICAL_GATE,
    DEFECT_LEDGER,
    DIMENSION,
    ENVELOPE_GATE,
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    OUTPUT_GATE,
    REDELIVERY_LEDGER,
    TRANSACTIONS,
    Warehouse,
)
from lotbook.warehouse.publish import (
    PUBLISHED_TABLES,
    commit_published_tables,
    stage_published_tables,
    publish,
)
from lotbook.warehouse.refresh import (
    stage_refresh,
    refresh_published,
    get_unpublished_changes,
)
from lotbook.warehouse.staged import Staged

# The column summed as each table's control total in the summary.
CONTROL_TOTALS = {
    LOTS: "gross_amount",
    TRANSACTIONS: "gross_amount",
    HOLDINGS: "gross_amount_reported",
    MOVEMENTS: "gross_amount",
    DIMENSION: "NULL",
}


@dataclass(frozen=True)
class BuildOptions:
    """Options for a warehouse build.

    ``tables`` and ``checks`` enable table writes and quality checks. With ``strict``, a failed
    gate raises ``QualityGateError`` before any downstream table is replaced; otherwise the failure
    is recorded and the build continues. With ``incremental`` or ``backfill_from``, the canonical
    tables are upserted from their watermarks, or from that time, instead of being overwritten.
    """

    tables: bool = True
    checks: bool = True
    strict: bool = False
    incremental: bool = False
    backfill_from: date | None = None

    @property
    def upserts(self) -> bool:
        """Whether the canonical tables are upserted rather than overwritten."""
        return self.incremental or self.backfill_from is not None


FULL_BUILD = BuildOptions()


def build_canonical(
    warehouse: Warehouse, feeds: Feeds, options: BuildOptions = FULL_BUILD
) -> None:
    """Write the canonical lots and transactions tables."""
    lots = warehouse.table(LOTS)
    transactions = warehouse.table(TRANSACTIONS)
    if options.upserts:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_lots(lots, feeds.positions, options.backfill_from),
            lambda: upsert_transactions(
                transactions, feeds.transactions, options.backfill_from
            ),
        )
    else:
        run_concurrently(
            warehouse.spark,
            lambda: store_run(lots, judged_lots(feeds.positions)),
            lambda: store_run(transactions, latest_transactions(feeds.transactions)),
        )


def store_defect_ledger(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Overwrite the ledger of payload defects, partitioned by check."""
    return warehouse.table(DEFECT_LEDGER).replace(defects.build_defect_ledger(feeds))


def store_redelivery_ledger(
    warehouse: Warehouse, raw_positions: DataFrame
) -> DataFrame:
    """Overwrite the ledger of payloads delivered more than once."""
    return warehouse.table(REDELIVERY_LEDGER).replace(
        defects.find_feed_redeliveries(raw_positions)
    )


def _run_with_check(
    warehouse: Warehouse, check: Callable, task: Callable, strict: bool
) -> None:
    """Run a task concurrently with its input check, or run the check first if ``strict``."""
    if strict:
        check()
        task()
    else:
        run_concurrently(warehouse.spark, task, check)


def _store_gate_report(
    warehouse: Warehouse, name: str, report: DataFrame, strict: bool
) -> None:
    stored_report = warehouse.table(name).replace(report)
    if strict:
        enforce_quality_gate(name, stored_report)


def _ingest_feeds(
    warehouse: Warehouse, input_feeds: Feeds, options: BuildOptions
) -> None:
    """Run the first build phase: validate the raw rows and write the canonical tables."""
    spark = warehouse.spark
    feeds = filter_admissible_feeds(warehouse, input_feeds)
    if not options.checks:
        build_canonical(warehouse, feeds, options)
        return
    staged = Staged.of(feeds)
    positions, deliveries = staged.records()

    def validate_raw() -> None:
        envelope_report = gates.check_typed_envelopes(*staged)
        ledger = defects.build_defect_ledger_from_typed(positions, deliveries)
        run_concurrently(
            spark,
            lambda: warehouse.table(DEFECT_LEDGER).replace(ledger),
            lambda: warehouse.table(REDELIVERY_LEDGER).replace(
                defects.find_redelivered_lots(positions)
            ),
            lambda: _store_gate_report(
                warehouse, ENVELOPE_GATE, envelope_report, options.strict
            ),
        )

    def write_canonical() -> None:
        if options.tables and options.upserts:
            build_canonical(warehouse, feeds, options)
        elif options.tables:
            run_concurrently(
                spark,
                lambda: store_run(warehouse.table(LOTS), staged.judged_lots()),
                lambda: store_run(
                    warehouse.table(TRANSACTIONS), staged.latest_transactions()
                ),
            )

    _run_with_check(warehouse, validate_raw, write_canonical, options.strict)


def _validate_and_publish(warehouse: Warehouse, options: BuildOptions) -> None:
    """Run the second build phase: check canonical tables, then stage, check and commit outputs."""

    def validate_canonical() -> None:
        report = gates.check_canonical(
            warehouse.read(LOTS), warehouse.read(TRANSACTIONS)
        )
        _store_gate_report(warehouse, CANONICAL_GATE, report, options.strict)

    def write_published() -> None:
        staged_writes = stage_published_tables(warehouse) if options.tables else {}
        published_dfs = {
            name: staged_writes[name].rows if staged_writes else warehouse.read(name)
            for name in PUBLISHED_TABLES
        }
        report = gates.check_published(
            published_dfs, list(warehouse.declarations.values())
        )
        _store_gate_report(warehouse, OUTPUT_GATE, report, options.strict)
        commit_published_tables(warehouse, staged_writes)

    _run_with_check(warehouse, validate_canonical, write_published, options.strict)


def build(
    warehouse: Warehouse, feeds: Feeds, options: BuildOptions = FULL_BUILD
) -> None:
    """Build the warehouse. Safe to rerun, interrupt, or run concurrently with other jobs.

    Each phase is a separate job, so the second publishes the current state of the canonical
    tables, including any rows that another run added in between.
    """
    if not (options.tables or options.checks):
        return
    warehouse.run_job(lambda: _ingest_feeds(warehouse, feeds, options))
    if options.checks:
        warehouse.run_job(lambda: _validate_and_publish(warehouse, options))
    else:
        warehouse.run_job(lambda: publish(warehouse))


def _ingest_incremental(warehouse: Warehouse, input_feeds: Feeds, strict: bool) -> None:
    spark = warehouse.spark
    feeds = filter_admissible_feeds(warehouse, input_feeds)
    lots = warehouse.table(LOTS)
    transactions = warehouse.table(TRANSACTIONS)
    lot_watermarks, transaction_watermarks = run_concurrently(
        spark, lambda: get_watermarks(lots), lambda: get_watermarks(transactions)
    )
    staged = Staged.of(
        audit.select_rows_to_audit(
            warehouse, feeds, [lot_watermarks, transaction_watermarks]
        )
    )
    # A reprocessed sync includes old deliveries, which may have been superseded in another sync.
    watermark_expr = case_by_family(
        {
            family: string_literal(transaction_watermarks.get(family, ""))
            for family in FAMILIES
        }
    )
    new_transactions = staged.latest_transactions().filter(
        f"string(ingested_at) >= {watermark_expr}"
    )

    # Store findings before advancing the watermarks, so an interruption in between loses none.
    audit.record_findings(warehouse, staged, strict)
    run_concurrently(
        spark,
        lambda: store_run(lots, staged.judged_lots(), grains.LOT, lot_watermarks),
        lambda: store_run(
            transactions, new_transactions, grains.TRANSACTION, transaction_watermarks
        ),
    )


def publish_changes(warehouse: Warehouse, strict: bool = False) -> None:
    """Validate the canonical and published rows changed by the latest run, then commit them."""
    changes = get_unpublished_changes(warehouse)
    if changes is None:
        changed_dfs = [warehouse.read(LOTS), warehouse.read(TRANSACTIONS)]
    else:
        changed_dfs = [df.filter("added") for df in changes]
    canonical_report = gates.check_canonical(*changed_dfs)
    staged_writes = {}
    _run_with_check(
        warehouse,
        lambda: audit.record_gate_report(
            warehouse, CANONICAL_GATE, canonical_report, strict
        ),
        lambda: staged_writes.update(stage_refresh(warehouse)),
        strict,
    )
    if staged_writes:
        published_dfs = {name: staged_writes[name].rows for name in PUBLISHED_TABLES}
        report = gates.check_published(
            published_dfs, list(warehouse.declarations.values())
        )
        audit.record_gate_report(warehouse, OUTPUT_GATE, report, strict)
        commit_published_tables(warehouse, staged_writes)


def refresh(
    warehouse: Warehouse, feeds: Feeds, checks: bool = True, strict: bool = False
) -> None:
    """Ingest new rows and recompute only the published rows that they can affect.

    With ``checks``, updated syncs and changed rows go through the same checks as in a build,
    and the results are added to the audit history. With ``strict``, an error raises
    ``QualityGateError`` before any table that depends on the failing rows changes.
    """
    if checks or strict:
        warehouse.run_job(lambda: _ingest_incremental(warehouse, feeds, strict))
        warehouse.run_job(lambda: publish_changes(warehouse, strict))
    else:
        options = BuildOptions(checks=False, incremental=True)
        warehouse.run_job(lambda: _ingest_feeds(warehouse, feeds, options))
        warehouse.run_job(lambda: refresh_published(warehouse))


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return control totals per family for the five canonical and published tables."""

    def select_measures(name: str) -> DataFrame:
        df = warehouse.read(name)
        has_flags = "data_quality_flags" in df.columns
        return df.selectExpr(
            f"{string_literal(name)} AS table_name",
            "product_family",
            f"{'size(data_quality_flags) > 0' if has_flags else 'false'} AS flagged",
            f"CAST({CONTROL_TOTALS[name]} AS {MEASURE_TYPE}) AS gross",
        )

    return aggregate_by(
        reduce(DataFrame.unionByName, map(select_measures, CONTROL_TOTALS)),
        ["table_name", "product_family"],
        row_count="count(*)",
        flagged_rows="count_if(flagged)",
        gross_total="sum(gross)",
    )
