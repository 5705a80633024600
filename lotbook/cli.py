"""Lotbook CLI. Jobs handle ordering, state and retries, so schedulers only need these commands."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators.checks import QualityGateError
from lotbook.operators.groups import aggregate_by
from lotbook.plans.staging import build_family_datasets
from lotbook.quality.freshness import (
    DEFAULT_THRESHOLDS,
    FreshnessThresholds,
    check_feed_freshness,
)
from lotbook.reports import REPORTS
from lotbook.session import start_session
from lotbook.sources.feeds import (
    FILES_PER_BATCH,
    Feeds,
    has_feeds,
    read_feeds,
    read_input,
    stream_feeds,
)
from lotbook.streaming import landing, monitors, wealth
from lotbook.streaming.running import await_all
from lotbook.warehouse import audit, erasure, intake, retention, schema_changes
from lotbook.warehouse.build import BuildOptions, build, refresh, table_summary
from lotbook.warehouse.clustering import cluster_table
from lotbook.warehouse.layout import (
    DIMENSION,
    GATES,
    HOLDINGS,
    MOVEMENTS,
    RAW_TABLES,
    Warehouse,
)
from lotbook.warehouse.publish import build_catalog
from lotbook.wealth import export

EXIT_OK = 0
EXIT_NEEDS_ATTENTION = 1

_MAX_DISPLAY_ROWS = 200


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)
    return EXIT_OK


def _load_source_feeds(warehouse: Warehouse, args: argparse.Namespace) -> Feeds:
    return (
        read_feeds(warehouse.spark, args.data) if args.data else warehouse.raw_feeds()
    )


def _open_warehouse_with_consent(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse for ingestion, with consent filtering if requested."""
    if args.consented_only and not args.data:
        raise SystemExit(
            "--consented-only reads the consents from the folder given as --data"
        )
    load_consents = (
        partial(read_input, spark, args.data, "consents")
        if args.consented_only
        else None
    )
    return Warehouse(spark, args.warehouse, consents=load_consents)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the feeds into the raw tables in overwrite or append mode."""
    feeds = read_feeds(spark, args.data)
    warehouse = _open_warehouse_with_consent(spark, args)
    if warehouse.consents:
        _show(intake.count_by_consent_status(feeds, warehouse.consents()))
    (intake.append_raw if args.append else intake.load_raw)(warehouse, feeds)
    _show(intake.raw_inventory(warehouse.raw_feeds()))
    return EXIT_OK


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the tables, run the data quality checks, or both."""
    warehouse = _open_warehouse_with_consent(spark, args)
    options = BuildOptions(
        tables=args.only != "checks",
        checks=args.only != "tables",
        strict=args.strict,
        incremental=args.incremental,
        backfill_from=args.backfill_from,
    )
    build(warehouse, _load_source_feeds(warehouse, args), options)
    _show(table_summary(warehouse).orderBy("table_name", "product_family"))
    for gate in GATES if options.checks else ():
        print(f"Failed checks of {gate}:")
        _show(warehouse.read(gate).filter("status = 'error'"))
    return EXIT_OK


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate and ingest new records, recomputing only the affected holdings."""
    warehouse = _open_warehouse_with_consent(spark, args)
    refresh(warehouse, _load_source_feeds(warehouse, args), strict=args.strict)
    return EXIT_OK


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the freshness of both feeds."""
    thresholds = FreshnessThresholds(args.warn_after, args.error_after)
    results = check_feed_freshness(
        read_feeds(spark, args.data), args.as_of, thresholds
    ).collect()
    for feed, latest_arrival, age_seconds, status in results:
        print(
            f"{feed}: {status} (newest arrival {latest_arrival}, {age_seconds} seconds old)"
        )
    return (
        EXIT_NEEDS_ATTENTION
        if any(row.status == "error" for row in results)
        else EXIT_OK
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write customers' holdings and movements as CSV files."""
    customers = args.party or export.get_export_requesters(
        read_input(spark, args.data, "party_requests")
    )
    tables = map(
        Warehouse(spark, args.warehouse).read, (HOLDINGS, MOVEMENTS, DIMENSION)
    )
    export_results = export.export_customers(*tables, customers, args.target)
    status_counts = dict(
        aggregate_by(export_results, ["status"], files="count(*)").collect()
    )
    print(status_counts)
    return EXIT_NEEDS_ATTENTION if export.STATUS_EMPTY in status_counts else EXIT_OK


def _report_removal(removal: erasure.RemovalResult) -> int:
    _show(removal.report)
    for path in removal.left_to_expire:
        print(f"left to expire: {path}")
    return EXIT_NEEDS_ATTENTION if removal.left_to_expire else EXIT_OK


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Delete the data of customers who requested erasure or revoked all consent."""
    inputs = (
        read_input(spark, args.data, name) for name in ("party_requests", "consents")
    )
    warehouse = Warehouse(spark, args.warehouse)
    customers = erasure.find_customers_to_erase(*inputs)
    feeds = read_feeds(spark, args.data) if has_feeds(spark, args.data) else None
    return _report_removal(erasure.erase_customers(warehouse, customers, feeds))


def _purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Purge old raw records that newer ones have superseded."""
    return _report_removal(
        retention.purge_raw(Warehouse(spark, args.warehouse), args.before)
    )


def _cluster(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact published tables and any tables with patches into large, sorted files."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.stored_tables():
        if name in warehouse.declarations or warehouse.table(name).head.patches:
            warehouse.run_job(partial(cluster_table, warehouse, name))
    return EXIT_OK


def _show_catalog(spark: SparkSession, args: argparse.Namespace) -> int:
    """Describe every column of the published tables."""
    return _output_result(build_catalog(Warehouse(spark, args.warehouse)), args)


def _show_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the new findings from each refresh or micro-batch, most recent first."""
    runs = audit.run_history(Warehouse(spark, args.warehouse))
    return _output_result(runs.orderBy("run_number", ascending=False), args)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the directories not referenced by any current table version."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.written_tables():
        for path in warehouse.table(name).superseded():
            print(path)
    return EXIT_OK


def _replay_schema(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the next schema version of the holdings table over the full history."""
    warehouse = Warehouse(spark, args.warehouse)
    change = schema_changes.ADD_QUANTITY_SOURCE
    schema_changes.replay_change(warehouse, change, args.strict)
    _show(schema_changes.compare_versions(warehouse, change.declaration))
    return EXIT_OK


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate feed files as they arrive and update the tables, wealth page and monitors."""
    streams = stream_feeds(spark, args.data, args.files_per_batch)
    monitor_streams = stream_feeds(
        monitors.create_monitor_session(spark), args.data, args.files_per_batch
    )
    open_warehouse = partial(_open_warehouse_with_consent, spark, args)
    await_all(
        wealth.maintain_wealth_page(
            open_warehouse(), streams, args.every, checks=True, strict=args.strict
        ),
        monitors.maintain_defect_counts(
            open_warehouse(), monitor_streams.positions, args.every
        ),
        monitors.maintain_feed_stalls(open_warehouse(), monitor_streams, args.every),
    )
    return EXIT_OK


def _land(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append new feed files to a landing directory with exactly-once semantics."""

    def open_streams() -> Feeds:
        streams = stream_feeds(spark, args.data, args.files_per_batch)
        if args.consented_only:
            streams = intake.filter_consented_feeds(
                streams, read_input(spark, args.data, "consents")
            )
        if args.warehouse:
            streams = intake.filter_admissible_feeds(
                Warehouse(spark, args.warehouse), streams
            )
        return streams

    landing.run_landing_streams(spark, open_streams, args.target, args.every)
    return EXIT_OK


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run SQL against the warehouse tables and the raw and staged feeds in a data directory."""
    if args.warehouse:
        Warehouse(spark, args.warehouse).register_views()
    if args.data:
        feeds = read_feeds(spark, args.data)
        for name, df in zip(RAW_TABLES, feeds, strict=True):
            df.createOrReplaceTempView(name)
        for (family, kind), df in build_family_datasets(feeds).items():
            df.createOrReplaceTempView(f"{family}_{kind}")
    return _output_result(spark.sql(args.statement), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named report directly against the feeds."""
    return _output_result(REPORTS[args.name](spark, args.data), args)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "--warehouse": {"help": "the root folder of the warehouse"},
    "--data": {
        "help": "the folder that holds raw_positions.parquet and the other inputs"
    },
    "--target": {"help": "the folder to write to"},
    "--output": {
        "help": f"a new folder for all rows; otherwise {_MAX_DISPLAY_ROWS} are shown"
    },
    "--only": {"choices": ["tables", "checks"], "help": "run one half of the build"},
    "--strict": {"action": "store_true", "help": "stop at the first failed gate"},
    "--incremental": {
        "action": "store_true",
        "help": "read only from the stored marks",
    },
    "--consented-only": {
        "action": "store_true",
        "help": "refuse rows without a live consent",
    },
    "--backfill-from": {
        "type": datetime.fromisoformat,
        "help": "read again from this UTC time",
    },
    "--append": {
        "action": "store_true",
        "help": "keep the rows that are stored already",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "keep all from this UTC time on",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "a UTC time; by default now"},
    "--warn-after": {
        "type": _parse_minutes,
        "default": DEFAULT_THRESHOLDS.warn_after,
        "help": "minutes",
    },
    "--error-after": {
        "type": _parse_minutes,
        "default": DEFAULT_THRESHOLDS.error_after,
        "help": "minutes",
    },
    "--every": {
        "help": "run a batch this often, e.g. '5 minutes'; otherwise stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "per feed, at most",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, required: str, optional: str = ""):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("load", _load, "--warehouse --data", "--consented-only --append")
    ingest_options = "--data --consented-only --strict"
    add_command(
        "build",
        _build,
        "--warehouse",
        f"{ingest_options} --only --incremental --backfill-from",
    )
    add_command("refresh", _refresh, "--warehouse", ingest_options)
    add_command("history", _show_history, "--warehouse", "--output")
    add_command("catalog", _show_catalog, "--warehouse", "--output")
    add_command(
        "freshness", _check_freshness, "--data", "--as-of --warn-after --error-after"
    ).set_defaults(as_of=datetime.now(UTC))
    customer_options = add_command(
        "export", _export, "--warehouse --target"
    ).add_mutually_exclusive_group(required=True)
    customer_options.add_argument(
        "--party", action="append", help="a customer id; may be repeated"
    )
    customer_options.add_argument(
        "--data", help="export for the requests in this folder's party_requests"
    )
    add_command("erase", _erase, "--warehouse --data")
    add_command("purge", _purge, "--warehouse --before")
    add_command("cluster", _cluster, "--warehouse")
    add_command("superseded", _list_superseded, "--warehouse")
    add_command("replay-schema", _replay_schema, "--warehouse", "--strict")
    streaming_options = "--consented-only --every --files-per-batch"
    add_command("land", _land, "--data --target", f"--warehouse {streaming_options}")
    add_command(
        "stream", _stream, "--warehouse --data", f"--strict {streaming_options}"
    )
    add_command("sql", _run_sql, "", "--warehouse --data --output").add_argument(
        "statement"
    )
    add_command("report", _run_report, "--data", "--output").add_argument(
        "name", choices=REPORTS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(start_session("lotbook"), args)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return EXIT_NEEDS_ATTENTION
