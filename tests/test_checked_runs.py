"""Tests for incremental quality checks, audit history and the number of rows a run scans."""

import pytest

from lotbook.domain.families import TREASURE
from lotbook.operators.checks import QualityGateError
from lotbook.operators.groups import constant_rows
from lotbook.streaming import canonical as streamed
from lotbook.streaming.wealth import absorb_checked
from lotbook.warehouse.audit import select_rows_to_audit, run_history
from lotbook.warehouse.build import build, refresh
from lotbook.warehouse.erasure import erase_customers
from lotbook.warehouse.layout import (
    HOLDINGS,
    LOTS,
    RUN_FINDINGS,
    RUN_GATES,
    TRANSACTIONS,
    Warehouse,
)
from tests.comparing import collect_by_key
from tests.made_up import FeedBuilder, make_timestamp


def test_failure_is_recorded_only_by_first_run_that_detects_it(
    spark, made_up, warehouse
):
    made_up.equity("a", "AAA3", 5, 50, price=99)
    made_up.trade("a", "buy", 5)
    refresh(warehouse, made_up.read(spark))
    made_up.balances("a", quantity=5, ingested_at=make_timestamp(3))
    made_up.trade("a", "buy", 5, ingested_at=make_timestamp(3))
    made_up.detail("b", sync=0, ingested_at="0 o'clock")

    for _ in range(2):
        refresh(warehouse, made_up.read(spark))

    history_df = run_history(warehouse)
    assert collect_by_key(
        "run_number check_name", history_df, "severity", "new_failures", "new_records"
    ) == {
        (1, "gross_mismatch"): ("warn", 1, 1),
        (2, "redelivery"): ("warn", 1, 1),
        (2, "grain"): ("error", 1, 1),
        (2, "not_null:ingested_at"): ("error", 1, 0),
    }
    warnings_df = warehouse.read(RUN_FINDINGS).filter("severity = 'warn'")
    assert collect_by_key("run_number", warnings_df, "investment_id") == {
        1: "a",
        2: "a",
    }
    failed_df = warehouse.read(RUN_GATES).filter("run_number = 2 AND status = 'error'")
    assert collect_by_key("subject", failed_df, "check_name") == {
        HOLDINGS: "not_null:reference_date"
    }


@pytest.mark.parametrize(
    ("gate", "spoil", "has_lots"),
    [
        ("envelope_gate", lambda feeds: feeds.trade("a", None, 1), False),
        (
            "canonical_gate",
            lambda feeds: feeds.detail("b", family=TREASURE, indexer="cdi"),
            True,
        ),
        (
            "output_contract_gate",
            lambda feeds: feeds.trade("a", "t", 1, movement_type=None),
            True,
        ),
    ],
)
def test_strict_refresh_stops_at_failed_gate_on_every_attempt(
    spark, made_up, warehouse, gate, spoil, has_lots
):
    made_up.equity("a", "AAA3", 5, 50)
    spoil(made_up)
    feeds = made_up.read(spark)

    for _ in range(2):
        with pytest.raises(QualityGateError, match=gate):
            refresh(warehouse, feeds, strict=True)

    assert warehouse.table(LOTS).exists == has_lots
    assert not warehouse.table(HOLDINGS).exists


def test_erasure_deletes_findings_for_rows_rejected_by_strict_run(
    spark, made_up, warehouse
):
    for sync, customer in enumerate(["leaver", "stayer"], 1):
        made_up.equity(
            f"of {customer}", "AAA3", 5, 50, sync, price=99, party_id=customer
        )
        made_up.trade(f"of {customer}", None, 1, sync=sync, party_id=customer)
    feeds = made_up.read(spark)
    with pytest.raises(QualityGateError):
        refresh(warehouse, feeds, strict=True)

    erase_customers(
        warehouse, constant_rows(spark, [["leaver"]], party_id="STRING"), feeds
    )

    findings = (
        warehouse.read(RUN_FINDINGS).select("snapshot_id", "investment_id").collect()
    )
    assert set(map(tuple, findings)) == {("S2", None), ("S2", "of stayer")}


def test_checked_batch_is_read_once_and_merged_with_unchecked_batches(
    spark, tmp_path, warehouse
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def make_batch(day, quantity):
        builder = FeedBuilder(tmp_path / f"day-{day}")
        builder.equity("a", "AAA3", quantity, 50, ingested_at=make_timestamp(day))
        builder.trade("a", "buy", quantity, ingested_at=make_timestamp(day))
        builder.trade("a", "unstamped", 1, ingested_at="0 o'clock")
        return builder.read(spark)

    first_batch = make_batch(2, quantity=5)
    streamed.absorb_positions(warehouse, first_batch.positions)
    streamed.absorb_transactions(warehouse, first_batch.transactions)
    second_batch = make_batch(3, quantity=7).each(
        lambda df: df.mapInArrow(count_rows, df.schema)
    )

    absorb_checked(warehouse, second_batch.combined(), run=1)

    assert rows_read.value == 4
    assert collect_by_key("investment_id", warehouse.read(LOTS), "quantity") == {"a": 7}
    assert collect_by_key(
        "transaction_id", warehouse.read(TRANSACTIONS), "quantity"
    ) == {"buy": 7}


def test_checked_build_reads_each_payload_once(spark, made_up, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    made_up.equity("a", "AAA3", 5, 50)
    made_up.trade("a", "buy", 5)

    build(
        warehouse,
        made_up.read(spark).each(lambda df: df.mapInArrow(count_rows, df.schema)),
    )

    assert rows_read.value == 3


def count_scanned_payloads(df, column="_json"):
    """Execute ``df`` and count the rows output by Parquet scans that read the given wide column."""
    df.collect()
    total = 0
    plans = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while plans:
        plan = plans.pop()
        children = plan.children()
        plans += [children.apply(index) for index in range(children.size())]
        if plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif (
            plan.nodeName().startswith("Scan parquet")
            and column in plan.schema().simpleString()
        ):
            total += plan.metrics().apply("numOutputRows").value()
    return total


@pytest.mark.parametrize("days", [3, 30])
def test_payloads_scanned_for_late_row_do_not_grow_with_history(spark, tmp_path, days):
    builder = FeedBuilder(tmp_path / "data")
    for sync in range(1, days + 1):
        builder.equity("a", "AAA3", 5, 50, sync)
        builder.deliver()
    builder.equity("late", "BBB3", 5, 50, sync=1, ingested_at=make_timestamp(days + 1))
    watermarks = {builder.family: make_timestamp(days, 1)}

    audit_feeds = select_rows_to_audit(
        Warehouse(spark, str(tmp_path)), builder.read(spark), [watermarks, watermarks]
    )

    assert count_scanned_payloads(audit_feeds.positions) == 6


def test_micro_batch_scans_only_stored_records_near_its_ingestion_times(
    spark, made_up, warehouse, monkeypatch
):
    def ingest_sync(sync):
        made_up.equity("a", "AAA3", 5, 50, sync)
        made_up.trade("a", f"t{sync}", 1, sync=sync)
        batch = made_up.read(spark).each(
            lambda df: df.filter(f"snapshot_id = 'S{sync}'")
        )
        streamed.absorb_positions(warehouse, batch.positions)
        streamed.absorb_transactions(warehouse, batch.transactions)

    def track_scans(function_name, column):
        deduplicate = getattr(streamed, function_name)

        def count_and_deduplicate(df):
            scan_counts[function_name] = count_scanned_payloads(deduplicate(df), column)
            return deduplicate(df)

        monkeypatch.setattr(streamed, function_name, count_and_deduplicate)

    scan_counts = {}
    for sync in (1, 2, 3):
        ingest_sync(sync)
    track_scans("newest_sides", "balances")
    track_scans("latest_deliveries", "transaction_json")

    ingest_sync(4)

    assert scan_counts == {"newest_sides": 2, "latest_deliveries": 1}
