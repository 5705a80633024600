"""Tests that streams match the batch build regardless of ordering, batching and failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lotbook.quality.freshness import FreshnessThresholds
from lotbook.sources.feeds import FEED_NAMES, read_feeds, stream_feeds
from lotbook.streaming import canonical, landing, monitors, wealth
from lotbook.streaming.running import await_all
from lotbook.warehouse.audit import run_history
from lotbook.warehouse.layout import (
    DEFECT_COUNTS,
    FEED_STALLS,
    HOLDINGS,
    LOTS,
    RUN_GATES,
    TRANSACTIONS,
    WEALTH_PAGE,
    Warehouse,
)
from tests.comparing import (
    assert_matches_spec,
    assert_same_frames,
    collect_by_key,
    run_spec,
)
from tests.hostile import generate_adversarial_rows
from tests.made_up import make_timestamp, write_rows

PARTS = 3


@pytest.fixture
def drop(tmp_path):
    """Provide a function that writes parts of shuffled adversarial feeds and returns the path."""
    rows = generate_adversarial_rows(seed=6)
    data_dir = str(tmp_path / "data")

    def write_parts(*parts):
        for part in parts:
            for feed in FEED_NAMES:
                write_rows(data_dir, feed, rows[feed][part::PARTS], part)
        return data_dir

    return write_parts


def fail_after_next_write(table, monkeypatch):
    """Make a stream fail after committing to ``table`` but before checkpointing the batch."""
    commit = table._commit

    def commit_then_fail(version):
        commit(version)
        raise InterruptedError

    monkeypatch.setattr(table, "_commit", commit_then_fail)


STREAMS = {
    "stream_lot_admission": (
        LOTS,
        lambda w, s: canonical.maintain_lots(w, s.positions),
    ),
    "canonical_transactions": (
        TRANSACTIONS,
        lambda w, s: canonical.maintain_transactions(w, s.transactions),
    ),
    "stream_wealth_holdings": (WEALTH_PAGE, wealth.maintain_wealth_page),
    "stream_defect_counts": (
        DEFECT_COUNTS,
        lambda w, s: monitors.maintain_defect_counts(w, s.positions),
    ),
    "stream_feed_stalls": (FEED_STALLS, monitors.maintain_feed_stalls),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, warehouse, drop, monkeypatch, name
):
    table, start_stream = STREAMS[name]
    start_stream(warehouse, stream_feeds(spark, drop(0))).awaitTermination()
    fail_after_next_write(warehouse.table(table), monkeypatch)
    with pytest.raises(StreamingQueryException):
        start_stream(warehouse, stream_feeds(spark, drop(1))).awaitTermination()

    restarted = Warehouse(spark, warehouse.root)
    data_dir = drop(2)
    start_stream(
        restarted, stream_feeds(spark, data_dir, files_per_batch=1)
    ).awaitTermination()

    columns = run_spec(name, data_dir).columns
    assert_matches_spec(restarted.read(table).select(*columns), name, data_dir)


def test_wealth_page_removes_sold_holdings_and_propagates_names_across_accounts(
    spark, made_up, warehouse
):
    def add_fund(sync, account, cnpj, name, **envelope):
        fields = {"fund_cnpj": cnpj * 14, "fund_name": name}
        made_up.detail(
            account + cnpj, sync, "funds", account_id=account, **fields, **envelope
        )

    def refresh_page():
        streams = stream_feeds(spark, made_up.deliver())
        wealth.maintain_wealth_page(warehouse, streams).awaitTermination()
        return collect_by_key("account_id", warehouse.read(WEALTH_PAGE), "holding_name")

    add_fund(2, "quiet", "1", "Old name")
    add_fund(3, "busy", "2", "Sold")
    assert refresh_page() == {"quiet": "Old name", "busy": "Sold"}

    add_fund(4, "busy", "1", "New name")
    add_fund(1, "busy", "3", "From a late, older sync", ingested_at=make_timestamp(9))
    assert refresh_page() == {"quiet": "New name", "busy": "New name"}


def test_stream_with_checks_audits_replayed_batch_once(spark, made_up, warehouse):
    def run_stream(strict):
        streams = stream_feeds(spark, made_up.deliver())
        await_all(
            wealth.maintain_wealth_page(warehouse, streams, checks=True, strict=strict)
        )

    made_up.equity("a", "AAA3", 5, 50, price=99)
    made_up.trade("a", "buy", 5)
    run_stream(strict=True)
    versions_before = warehouse.versions(LOTS, HOLDINGS, WEALTH_PAGE)

    made_up.equity("b", "BBB3", 1, 10, sync=2)
    made_up.trade("b", None, 1, sync=2)
    with pytest.raises(StreamingQueryException, match="envelope_gate"):
        run_stream(strict=True)
    assert warehouse.versions(LOTS, HOLDINGS, WEALTH_PAGE) == versions_before

    run_stream(strict=False)
    assert collect_by_key(
        "run_number check_name", run_history(warehouse), "severity", "new_failures"
    ) == {
        (1, "gross_mismatch"): ("warn", 1),
        (2, "not_null:transaction_id"): ("error", 1),
    }
    assert [row.holding_name for row in warehouse.read(WEALTH_PAGE).collect()] == [
        "BBB3"
    ]


def test_strict_stream_does_not_publish_on_output_contract_violation(
    spark, made_up, warehouse
):
    made_up.equity("a", "AAA3", 5, 50)
    made_up.trade("a", "t", 1, movement_type=None)
    streams = stream_feeds(spark, made_up.deliver())

    with pytest.raises(StreamingQueryException, match="output_contract_gate"):
        await_all(wealth.maintain_wealth_page(warehouse, streams, strict=True))

    failed_df = warehouse.read(RUN_GATES).filter("status = 'error'")
    assert collect_by_key("run_number", failed_df, "check_name") == {
        1: "not_null:movement_type"
    }
    assert (
        not warehouse.table(HOLDINGS).exists and not warehouse.table(WEALTH_PAGE).exists
    )


def test_stream_tolerates_concurrent_compaction(spark, made_up, warehouse, monkeypatch):
    def run_stream():
        streams = stream_feeds(spark, made_up.deliver())
        canonical.maintain_transactions(
            warehouse, streams.transactions
        ).awaitTermination()

    def compact_then_upsert(*args, **kwargs):
        monkeypatch.undo()
        Warehouse(spark, warehouse.root).table(TRANSACTIONS).compact()
        return table.upsert(*args, **kwargs)

    table = warehouse.table(TRANSACTIONS)
    made_up.trade("a", "first", 1)
    run_stream()
    monkeypatch.setattr(table, "upsert", compact_then_upsert)
    made_up.trade("a", "second", 2)
    run_stream()

    assert collect_by_key("transaction_id", table.read(), "quantity") == {
        "first": 1,
        "second": 2,
    }


def test_landing_appends_each_file_exactly_once(spark, drop, tmp_path):
    target_dir = str(tmp_path / "landed")
    for parts in ([0], [1, 2], []):
        streams = stream_feeds(spark, drop(*parts), files_per_batch=1)
        await_all(*landing.land_feeds(streams, target_dir))

    assert_same_frames(
        read_feeds(spark, target_dir).combined(), read_feeds(spark, drop()).combined()
    )


def test_readers_ignore_orphan_file_from_failed_landing_task(spark, made_up, tmp_path):
    landing_dir = str(tmp_path / "landed")
    copy_dir = str(tmp_path / "copied")
    made_up.detail("finished")
    await_all(*landing.land_feeds(stream_feeds(spark, made_up.deliver()), landing_dir))
    write_rows(
        landing_dir,
        "positions",
        [{"investment_id": "abandoned"}],
        "part-00000-abandoned",
    )

    await_all(*landing.land_feeds(stream_feeds(spark, landing_dir), copy_dir))

    for data_dir in (landing_dir, copy_dir):
        rows = read_feeds(spark, data_dir).positions.collect()
        assert [row.investment_id for row in rows] == ["finished"]


def test_late_arriving_record_splits_feed_stall(spark, made_up, warehouse):
    thresholds = FreshnessThresholds(timedelta(minutes=30), timedelta(hours=2))

    def ingest_and_get_stalls(*hours):
        for hour in hours:
            made_up.detail("a", ingested_at=make_timestamp(1, hour))
        streams = stream_feeds(spark, made_up.deliver())
        monitors.maintain_feed_stalls(
            warehouse, streams, limits=thresholds
        ).awaitTermination()
        return collect_by_key("quiet_seconds", warehouse.read(FEED_STALLS), "status")

    assert ingest_and_get_stalls(0, 0.5, 3.25) == {9900: "error"}
    assert ingest_and_get_stalls(1.25) == {2700: "warn", 7200: "warn"}
