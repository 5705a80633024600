"""Tests for ingestion, erasure, clustering and schema changes."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotbook.domain.published import FCT_HOLDINGS
from lotbook.operators.checks import SchemaMismatchError
from lotbook.operators.groups import constant_rows
from lotbook.sources.feeds import read_feeds, read_input
from lotbook.streaming.wealth import absorb_feeds
from lotbook.warehouse import intake
from lotbook.warehouse.build import BuildOptions, build, build_canonical
from lotbook.warehouse.clustering import cluster_table, customer_file_stats
from lotbook.warehouse.erasure import erase_customers
from lotbook.warehouse.layout import HOLDINGS, MOVEMENTS, Warehouse
from lotbook.warehouse.publish import (
    PUBLISHED_TABLES,
    build_catalog,
    stage_published_tables,
)
from lotbook.warehouse.retention import purge_raw
from lotbook.warehouse.schema_changes import ADD_QUANTITY_SOURCE, replay_change
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    collect_by_key,
    run_spec,
)
from tests.hostile import write_adversarial_data
from tests.made_up import make_timestamp

TABLES_ONLY = BuildOptions(checks=False)


def find_files_containing(warehouse, text):
    files = Path(warehouse.root).rglob("*.parquet")
    return [
        file for file in files if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_raw_load_is_verbatim_and_excludes_rows_without_consent(
    spark, warehouse, tmp_path
):
    data_dir = write_adversarial_data(tmp_path / "data", seed=5)
    feeds = read_feeds(spark, data_dir)
    intake.load_raw(warehouse, feeds)
    assert_same_frames(warehouse.raw_feeds().combined(), feeds.combined())

    intake.load_raw(
        warehouse,
        intake.filter_consented_feeds(feeds, read_input(spark, data_dir, "consents")),
    )

    stored = warehouse.raw_feeds()
    accepted = run_spec("consent_gate", data_dir).filter("verdict = 'accepted'")
    status_counts = intake.count_by_consent_status(
        stored, read_input(spark, data_dir, "consents")
    )
    assert_same_rows(status_counts.collect(), accepted.fetchall())
    assert stored.combined().exceptAll(feeds.combined()).isEmpty()


def test_erasure_removes_customer_from_all_files(spark, made_up, warehouse):
    for sync in (1, 2):
        for party in ("leaver", "stayer"):
            owner = {"party_id": f"customer {party}", "account_id": party}
            made_up.equity(party, "AAA3", 5, 50, sync, **owner)
            made_up.trade(party, party, 5, sync=sync, **owner)
        feeds = made_up.read(spark)
        intake.load_raw(warehouse, feeds)
        absorb_feeds(warehouse, feeds.combined())
    retained_rows = (
        warehouse.read(HOLDINGS).filter("party_id = 'customer stayer'").collect()
    )
    erasure_requests = constant_rows(
        spark, zip(["customer leaver", "unknown", None]), party_id="STRING"
    )

    first_run = erase_customers(warehouse, erasure_requests)

    assert first_run.left_to_expire == []
    assert find_files_containing(warehouse, "customer leaver") == []
    assert all(
        row.rows_erased == row.rows_after > 0 for row in first_run.report.collect()
    )
    second_run = erase_customers(warehouse, erasure_requests)
    assert {row.rows_erased for row in second_run.report.collect()} == {0}
    assert_same_rows(warehouse.read(HOLDINGS).collect(), retained_rows)

    absorb_feeds(warehouse, feeds.combined().filter("party_id = 'customer stayer'"))
    assert find_files_containing(warehouse, "customer leaver") == []


def test_erasure_covers_later_schema_versions_and_uncommitted_writes(
    spark, made_up, warehouse
):
    made_up.equity("a", "AAA3", 5, 50, party_id="leaver")
    build_canonical(warehouse, made_up.read(spark))
    stage_published_tables(warehouse)[MOVEMENTS].commit()
    replay_change(warehouse, ADD_QUANTITY_SOURCE)
    tables = {
        file.parent.parent.name for file in find_files_containing(warehouse, "leaver")
    }
    assert {HOLDINGS, f"{HOLDINGS}_v2"} <= tables

    erase_customers(warehouse, constant_rows(spark, [["leaver"]], party_id="STRING"))

    assert find_files_containing(warehouse, "leaver") == []


def test_erasure_reports_unexpired_directories_from_earlier_runs(
    spark, made_up, warehouse
):
    made_up.equity("a", "AAA3", 5, 50, party_id="leaver")
    intake.load_raw(Warehouse(spark, warehouse.root), made_up.read(spark))

    result = erase_customers(
        warehouse, constant_rows(spark, [["leaver"]], party_id="STRING")
    )

    assert warehouse.raw_feeds().positions.isEmpty()
    (remaining,) = find_files_containing(warehouse, "leaver")
    assert f"file:{remaining.parent}" in result.left_to_expire


def test_clustering_preserves_rows_and_writes_disjoint_sorted_customer_ranges(
    spark, warehouse, sample_dir
):
    build(warehouse, read_feeds(spark, sample_dir), TABLES_ONLY)
    before = {name: warehouse.read(name) for name in (HOLDINGS, MOVEMENTS)}

    for name, df in before.items():
        cluster_table(
            warehouse, name, file_bytes=warehouse.table(name).stored_bytes() // 4 + 1
        )
        assert_same_frames(warehouse.read(name), df)

    files = sorted(
        file.removeprefix("file://") for file in warehouse.read(HOLDINGS).inputFiles()
    )
    sort_keys = [
        (row["party_id"], row["snapshot_created_at"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) == 4
    assert all(earlier <= later for earlier, later in pairwise(sort_keys))
    assert {row.file_count for row in customer_file_stats(warehouse).collect()} <= {
        1,
        2,
    }


def test_schema_change_requires_matching_declaration_and_version_bump(
    spark, made_up, warehouse
):
    for sync in (1, 2):
        made_up.equity("a", "proved", 10, 20, sync, price=2)
    made_up.trade("a", "buy", 4)
    made_up.equity("b", "filler", 9900, 20, price=2)
    made_up.equity("c", "claimed", 10, 20, price=2)
    build(warehouse, made_up.read(spark), TABLES_ONLY)
    change = ADD_QUANTITY_SOURCE

    with pytest.raises(SchemaMismatchError, match="quantity_source"):
        undeclared = replace(FCT_HOLDINGS, schema_version=2)
        replay_change(warehouse, replace(change, declaration=undeclared))
    with pytest.raises(ValueError, match="schema version"):
        unversioned = replace(change.declaration, schema_version=1)
        replay_change(warehouse, replace(change, declaration=unversioned))
    replayed = replay_change(warehouse, change, strict=True)

    assert collect_by_key("holding_key snapshot_id", replayed, "quantity_source") == {
        ("proved", "S1"): "replay",
        ("proved", "S2"): "replay",
        ("filler", "S1"): "value_over_price",
        ("claimed", "S1"): "reported",
    }
    assert warehouse.read(HOLDINGS).columns == list(FCT_HOLDINGS.columns)


def test_build_publishes_sorted_customer_ranges_with_statistics_and_descriptions(
    spark, settings, small_dir, tmp_path
):
    settings(
        {
            "spark.sql.parquet.outputTimestampType": "INT96",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "30k",
        }
    )
    build(Warehouse(spark, str(tmp_path)), read_feeds(spark, small_dir), TABLES_ONLY)
    stored = Warehouse(spark, str(tmp_path), declarations=[])

    files = [
        pq.ParquetFile(file) for file in sorted(stored.read(HOLDINGS).inputFiles())
    ]
    sort_keys = [
        (r["party_id"], r["snapshot_created_at"])
        for f in files
        for r in f.read().to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert all(
        file.metadata.row_group(0).column(1).statistics.has_min_max for file in files
    )

    entries = build_catalog(stored).collect()
    assert (
        len({(e.table_name, e.column_description) for e in entries})
        == len(entries)
        == 54
    )
    assert all(
        entry.table_description and entry.column_description for entry in entries
    )
    assert {e[:2]: e.cluster_position for e in entries if e.cluster_position} == {
        (HOLDINGS, "party_id"): 1,
        (HOLDINGS, "snapshot_created_at"): 2,
        (MOVEMENTS, "party_id"): 1,
        (MOVEMENTS, "transaction_date"): 2,
    }
    expected = {name: run_spec(name, small_dir) for name in PUBLISHED_TABLES}
    columns_by_table = {
        name: list(zip(*rows.fetchall())) for name, rows in expected.items()
    }
    for entry in entries:
        column = columns_by_table[entry.table_name][entry.column_position - 1]
        assert (
            expected[entry.table_name].columns[entry.column_position - 1]
            == entry.column_name
        )
        assert (entry.row_count, entry.null_count) == (len(column), column.count(None))


def test_purge_removes_only_superseded_records_before_cutoff(spark, made_up, warehouse):
    for day, ticker in ((1, "purged"), (5, "at the cutoff"), (9, "newest")):
        made_up.detail("a", ticker=ticker, ingested_at=make_timestamp(day))
    made_up.detail("a", ticker="no record", snapshot_created_at="soon")
    for source, label in (
        ("transactions", "purged"),
        *[("transactions-current", "repeated")] * 2,
    ):
        made_up.trade("a", "t", 1, payload_source=source, transaction_type=label)
        made_up.trade("a", None, 1, payload_source=source)
    intake.load_raw(warehouse, made_up.read(spark))

    first_run = purge_raw(warehouse, date(2025, 9, 5))

    counts = collect_by_key("feed", first_run.report, "rows_before", "rows_purged")
    assert counts == {"positions": (4, 1), "transactions": (6, 1)}
    assert first_run.left_to_expire == find_files_containing(warehouse, "purged") == []
    second_run = purge_raw(warehouse, date(2025, 9, 5))
    assert {row.rows_purged for row in second_run.report.collect()} == {0}
