"""End-to-end tests for the CLI, from loading data to querying it."""

import re
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from lotbook.cli import EXIT_NEEDS_ATTENTION, EXIT_OK, main
from lotbook.operators.groups import constant_rows
from lotbook.quality.freshness import check_feed_freshness
from lotbook.reports import REPORTS
from lotbook.sources.feeds import read_positions
from lotbook.streaming import landing
from lotbook.streaming.monitors import STATE_PARTITIONS
from lotbook.warehouse.erasure import erase_customers
from lotbook.warehouse.intake import load_raw
from lotbook.warehouse.layout import DEFECT_COUNTS, WEALTH_PAGE
from tests.comparing import assert_matches_spec, collect_by_key, run_spec
from tests.made_up import make_timestamp


def test_warehouse_commands_end_to_end(spark, warehouse, small_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    data_args = ["--data", small_dir]
    export_args = ["--target", str(tmp_path / "exports")]
    party_id = run_spec("wealth_movements", small_dir).fetchall()[0][0]

    assert main(["load", *warehouse_args, *data_args]) == EXIT_OK
    assert main(["build", *warehouse_args]) == EXIT_OK
    assert main(["cluster", *warehouse_args]) == EXIT_OK
    assert main(["refresh", *warehouse_args]) == EXIT_OK
    assert (
        main(["history", *warehouse_args])
        == main(["catalog", *warehouse_args])
        == EXIT_OK
    )
    assert (
        main(["purge", *warehouse_args, "--before", "2025-10-15"])
        == EXIT_NEEDS_ATTENTION
    )
    assert main(["replay-schema", *warehouse_args]) == EXIT_OK
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "--output",
                str(tmp_path / "out"),
                "FROM fct_movements",
            ]
        )
        == EXIT_OK
    )
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "out")), "fct_movements", small_dir
    )

    assert (
        main(["export", *warehouse_args, *export_args, "--party", party_id]) == EXIT_OK
    )
    assert (tmp_path / "exports" / party_id / "movements.csv").exists()
    assert (
        main(["export", *warehouse_args, *export_args, "--party", "unknown"])
        == EXIT_NEEDS_ATTENTION
    )

    assert main(["erase", *warehouse_args, *data_args]) == EXIT_NEEDS_ATTENTION
    erase_output = capsys.readouterr().out
    assert main(["superseded", *warehouse_args]) == EXIT_OK
    superseded_dirs = capsys.readouterr().out.splitlines()
    assert any(f"left to expire: {path}" in erase_output for path in superseded_dirs)


def test_stream_command_consumes_landed_files(spark, warehouse, small_dir, tmp_path):
    landing_dir = str(tmp_path / "landed")

    assert main(["land", "--data", small_dir, "--target", landing_dir]) == EXIT_OK
    assert (
        main(["stream", "--data", landing_dir, "--warehouse", warehouse.root])
        == EXIT_OK
    )

    assert_matches_spec(warehouse.read(WEALTH_PAGE), "wealth_holdings", small_dir)
    assert_matches_spec(
        warehouse.read(DEFECT_COUNTS), "stream_defect_counts", small_dir
    )
    state_stores = Path(warehouse.progress_folder(DEFECT_COUNTS)).glob("state/0/[0-9]*")
    assert len(list(state_stores)) == STATE_PARTITIONS


def test_land_command_applies_erasures_and_revocations_made_between_polls(
    spark, made_up, warehouse, tmp_path, monkeypatch
):
    customers = ["erased", "revoked", "stayer"]
    landing_dir = str(tmp_path / "landed")
    delays = []

    def write_sync(sync, revoked_at):
        for customer in customers:
            made_up.detail(customer, sync, party_id=customer, connection_id=customer)
        far_future = datetime(2099, 1, 1, tzinfo=UTC)
        made_up.side_table(
            "consents",
            connection_id=customers,
            scopes=[["VARIABLE_INCOMES"]] * 3,
            granted_at=[datetime(2025, 1, 1, tzinfo=UTC)] * 3,
            revoked_at=[far_future, revoked_at or far_future, far_future],
        )
        return made_up.deliver()

    def fake_sleep(seconds):
        if delays:
            raise InterruptedError
        delays.append(seconds)
        load_raw(warehouse, made_up.read(spark))
        erase_customers(
            warehouse, constant_rows(spark, [["erased"]], party_id="STRING")
        )
        write_sync(2, revoked_at=datetime(2025, 9, 1, 12, tzinfo=UTC))

    monkeypatch.setattr(landing, "sleep", fake_sleep)
    path_args = [
        "--data",
        write_sync(1, None),
        "--target",
        landing_dir,
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(InterruptedError):
        main(["land", *path_args, "--consented-only", "--every", "1 hour 30 minutes"])

    rows = (
        read_positions(spark, landing_dir).select("snapshot_id", "party_id").collect()
    )
    assert sorted(map(tuple, rows)) == [
        *(("S1", customer) for customer in customers),
        ("S2", "stayer"),
    ]
    assert 3600 < delays[0] < 5400


def test_strict_build_exits_with_error_on_gate_failure(
    spark, made_up, warehouse, capsys
):
    made_up.trade("a", None, 1)

    exit_code = main(
        [
            "build",
            "--warehouse",
            warehouse.root,
            "--data",
            made_up.deliver(),
            "--strict",
        ]
    )

    assert exit_code == EXIT_NEEDS_ATTENTION
    assert "not_null:transaction_id" in capsys.readouterr().err


def test_report_runs_by_name(spark, small_dir, capsys):
    assert main(["report", "accounts_per_customer", "--data", small_dir]) == EXIT_OK
    assert "customer_count" in capsys.readouterr().out


def test_sql_command_can_query_raw_feeds_and_family_staging_views(
    spark, made_up, capsys
):
    made_up.detail("a", family="funds", fund_name="Fundo Um")
    statement = (
        "SELECT fund_name FROM funds_detail JOIN raw_positions USING (investment_id)"
    )

    assert main(["sql", "--data", made_up.deliver(), statement]) == EXIT_OK
    assert "Fundo Um" in capsys.readouterr().out


def test_freshness_fails_only_above_error_threshold(spark, made_up):
    made_up.detail("a", ingested_at=make_timestamp(1, 5))
    made_up.detail("b", ingested_at="2099-13-01 00:00:00")
    made_up.trade("a", "t", 1, ingested_at=make_timestamp(1))
    freshness_args = [
        "freshness",
        "--data",
        made_up.deliver(),
        "--as-of",
        make_timestamp(1, 6),
    ]
    as_of_sao_paulo = datetime(2025, 9, 1, 3, tzinfo=timezone(timedelta(hours=-3)))

    freshness_df = check_feed_freshness(made_up.read(spark), as_of_sao_paulo)

    assert collect_by_key("feed", freshness_df, "status") == {
        "positions": "pass",
        "transactions": "warn",
    }
    assert main(freshness_args) == EXIT_OK
    assert main([*freshness_args, "--error-after", "359"]) == EXIT_NEEDS_ATTENTION


def test_every_report_is_documented():
    query_docs = (
        Path(__file__).parent.with_name("docs").joinpath("queries.md").read_text()
    )

    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(REPORTS)
