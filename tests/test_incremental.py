"""Tests that incremental runs, backfills and refreshes produce the same results as a full build."""

from datetime import date

import pytest

from lotbook.domain.families import FUNDS
from lotbook.sources import tables
from lotbook.sources.feeds import read_feeds
from lotbook.warehouse.build import refresh
from lotbook.warehouse.canonical import upsert_lots, upsert_transactions
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, LOTS, TRANSACTIONS, Warehouse
from tests.comparing import assert_published_matches_spec, collect_by_key
from tests.hostile import write_adversarial_data
from tests.made_up import make_timestamp


def test_upsert_includes_rows_ingested_exactly_at_watermark(spark, made_up, warehouse):
    lots_table = warehouse.table(LOTS)
    transactions_table = warehouse.table(TRANSACTIONS)
    for name in ("seen first", "rest of the batch"):
        made_up.equity(name, name, 1, 1, snapshot_id=name)
        made_up.trade(name, name, 1)
        feeds = made_up.read(spark)
        upsert_lots(lots_table, feeds.positions)
        upsert_transactions(transactions_table, feeds.transactions)

    expected = {"seen first": 2, "rest of the batch": 2}
    assert collect_by_key("investment_id", lots_table.read(), "last_run") == expected
    assert (
        collect_by_key("transaction_id", transactions_table.read(), "last_run")
        == expected
    )


def test_late_arriving_lot_reprocesses_all_lots_in_its_sync_only(
    spark, made_up, warehouse
):
    lots_table = warehouse.table(LOTS)
    for sync in (1, 2, 3):
        made_up.equity("a", "AAA3", 5, 50, sync)
    upsert_lots(lots_table, made_up.read(spark).positions)
    made_up.equity("b", "AAA3", 5, 60, sync=1, ingested_at=make_timestamp(9))

    upsert_lots(lots_table, made_up.read(spark).positions)

    assert collect_by_key(
        "snapshot_id investment_id", lots_table.read(), "admission", "last_run"
    ) == {
        ("S1", "a"): ("quarantine", 2),
        ("S1", "b"): ("quarantine", 2),
        ("S2", "a"): ("admit", 1),
        ("S3", "a"): ("admit", 2),
    }


def test_rows_older_than_family_watermark_require_backfill(spark, made_up, warehouse):
    table = warehouse.table(TRANSACTIONS)
    made_up.trade("a", "corrected", 2, sync=20)
    upsert_transactions(table, made_up.read(spark).transactions)
    made_up.trade("a", "corrected", 1, sync=10)
    made_up.trade("a", "missed", 1, sync=10)
    made_up.trade("a", "too old", 1, sync=5)
    made_up.trade("a", "other family", 1, sync=5, family=FUNDS)
    raw_df = made_up.read(spark).transactions

    upsert_transactions(table, raw_df)
    assert collect_by_key("transaction_id", table.read(), "quantity") == {
        "corrected": 2,
        "other family": 1,
    }

    upsert_transactions(table, raw_df, backfill_from=date(2025, 9, 10))
    assert collect_by_key("transaction_id", table.read(), "quantity") == {
        "corrected": 2,
        "other family": 1,
        "missed": 1,
    }


def test_backfill_applies_updated_repairs_from_start_date(spark, made_up, warehouse):
    lots_table = warehouse.table(LOTS)
    for sync in (1, 2, 3):
        made_up.equity("a", " AAA3", 5, 50, sync)
    raw_df = made_up.read(spark).positions
    upsert_lots(lots_table, raw_df, repairs={})

    upsert_lots(lots_table, raw_df, backfill_from=date(2030, 1, 1))
    upsert_lots(lots_table, raw_df, backfill_from=date(2025, 9, 2))

    natural_keys = collect_by_key("snapshot_id", lots_table.read(), "natural_key")
    assert natural_keys == {"S1": " AAA3", "S2": "AAA3", "S3": "AAA3"}


@pytest.mark.parametrize(
    ("seed", "checks", "fold_every_run"),
    [(3, True, False), (4, False, False), (9, False, True)],
)
def test_incremental_refresh_of_adversarial_feeds_matches_full_build(
    spark, warehouse, tmp_path, monkeypatch, seed, checks, fold_every_run
):
    if fold_every_run:
        monkeypatch.setattr(tables, "MAX_PATCHES", 1)
    data_dir = write_adversarial_data(tmp_path / "data", seed)
    feeds = read_feeds(spark, data_dir)

    for cutoff in ("2025-09-27", "2025-10-24 07", "2026"):
        predicate = f"ingested_at < '{cutoff}'"
        refresh(
            warehouse,
            feeds.each(lambda df, predicate=predicate: df.filter(predicate)),
            checks,
        )

    assert_published_matches_spec(warehouse, data_dir)


def test_refresh_rewrites_only_directly_or_indirectly_affected_holdings(
    spark, made_up, warehouse
):
    made_up.equity("quiet", "QUIET", 1, 1, snapshot_id="other sync")
    made_up.trade("quiet", "quiet", 1)
    made_up.equity(
        "bystander", "KEYED", 9, 9, account_id="A2", snapshot_id="other sync"
    )
    made_up.balances("unkeyed", quantity=3)
    made_up.trade("unkeyed", "in another account", 3, account_id="A2")
    made_up.equity("old", "TWIN", 2, 2, snapshot_id="before")
    made_up.equity("successor", "TWIN", 2, 2, snapshot_id="after")
    made_up.trade("old", "original", 2)
    made_up.trade("successor", "twin", 2)
    made_up.equity("newest", "MARK", 1, 1, sync=2)
    made_up.trade("newest", "mark", 1, sync=2)
    refresh(warehouse, made_up.read(spark), checks=False)

    made_up.detail("unkeyed", ticker="KEYED", ingested_at=make_timestamp(5))
    made_up.trade("successor", "twin", 7, sync=5)
    refresh(warehouse, made_up.read(spark), checks=False)

    assert_published_matches_spec(warehouse, made_up.data_dir)
    rewritten_df = warehouse.table(HOLDINGS).changed_since(1)
    assert {row.holding_key for row in rewritten_df.collect()} == {
        "unkeyed",
        "KEYED",
        "TWIN",
        "MARK",
    }


def test_refresh_recovers_after_interruption_between_table_commits(
    spark, made_up, warehouse, monkeypatch
):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    made_up.balances("a", quantity=3)
    made_up.trade("a", "buy", 3)
    refresh(warehouse, made_up.read(spark), checks=False)
    made_up.detail("a", ticker="FIRST", ingested_at=make_timestamp(2))
    monkeypatch.setattr(warehouse.table(HOLDINGS), "_commit", interrupt_commit)
    with pytest.raises(InterruptedError):
        refresh(warehouse, made_up.read(spark), checks=False)

    made_up.detail("a", ticker="SECOND", ingested_at=make_timestamp(3))
    restarted_warehouse = Warehouse(spark, warehouse.root)
    refresh(restarted_warehouse, made_up.read(spark), checks=False)

    assert_published_matches_spec(restarted_warehouse, made_up.data_dir)


def test_dimension_name_updates_with_new_lots_and_reverts_when_corrected_to_null(
    spark, made_up, warehouse
):
    def refresh_and_get_name(sync, fund_name, **envelope):
        made_up.detail(
            "a", sync, FUNDS, fund_cnpj="1" * 14, fund_name=fund_name, **envelope
        )
        refresh(warehouse, made_up.read(spark), checks=False)
        return warehouse.read(DIMENSION).first().holding_name

    assert refresh_and_get_name(1, "First", account_id="A2") == "First"
    assert refresh_and_get_name(2, "Second") == "Second"
    assert refresh_and_get_name(2, None, ingested_at=make_timestamp(5)) == "First"
    assert refresh_and_get_name(6, "Third") == "Third"
