"""Tests for shuffle counts, and that repartitioning by owner does not change results."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotbook.domain.published import FCT_HOLDINGS_V2
from lotbook.operators import owners
from lotbook.plans.admission import judged_lots
from lotbook.plans.holdings import build_holding_facts
from lotbook.plans.transactions import latest_transactions
from lotbook.quality import defects, gates
from lotbook.sources.feeds import read_feeds
from lotbook.sources.tables import Table
from lotbook.streaming import canonical as streamed
from lotbook.warehouse import audit, refresh, schema_changes
from lotbook.warehouse.build import BuildOptions, build
from lotbook.warehouse.build import refresh as refresh_warehouse
from lotbook.warehouse.layout import (
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    NEWEST_LOT_SIDES,
    RUN_FINDINGS,
)
from lotbook.warehouse.staged import Staged
from lotbook.warehouse.temporary import build_temporary_warehouse
from lotbook.wealth import net_worth
from lotbook.wealth.history import holdings_as_of
from tests.comparing import assert_published_matches_spec, collect_by_key
from tests.hostile import write_adversarial_data
from tests.test_plans import final_plan


def shuffle_keys(df):
    """Return the partition columns of each hash shuffle in the executed plan of ``df``."""
    exchanges = re.findall(r"(?<!Reused)Exchange hashpartitioning\(.*", final_plan(df))
    return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


def capture_upserted_rows(table, monkeypatch):
    """Spy on ``table.upsert`` and return a list that records each upserted DataFrame."""
    captured, upsert = [], table.upsert

    def spy_upsert(df, *args, **kwargs):
        captured.append(df)
        return upsert(df, *args, **kwargs)

    monkeypatch.setattr(table, "upsert", spy_upsert)
    return captured


@pytest.fixture
def feeds(spark, small_dir):
    return read_feeds(spark, small_dir)


@pytest.fixture(scope="module")
def built(session, small_dir):
    return build_temporary_warehouse(session, small_dir, [HOLDINGS, MOVEMENTS])


def test_canonical_tables_shuffle_once_by_account(feeds):
    assert shuffle_keys(judged_lots(feeds.positions)) == [{"account_id"}]
    assert shuffle_keys(latest_transactions(feeds.transactions)) == [{"account_id"}]


def test_holding_aggregates_timelines_and_replays_share_one_shuffle(spark, built):
    assert shuffle_keys(
        build_holding_facts(built.read(LOTS), built.read(MOVEMENTS))
    ) == [{"account_id"}]


@pytest.mark.parametrize(("most_named", "gathered"), [(10, 5_997), (2, 0)])
def test_skewed_owners_and_owners_sharing_a_group_are_processed_separately(
    spark, monkeypatch, most_named, gathered
):
    monkeypatch.setattr(owners, "MAX_NAMED", most_named)
    df = spark.range(9_000).selectExpr(
        "CASE WHEN id < 6000 THEN 'hot' WHEN id > 6000 THEN string(id) END AS owner",
        "IF(id < 3000, 0, id) AS part",
        "least(id, 8997) AS item",
    )

    result_df = owners.apply_per_owner(
        df,
        ["owner", "part"],
        lambda subset_df: subset_df.selectExpr("true AS gathered"),
        lambda subset_df: subset_df.selectExpr("false AS gathered"),
        group=["item"],
    )

    assert result_df.selectExpr("count(*)", "count_if(gathered)").first() == (
        9_000,
        gathered,
    )


def test_build_matches_spec_for_skewed_and_regular_accounts(
    feeds, warehouse, small_dir, monkeypatch, settings
):
    monkeypatch.setattr(owners, "MIN_CROWD", 8)
    settings({"spark.sql.shuffle.partitions": "40"})

    build(warehouse, feeds, BuildOptions(checks=False))

    assert_published_matches_spec(warehouse, small_dir)


def test_audit_duplicate_checks_shuffle_by_snapshot(feeds, warehouse, monkeypatch):
    upserted_dfs = capture_upserted_rows(warehouse.table(RUN_FINDINGS), monkeypatch)

    audit.record_findings(warehouse, Staged.of(feeds))

    assert shuffle_keys(upserted_dfs[0]).count({"snapshot_id"}) == 3


@pytest.mark.parametrize("least_crowd", [owners.MIN_CROWD, 0])
def test_broad_refresh_matches_spec_without_materializing_history(
    spark, warehouse, tmp_path, monkeypatch, settings, least_crowd
):
    def spy_materialize(df, label, **kwargs):
        labels.add(label)
        return materialize(df, label, **kwargs)

    labels, materialize = set(), refresh.materialize
    data_dir = write_adversarial_data(tmp_path / "data", 1)
    feeds = read_feeds(spark, data_dir)
    initial_feeds = feeds.each(
        lambda raw_df: raw_df.filter("ingested_at < '2025-10-24 07'")
    )
    refresh_warehouse(warehouse, initial_feeds, checks=False)
    monkeypatch.setattr(refresh, "materialize", spy_materialize)
    monkeypatch.setattr(refresh, "BROAD_HOLDINGS", 0)
    monkeypatch.setattr(owners, "MIN_CROWD", least_crowd)
    settings({"spark.sql.shuffle.partitions": "40"})

    refresh_warehouse(warehouse, feeds, checks=False)

    assert "touched" in labels and not labels & {"nearby", "evidence", "lots"}
    assert_published_matches_spec(warehouse, data_dir)


@pytest.fixture
def patched(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(300, numPartitions=2).selectExpr("id AS k", "0 AS v"))
    table.upsert(spark.range(0, 300, 3).selectExpr("id AS k", "1 AS v"), ["k"])
    return table, {k: int(k % 3 == 0) for k in range(300)}


def test_reading_patched_table_does_not_shuffle_by_key(patched, settings):
    table, expected = patched
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert not any("k" in keys for keys in shuffle_keys(table.read()))
    assert collect_by_key("k", table.read(), "v") == expected
    assert collect_by_key("k", table.read().filter("k IN (63, 64, 213)"), "v") == {
        63: 1,
        64: 0,
        213: 1,
    }


def test_patch_without_row_positions_still_replaces_rows(spark, patched):
    table, expected = patched
    commit = json.loads(max(Path(table.path).glob("_commit-*")).read_text())
    del commit["patches"][0]["outdates"]
    Path(table.path, "_commit-0000000003.json").write_text(
        json.dumps({**commit, "version": 3})
    )
    table.reload()

    table.upsert(spark.range(2).selectExpr("id AS k", "2 AS v"), ["k"])

    assert table.head.patches[0].outdates is None
    assert collect_by_key("k", table.read(), "v") == expected | {0: 2, 1: 2}


def test_version_comparison_shuffles_by_customer(spark, built):
    schema_changes.replay_change(built, schema_changes.ADD_QUANTITY_SOURCE)

    keys = shuffle_keys(schema_changes.compare_versions(built, FCT_HOLDINGS_V2))

    assert {"party_id"} in keys and not any(
        "holding_key" in columns for columns in keys
    )


def test_tables_are_written_with_zstd_compression(patched):
    footers = [
        pq.read_metadata(file) for file in Path(patched[0].path).glob("*/*.parquet")
    ]

    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }

    assert codecs == {"ZSTD"}


def test_raw_data_checks_shuffle_by_snapshot(feeds):
    staged = Staged.of(feeds)

    assert shuffle_keys(defects.find_redelivered_lots(staged.records().positions)) == [
        {"snapshot_id"}
    ]
    assert (
        shuffle_keys(gates.check_typed_envelopes(*staged)).count({"snapshot_id"}) == 2
    )


def test_daily_holding_totals_shuffle_by_account(spark, built):
    keys = shuffle_keys(holdings_as_of(built.read(HOLDINGS), built.read(MOVEMENTS)))

    assert {"account_id"} in keys
    assert {"product_family", "account_id", "holding_key"} not in keys


def test_net_worth_changes_shuffle_by_customer(spark, built, monkeypatch):
    def spy_materialize(df, label, **kwargs):
        dfs_by_label[label] = df
        return materialize(df, label, **kwargs)

    dfs_by_label = {}
    materialize = net_worth.materialize
    monkeypatch.setattr(net_worth, "materialize", spy_materialize)

    net_worth.daily_net_worth(built.read(HOLDINGS))

    keys = shuffle_keys(dfs_by_label["changes"])
    assert {"party_id"} in keys and not any("currency" in columns for columns in keys)


def test_streaming_lot_merge_shuffles_once_by_account(feeds, warehouse, monkeypatch):
    upserted_dfs = capture_upserted_rows(warehouse.table(NEWEST_LOT_SIDES), monkeypatch)

    streamed.absorb_positions(warehouse, feeds.positions)

    assert shuffle_keys(upserted_dfs[0]) == [{"account_id"}]
