"""Tests for concurrent jobs and erasures, each using its own Warehouse instance."""

from functools import partial

import pytest

from lotbook.operators.groups import constant_rows
from lotbook.sources.tables import Table, VersionPurged
from lotbook.streaming.wealth import absorb_feeds
from lotbook.warehouse import intake
from lotbook.warehouse.build import BuildOptions, build, refresh
from lotbook.warehouse.erasure import erase_customers
from lotbook.warehouse.layout import (
    ERASED_CUSTOMERS,
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    Warehouse,
)
from tests.comparing import assert_published_matches_spec
from tests.made_up import make_timestamp

RUNS = {
    "build": partial(build, options=BuildOptions(checks=False)),
    "refresh": partial(refresh, checks=False),
}


@pytest.fixture
def fresh(spark, warehouse):
    return partial(Warehouse, spark, warehouse.root)


@pytest.fixture
def interrupt(monkeypatch):
    """Return a function that schedules a job to run once, just before a table's next commit."""

    def run_before_commit(table_name, job):
        original_commit = Table._commit

        def patched_commit(table, version):
            if table.path.endswith(table_name):
                monkeypatch.undo()
                job()
            original_commit(table, version)

        monkeypatch.setattr(Table, "_commit", patched_commit)

    return run_before_commit


def add_both_customers(feed_builder, sync):
    for party in ("leaver", "stayer"):
        owner = {
            "party_id": party,
            "account_id": party,
            "snapshot_id": f"{party} {sync}",
        }
        feed_builder.equity(party, "AAA3", 5, 50, sync, **owner)
        feed_builder.detail(f"{party}'s unknown security", sync, **owner)
        feed_builder.trade(party, f"{party} {sync}", sync, sync=sync, **owner)
    return feed_builder


def erase_departing_customer(warehouse):
    erase_customers(
        warehouse, constant_rows(warehouse.spark, [["leaver"]], party_id="STRING")
    )


def find_tables_containing(warehouse, text):
    return [
        name
        for name in warehouse.stored_tables()
        if text in str(warehouse.read(name).collect())
    ]


@pytest.mark.parametrize(
    ("run", "overtaken_at"),
    [("build", LOTS), ("build", MOVEMENTS), ("refresh", MOVEMENTS)],
)
def test_run_does_not_publish_stale_data_when_newer_run_commits_first(
    spark, made_up, fresh, interrupt, run, overtaken_at
):
    interrupt(
        overtaken_at,
        lambda: RUNS[run](fresh(), add_both_customers(made_up, 2).read(spark)),
    )

    RUNS[run](fresh(), add_both_customers(made_up, 1).read(spark))

    assert fresh().read(MOVEMENTS).count() == 4
    assert_published_matches_spec(fresh(), made_up.data_dir)


def test_erased_customer_is_absent_from_all_versions_and_later_builds_and_streams(
    spark, made_up, fresh
):
    build_warehouse = fresh()
    build(build_warehouse, add_both_customers(made_up, 1).read(spark))

    erase_departing_customer(fresh())

    assert (
        find_tables_containing(fresh(), "leaver")
        == find_tables_containing(build_warehouse, "leaver")
        == []
    )
    with pytest.raises(VersionPurged):
        fresh().table(HOLDINGS).read(1)
    feeds = add_both_customers(made_up, 2).read(spark)
    intake.load_raw(fresh(), feeds)
    RUNS["build"](fresh(), feeds)
    absorb_feeds(fresh(), feeds.combined())
    assert find_tables_containing(fresh(), "leaver") == []
    assert (
        fresh().read(MOVEMENTS).count() == 2
        and fresh().read(ERASED_CUSTOMERS).count() == 1
    )


@pytest.mark.parametrize("overtaken_at", [LOTS, HOLDINGS])
def test_concurrent_build_does_not_restore_erased_customer(
    spark, made_up, fresh, interrupt, overtaken_at
):
    feeds = add_both_customers(made_up, 1).read(spark)
    intake.load_raw(fresh(), feeds)
    interrupt(overtaken_at, lambda: erase_departing_customer(fresh()))

    RUNS["build"](fresh(), feeds)

    assert find_tables_containing(fresh(), "leaver") == []
    assert fresh().read(HOLDINGS).count() == 2


def test_ingestion_rejects_syncs_at_or_after_consent_revocation(spark, made_up, fresh):
    timestamp_columns = dict.fromkeys(
        ("granted_at", "expires_at", "revoked_at"), "TIMESTAMP"
    )
    consent_rows = [
        ("C1", ["VARIABLE_INCOMES"], make_timestamp(1), None, make_timestamp(2))
    ]
    consents = partial(
        constant_rows,
        spark,
        consent_rows,
        connection_id="STRING",
        scopes="ARRAY<STRING>",
        **timestamp_columns,
    )
    made_up.equity("covered", "AAA3", 5, 50, sync=1)
    made_up.equity("refused", "AAA3", 5, 50, sync=2)
    feeds = made_up.read(spark)

    for _ in range(2):
        intake.append_raw(fresh(consents=consents), feeds)
    absorb_feeds(fresh(consents=consents), feeds.combined())

    assert find_tables_containing(fresh(), "refused") == []
    assert (
        fresh().raw_feeds().positions.count() == 2
        and fresh().read(HOLDINGS).count() == 1
    )
