"""Tests for build modes, quality gates and concurrent runs."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lotbook.domain.families import TREASURE, VARIABLE
from lotbook.operators.checks import QualityGateError
from lotbook.quality import gates
from lotbook.sources.feeds import read_feeds
from lotbook.sources.tables import ConcurrentCommit
from lotbook.warehouse import layout
from lotbook.warehouse.build import BuildOptions, build, table_summary
from lotbook.warehouse.layout import (
    DEFECT_LEDGER,
    GATES,
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    REDELIVERY_LEDGER,
    TRANSACTIONS,
    Warehouse,
)
from lotbook.warehouse.publish import PUBLISHED_TABLES
from tests.comparing import assert_matches_spec, collect_by_key

STRICT = BuildOptions(strict=True)
TABLES_ONLY = BuildOptions(checks=False)


@pytest.fixture
def sound(made_up):
    """Feeds that pass every quality gate, though one payload has a defect."""
    made_up.equity("a", "AAA3", 5, 50, price=99)
    made_up.trade("a", "buy", 5)
    return made_up


def test_table_build_and_checks_can_run_separately(spark, sound, warehouse):
    feeds = sound.read(spark)
    tables = [LOTS, TRANSACTIONS, *PUBLISHED_TABLES]

    build(warehouse, feeds, TABLES_ONLY)
    assert set(warehouse.stored_tables()) == set(tables)

    build(warehouse, feeds, BuildOptions(tables=False, strict=True))
    assert set(warehouse.stored_tables()) == {
        *tables,
        *GATES,
        DEFECT_LEDGER,
        REDELIVERY_LEDGER,
    }
    assert set(warehouse.versions(*tables).values()) == {1}
    partition_dirs = Path(warehouse.table(DEFECT_LEDGER).path).glob("*/check_name=*")
    assert [path.name for path in partition_dirs] == ["check_name=gross_mismatch"]


@pytest.mark.parametrize(
    ("gate", "spoil", "lots_version"),
    [
        ("envelope_gate", lambda feeds: feeds.trade("a", None, 1), 1),
        (
            "canonical_gate",
            lambda feeds: feeds.detail("b", family=TREASURE, indexer="cdi"),
            2,
        ),
        (
            "output_contract_gate",
            lambda feeds: feeds.trade("a", "t", 1, movement_type=None),
            2,
        ),
    ],
)
def test_strict_build_stops_at_failed_gate_without_publishing(
    spark, sound, warehouse, gate, spoil, lots_version
):
    build(warehouse, sound.read(spark), TABLES_ONLY)
    spoil(sound)

    with pytest.raises(QualityGateError, match=gate):
        build(warehouse, sound.read(spark), STRICT)

    assert warehouse.table(LOTS).version == lots_version
    assert set(warehouse.versions(*PUBLISHED_TABLES).values()) == {1}
    assert warehouse.read(gate).filter("status = 'error'").count() == 1


def test_build_retries_after_concurrent_commit_and_matches_single_run(
    spark, sound, warehouse, monkeypatch
):
    incremental_options = BuildOptions(checks=False, incremental=True)
    feeds = sound.read(spark)
    movements_table = warehouse.table(MOVEMENTS)

    def draft_after_concurrent_build(*args, **kwargs):
        monkeypatch.undo()
        build(Warehouse(spark, warehouse.root), feeds, incremental_options)
        return movements_table.draft(*args, **kwargs)

    monkeypatch.setattr(movements_table, "draft", draft_after_concurrent_build)
    build(warehouse, feeds, incremental_options)

    assert movements_table.version == 2
    assert_matches_spec(
        table_summary(warehouse), "warehouse_full_build", sound.data_dir
    )


def test_read_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse, small_dir):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    def inject_task_failure(raw_df):
        return raw_df.mapInArrow(yield_then_fail_first_attempt, raw_df.schema)

    build(warehouse, read_feeds(spark, small_dir).each(inject_task_failure))

    assert_matches_spec(table_summary(warehouse), "warehouse_full_build", small_dir)
    assert_matches_spec(warehouse.read(DEFECT_LEDGER), DEFECT_LEDGER, small_dir)


def test_gates_detect_invalid_canonical_and_published_tables(spark, sound, warehouse):
    build(warehouse, sound.read(spark), TABLES_ONLY)
    lots_df = warehouse.read(LOTS)
    transactions_df = warehouse.read(TRANSACTIONS)
    invalid_df = lots_df.withColumns(
        {
            "admission": F.lit("maybe"),
            "ingested_at": F.lit(None),
            "fund_cnpj": F.lit("1.00"),
            "purchase_date": F.expr("DATE '0001-01-01'"),
            "indexer": F.lit("IPC-A"),
        }
    )
    published_dfs = {name: warehouse.read(name) for name in PUBLISHED_TABLES}
    published_dfs[HOLDINGS] = (
        published_dfs[HOLDINGS]
        .withColumns(
            {
                "product_family": F.lit("other"),
                "quantity": F.lit(1.0),
                "extra": F.lit(1),
            }
        )
        .drop("party_id")
    )

    canonical_checks_df = gates.check_canonical(
        lots_df.union(invalid_df), transactions_df.union(transactions_df)
    )
    output_checks_df = gates.check_published(published_dfs)

    passed_df = canonical_checks_df.filter(
        f"product_family = '{VARIABLE}' AND status = 'pass'"
    )
    assert [row.check_name for row in passed_df.collect()] == ["holding_key"]
    assert collect_by_key(
        "check_name", output_checks_df.filter("status = 'error'"), "failures"
    ) == {
        "schema": 3,
        "family_enum": 1,
        "not_null:party_id": 1,
    }


def test_run_job_backs_off_then_raises_on_repeated_commit_conflicts(
    warehouse, monkeypatch
):
    def raise_commit_conflict():
        raise ConcurrentCommit

    retry_delays = []
    fake_clock = SimpleNamespace(
        monotonic=count(step=50).__next__, sleep=retry_delays.append
    )
    monkeypatch.setattr(layout, "time", fake_clock)
    monkeypatch.setattr(layout, "random", SimpleNamespace(uniform=max))

    with pytest.raises(ConcurrentCommit):
        warehouse.run_job(raise_commit_conflict)

    assert retry_delays == [100, 200, 400, layout.MAX_WAIT_SECONDS]
