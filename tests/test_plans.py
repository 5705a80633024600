"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from lotbook.domain.families import FAMILIES
from lotbook.plans.admission import judged_lots, with_admission
from lotbook.plans.holdings import build_holding_facts
from lotbook.plans.movements import (
    build_movement_facts,
    join_anchor_values,
    with_holding,
)
from lotbook.plans.staging import PARSE_TASKS_SETTING, parse_balances
from lotbook.quality import defects
from lotbook.reports import REPORTS
from lotbook.sources.feeds import read_feeds, read_positions
from lotbook.sources.scratch import materialize
from lotbook.warehouse.canonical import arrived_since, reopened_rows
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, LOTS, MOVEMENTS, TRANSACTIONS
from lotbook.warehouse.temporary import build_temporary_warehouse
from lotbook.wealth.page import holdings_page, movements_page
from tests.comparing import collect_by_key


def final_plan(df):
    """Execute ``df`` and return its final adaptive physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def payload_scans(plan):
    return re.findall(r"FileScan parquet \[[^]]*_json.*", plan)


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "lot_quality_flags",
        "holding_valuation",
        "holding_currency_switches",
        "duplicate_census",
        "id_handoffs",
        "identity_churn_top",
        "indexer_majority_vote",
        "top_malformed_values",
    ],
)
def test_position_feed_is_scanned_once_for_all_families(spark, small_dir, name):
    assert len(payload_scans(final_plan(REPORTS[name](spark, small_dir)))) == 1


def test_payload_is_parsed_once_regardless_of_rule_count(spark, small_dir):
    lots_plan = final_plan(judged_lots(read_positions(spark, small_dir)))
    ledger_plan = final_plan(defects.build_defect_ledger(read_feeds(spark, small_dir)))

    assert lots_plan.count("parseJson") == 1
    assert ledger_plan.count("parseJson") == len(payload_scans(ledger_plan)) == 2
    assert "Exchange" not in ledger_plan


@pytest.mark.parametrize(
    "name", ["feed_cardinalities", "approx_daily_reach", "source_freshness"]
)
def test_envelope_reports_prune_payload_columns(spark, small_dir, name):
    assert payload_scans(final_plan(REPORTS[name](spark, small_dir))) == []


def test_payloads_are_repartitioned_before_parsing_only_when_configured(
    spark, small_dir, settings
):
    assert "Exchange" not in final_plan(
        parse_balances(read_positions(spark, small_dir))
    )

    settings({PARSE_TASKS_SETTING: "5"})

    assert parse_balances(read_positions(spark, small_dir)).rdd.getNumPartitions() == 5


@pytest.mark.parametrize("select", [arrived_since, reopened_rows])
def test_incremental_run_pushes_down_lower_bound_to_payload_scan(
    spark, small_dir, select
):
    df = select(read_positions(spark, small_dir), dict.fromkeys(FAMILIES, "2025-10-20"))

    (scan,) = payload_scans(final_plan(df))

    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingested_at,2025-10", scan)


def test_lookup_pushes_down_customer_filter_to_all_holdings_scans(spark, small_dir):
    warehouse = build_temporary_warehouse(
        spark, small_dir, [HOLDINGS, MOVEMENTS, DIMENSION]
    )
    holdings = warehouse.read(HOLDINGS)
    party = holdings.first().party_id

    plan = final_plan(holdings_page(holdings, warehouse.read(DIMENSION), [party]))

    scans = re.findall(rf"FileScan .*/{HOLDINGS}/.*", plan)
    assert scans and all(f"EqualTo(party_id,{party})" in scan for scan in scans)

    page = movements_page(
        warehouse.read(MOVEMENTS), holdings, warehouse.read(DIMENSION), [party]
    )
    scans = re.findall(rf"FileScan .*/(?:{HOLDINGS}|{MOVEMENTS})/.*", final_plan(page))
    pushdown_pattern = (
        rf"PushedFilters: .*(EqualTo\(party_id,{party}|GreaterThanOrEqual\(account_id)"
    )
    assert scans and all(re.search(pushdown_pattern, scan) for scan in scans)


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that small datasets get the same plans as large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def test_skewed_lot_group_uses_skew_join(spark, as_if_large):
    lots = spark.range(30_000, numPartitions=8).selectExpr(
        "'funds' AS product_family",
        "'S1' AS snapshot_id",
        "'A1' AS account_id",
        "IF(id % 3 = 0, 'hot', string(id)) AS natural_key",
        "sha2(string(id), 256) AS investment_id",
        "1 AS quantity",
        "1 AS gross_amount",
    )

    status_counts = (
        with_admission(materialize(lots, "lots")).groupBy("admission").count()
    )

    assert "skew=true" in final_plan(status_counts)
    assert collect_by_key("admission", status_counts, "count") == {
        "admit": 20_001,
        "reject_duplicate": 9_999,
    }


def test_skewed_holding_uses_skew_join(spark, made_up, as_if_large):
    for index in range(9_000):
        name = "hot" if index % 3 == 0 else str(index)
        made_up.equity(name, name, 1, index, sync=index / 100)
        made_up.trade(name, str(index), index)
    warehouse = build_temporary_warehouse(spark, made_up.deliver(), [MOVEMENTS])
    lots = warehouse.read(LOTS)

    enriched_transactions = with_holding(warehouse.read(TRANSACTIONS), lots)
    holdings = build_holding_facts(lots, warehouse.read(MOVEMENTS))

    assert "skew=true" in final_plan(enriched_transactions)
    assert "skew=true" in final_plan(holdings)


def test_event_with_many_ids_is_deduplicated_without_cross_join(spark, made_up):
    ids = [f"{index:05}" for index in range(20_000)]
    for name in ids:
        made_up.equity(name, "AAA3", int(name), 100)
        made_up.trade(name, name, 1)
    warehouse = build_temporary_warehouse(spark, made_up.deliver(), [])

    movements = build_movement_facts(warehouse.read(TRANSACTIONS), warehouse.read(LOTS))

    assert not re.search("NestedLoop|Cartesian", final_plan(movements))
    assert [row.transaction_id for row in movements.collect()] == ids[:1]


def test_id_in_many_syncs_and_id_sets_is_joined_once_per_set(spark):
    pairs = spark.range(2000).selectExpr(
        "'funds' AS product_family",
        "id",
        "explode(array('hot', string(id))) AS investment_id",
    )
    lots = pairs.selectExpr(
        "*",
        "string(id) AS snapshot_id",
        "'A1' AS account_id",
        "'key' AS natural_key",
        "'admit' AS admission",
        "IF(investment_id = 'hot', 1, 2) AS gross_amount",
    )

    joined = join_anchor_values(pairs.withColumnRenamed("id", "id_set"), lots)

    assert (
        joined.count() == joined.filter("anchor_value.gross_amount = 1").count() == 2000
    )
