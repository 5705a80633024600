"""Tests for shuffle and write volumes of maintenance jobs and reports, using synthetic data."""

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotbook.analysis.remedies import revalue_transient_zeros
from lotbook.domain import grains
from lotbook.domain.published import FCT_HOLDINGS
from lotbook.operators import owners, sequences
from lotbook.quality.gates import check_published
from lotbook.quality.queries import flag_census
from lotbook.sources import tables
from lotbook.sources.feeds import read_positions
from lotbook.sources.scratch import materialize
from lotbook.warehouse import intake
from lotbook.warehouse.clustering import cluster_table
from lotbook.warehouse.erasure import erase_customers
from lotbook.warehouse.layout import HOLDINGS
from lotbook.wealth import page, portfolio
from tests.comparing import assert_matches_spec, assert_same_frames, collect_by_key
from tests.hostile import write_adversarial_data
from tests.test_shuffles import shuffle_keys

ACCOUNTS, SYNCS, SECURITIES = 100, 20, 5
CURRENT_HOLDING_COUNT = ACCOUNTS * SECURITIES


class Shuffle(NamedTuple):
    columns: set[str]
    records: int
    size: int


def _iter_shuffles(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        metrics = (
            node.metrics().apply(f"shuffle{unit}Written")
            for unit in ("Records", "Bytes")
        )
        yield Shuffle(
            set(node.schema().fieldNames()), *(metric.value() for metric in metrics)
        )
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))


def collect_shuffles(df):
    """Execute ``df`` and return the columns and write metrics of each shuffle in its plan."""
    df.collect()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))


def capture_write_shuffles(table, monkeypatch):
    """Spy on writes to ``table`` and return a list that records their shuffles."""
    captured, write = [], table._write

    def spy_write(df, *args, **kwargs):
        captured.extend(collect_shuffles(df))
        return write(df, *args, **kwargs)

    monkeypatch.setattr(table, "_write", spy_write)
    return captured


def assert_clustered(df):
    files = (pq.ParquetFile(file).read().to_pylist() for file in df.inputFiles())
    ranges = sorted(
        [(r["party_id"], r["snapshot_created_at"]) for r in file] for file in files
    )
    all_keys = [key for keys in ranges for key in keys]
    assert all_keys == sorted(all_keys)


@pytest.fixture(autouse=True)
def too_large_to_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )


@pytest.fixture
def history(spark):
    """Build holdings whose unit price equals the sync number, except for a zero at sync 10."""
    exprs = {
        "party_id": "md5('party' || account)",
        "account_id": "md5('account' || account)",
        "snapshot_id": "md5(account || '/' || sync)",
        "snapshot_created_at": "timestamp_seconds(86400 * sync)",
        "product_family": "'treasure_titles'",
        "holding_key": f"md5(account || '|' || (id % {SECURITIES}))",
        "quantity": "2",
        "unit_price": "IF(sync = 10, 0, sync)",
        "gross_amount": "IF(sync = 10, 0, 2 * sync)",
        "gross_amount_reported": "IF(sync = 10, 0, 2 * sync)",
        "data_quality_flags": "array(IF(sync = 10, 'gross:zero_transient', 'holding:matured'))",
    }
    base_df = spark.range(CURRENT_HOLDING_COUNT * SYNCS, numPartitions=25).selectExpr(
        "id",
        f"id DIV {SYNCS * SECURITIES} AS account",
        f"id DIV {SECURITIES} % {SYNCS} + 1 AS sync",
    )
    columns = FCT_HOLDINGS.columns.items()
    casts = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in columns
    )
    return materialize(base_df.selectExpr(*casts), "history")


def erase_sample_customers(warehouse, history):
    erase_customers(warehouse, history.filter("party_id < '2'").select("party_id"))
    assert_same_frames(warehouse.read(HOLDINGS), history.filter("party_id >= '2'"))
    assert_clustered(warehouse.read(HOLDINGS))


def test_erasure_preserves_clustering_without_shuffle(history, warehouse, monkeypatch):
    warehouse.table(HOLDINGS).replace(history)
    shuffles = capture_write_shuffles(warehouse.table(HOLDINGS), monkeypatch)

    erase_sample_customers(warehouse, history)

    assert shuffles == []


def test_erasure_reclusters_when_customers_exceed_broadcast_limit(
    history, warehouse, monkeypatch
):
    warehouse.table(HOLDINGS).replace(history)
    monkeypatch.setattr(intake, "MAX_BROADCAST_BYTES", 0)

    erase_sample_customers(warehouse, history)


def test_erasure_merges_patches_into_clustered_files(history, warehouse):
    warehouse.table(HOLDINGS).replace(history)
    warehouse.table(HOLDINGS).upsert(
        history.filter("unit_price = 7"), FCT_HOLDINGS.unique
    )

    erase_sample_customers(warehouse, history)


def test_unsorted_files_do_not_inflate_clustering_shuffle_size(
    history, warehouse, monkeypatch
):
    table = warehouse.table(HOLDINGS)
    shuffle_sizes = []
    table.replace(history)
    shuffles = capture_write_shuffles(table, monkeypatch)

    for order in (table.layout.order, [F.xxhash64("snapshot_id", "holding_key")]):
        table.compact(
            lambda df, order=order: df.coalesce(1).sortWithinPartitions(*order)
        )
        cluster_table(warehouse, HOLDINGS)
        shuffle_sizes.append(shuffles[-1].size)

    assert shuffle_sizes[1] <= 1.05 * shuffle_sizes[0]
    assert_same_frames(table.read(), history)
    assert_clustered(table.read())


@pytest.fixture
def dimension(history):
    securities_df = history.select("product_family", "holding_key").distinct()
    attributes = (
        "'a bond' AS holding_name",
        "'IPCA' AS indexer",
        "DATE '2030-01-01' AS due_date",
    )
    return materialize(securities_df.selectExpr("*", *attributes), "dimension")


@pytest.fixture
def movements(history):
    """Build one movement per holding."""
    buys_df = history.filter("unit_price = 1").withColumn(
        "transaction_id", F.col("holding_key")
    )
    missing_columns = set(page.MOVEMENT_COLUMNS) - {"holding_name", *buys_df.columns}
    return materialize(
        buys_df.withColumns(dict.fromkeys(missing_columns, F.lit(0))), "movements"
    )


def test_movements_join_shuffles_current_holding_keys_once(
    movements, history, dimension
):
    result_df = page.build_movement_rows(movements, history, dimension)

    shuffled = [
        {name.removeprefix("_group_") for name in s.columns}
        for s in collect_shuffles(result_df)
    ]

    assert shuffled.count(set(grains.HOLDING)) == 1
    assert len(result_df.collect()) == CURRENT_HOLDING_COUNT


def assert_only_current_holdings_shuffled(shuffles):
    # Spark's pre-shuffle rank limit (WindowGroupLimit) emits one extra row per group.
    assert (
        max(shuffle.records for shuffle in shuffles) <= CURRENT_HOLDING_COUNT + ACCOUNTS
    )


def test_wealth_page_does_not_shuffle_history(history, dimension):
    page_df = page.holdings_page(history, dimension)

    assert_only_current_holdings_shuffled(collect_shuffles(page_df))
    assert [row.unit_price for row in page_df.collect()] == [
        SYNCS
    ] * CURRENT_HOLDING_COUNT


def test_latest_sync_is_selected_regardless_of_partitioning(history):
    current_df = page.get_current_holdings(
        history.repartition(37, "snapshot_id", "holding_key")
    )

    assert_same_frames(current_df, history.filter(f"unit_price = {SYNCS}"))


def test_movement_lookup_for_many_customers_does_not_shuffle_history(
    movements, history, dimension
):
    selected_df = movements.filter("party_id < '8'")

    result_df = page.build_movement_rows(
        movements, history, dimension, selected_df.select("party_id")
    )

    assert (
        max(shuffle.records for shuffle in collect_shuffles(result_df))
        <= CURRENT_HOLDING_COUNT
    )
    assert_same_frames(
        result_df.select("transaction_id"), selected_df.select("transaction_id")
    )


def test_holdings_uniqueness_check_shuffles_by_account(history):
    duplicated_df = history.union(history.filter("unit_price = 1"))

    report_df = check_published({HOLDINGS: duplicated_df}, [FCT_HOLDINGS])

    assert shuffle_keys(report_df) == [{"account_id"}]
    assert [
        row.failures for row in report_df.collect() if row.check_name == "unique"
    ] == [CURRENT_HOLDING_COUNT]


def assert_shuffles_neither_history_nor_flags(report_df):
    shuffles = collect_shuffles(report_df)
    assert_only_current_holdings_shuffled(shuffles)
    assert not any("data_quality_flags" in shuffle.columns for shuffle in shuffles)


def test_reconciliation_shuffles_only_current_holding_verdicts(history):
    report_df = portfolio.reconciliation(history)

    assert_shuffles_neither_history_nor_flags(report_df)
    assert {row.verdict: row.holding_count for row in report_df.collect()} == {
        "confirmed": CURRENT_HOLDING_COUNT
    }


def test_maturity_ladder_shuffles_only_matured_flag_of_current_holdings(
    history, dimension
):
    report_df = portfolio.maturities(history, dimension)

    assert_shuffles_neither_history_nor_flags(report_df)
    assert [(row.due_year, row.matured_count) for row in report_df.collect()] == [
        (2030, CURRENT_HOLDING_COUNT)
    ]


def test_revaluation_shuffles_prices_without_quality_flags(history, monkeypatch):
    def spy_materialize(df, label, **kwargs):
        shuffles.extend(collect_shuffles(df))
        return materialize(df, label, **kwargs)

    shuffles = []
    monkeypatch.setattr(sequences, "materialize", spy_materialize)

    revalued = revalue_transient_zeros(history).collect()

    assert shuffles and not any(
        "data_quality_flags" in shuffle.columns for shuffle in shuffles
    )
    assert [(row.last_price, row.revalued_gross) for row in revalued] == [
        (9, 18)
    ] * CURRENT_HOLDING_COUNT


def test_large_feed_is_read_in_partitions_small_enough_to_sort_in_memory(
    spark, settings, tmp_path
):
    payload_expr = (
        "concat_ws('', transform(sequence(1, 16), n -> sha2(id || '/' || n, 256)))"
    )
    feed_df = spark.range(70_000, numPartitions=7).selectExpr(
        f"{payload_expr} AS payload_json"
    )
    feed_df.write.parquet(str(tmp_path / "raw_positions.parquet"), compression="none")
    settings({"spark.sql.files.minPartitionNum": "1"})

    counts_df = (
        read_positions(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
    )

    assert max(row["count"] for row in counts_df.collect()) <= 32_000


@pytest.mark.parametrize("largest_owner", [0, 450_000])
def test_apply_per_owner_scales_partitions_with_row_count(
    spark, settings, largest_owner
):
    settings({"spark.sql.shuffle.partitions": "2"})
    df = spark.range(1_000_000).selectExpr(
        f"IF(id < {largest_owner}, -1, id % 10000) AS owner", "id % 1000 AS part"
    )

    partitioned_df = owners.apply_per_owner(
        df,
        ["owner", "part"],
        lambda subset_df: subset_df.withColumn("task", F.spark_partition_id()),
    )

    counts_df = partitioned_df.groupBy("task", F.expr("owner < 0 AS largest")).count()
    sizes = collect_by_key("task largest", counts_df, "count").values()
    assert sum(sizes) == 1_000_000
    assert max(sizes) <= 220_000


@pytest.mark.parametrize(("count", "ranges"), [(800, 2), (28_000, 4)])
def test_clustered_table_scales_range_partitions_with_source_size(
    spark, settings, tmp_path, count, ranges
):
    settings({"spark.sql.shuffle.partitions": "2"})
    source_path = str(tmp_path / "a source at 100%")
    spark.range(count, numPartitions=8).selectExpr(
        "md5(string(id % 500)) AS party_id",
        "id AS snapshot_created_at",
        "concat_ws('', transform(sequence(1, 16), n -> sha2(id || '/' || n, 256))) AS noise",
    ).write.parquet(source_path, compression="none")
    layout = tables.Layout(clustered_by=FCT_HOLDINGS.clustered_by)
    table = tables.Table(spark, str(tmp_path / "table"), layout=layout)

    stored_df = table.replace(spark.read.parquet(source_path))

    assert (stored_df.count(), len(stored_df.inputFiles())) == (count, ranges)
    assert_clustered(stored_df)


def test_flag_census_matches_spec_with_more_partitions_than_session_default(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(owners, "MIN_CROWD", 8)
    monkeypatch.setattr(owners, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(tables, "RANGE_BYTES", 10_000)
    data_dir = write_adversarial_data(tmp_path / "data", 1)

    assert_matches_spec(flag_census(spark, data_dir), "flag_census", data_dir)
