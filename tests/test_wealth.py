"""Tests for the wealth page, net worth queries and CSV export."""

import csv
from datetime import date

from pyspark.sql import functions as F

from lotbook.domain.families import FUNDS, VARIABLE
from lotbook.operators.groups import constant_rows
from lotbook.sources.csv_files import write_csv_per_group
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, MOVEMENTS
from lotbook.warehouse.temporary import build_temporary_warehouse
from lotbook.wealth import page, queries
from lotbook.wealth.export import export_customers
from tests.comparing import collect_by_key
from tests.made_up import make_timestamp


def build_published_tables(spark, made_up):
    table_names = (HOLDINGS, MOVEMENTS, DIMENSION)
    return map(
        build_temporary_warehouse(spark, made_up.deliver(), table_names).read,
        table_names,
    )


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_page_returns_latest_sync_per_family_rounded_and_sorted(spark, made_up):
    made_up.equity("sold", "SOLD", 1, 1, sync=1, price=1)
    made_up.balances("fund", 1, FUNDS, quantity=1, price="1.005")
    made_up.equity("a", "A", 1, None, sync=2, price="1.0051")
    made_up.equity("b", "B", 1, None, sync=2, price="1.0052")
    made_up.equity("c", "0 unpriced", 1, None, sync=2)
    made_up.trade("sold", "of a holding that is gone", None)
    made_up.trade("a", "1 undated", None, day=None)
    made_up.trade("a", "3 earlier", None, day="2025-01-01", gross_amount="-2.345")
    made_up.trade("b", "2 later", None, day="2025-01-02")
    holdings_df, movements_df, dimension_df = build_published_tables(spark, made_up)

    holding_rows = page.holdings_page(holdings_df, dimension_df).collect()
    movement_rows = page.movements_page(
        movements_df, holdings_df, dimension_df
    ).collect()

    assert [(row.holding_key, row.gross_amount) for row in holding_rows] == [
        ("B", 1.01),
        ("A", 1.01),
        ("fund", 1.01),
        ("0 unpriced", None),
    ]
    assert [(row.transaction_id, row.gross_amount) for row in movement_rows] == [
        ("3 earlier", -2.35),
        ("2 later", None),
        ("1 undated", None),
    ]


def test_lookup_uses_latest_sync_per_customer_for_shared_account(spark, made_up):
    made_up.equity("a", "MINE", 1, 1, sync=1, party_id="P1")
    made_up.equity("b", "THEIRS", 1, 1, sync=2, party_id="P2")

    result_df = queries.customer_wealth_lookup(
        spark, made_up.deliver(), ["P1", "P1", "unknown"]
    )

    assert collect_by_key("party_id", result_df, "holding_name") == {"P1": "MINE"}


def test_net_worth_forward_fills_unsynced_accounts_and_uses_one_sync_per_day(
    spark, made_up
):
    def add_balance(sync, account, gross, currency="BRL", **envelope):
        values = {"gross_amount": gross, "gross_amount_currency": currency}
        made_up.balances(account, sync, account_id=account, **values, **envelope)

    add_balance(1, "quiet", 100)
    add_balance(2, "busy", 7)
    add_balance(3, "busy", 9, snapshot_created_at=make_timestamp(2, 5))
    add_balance(4, "busy", None, "USD")
    add_balance(5, "busy", 1)

    net_worth_df = queries.net_worth_over_time(spark, made_up.deliver())

    assert collect_by_key(
        "day currency", net_worth_df, "net_worth_reported", "account_count"
    ) == {
        (date(2025, 9, 1), "BRL"): (100, 1),
        (date(2025, 9, 2), "BRL"): (109, 2),
        (date(2025, 9, 4), "BRL"): (100, 1),
        (date(2025, 9, 4), "USD"): (None, 1),
        (date(2025, 9, 5), "BRL"): (101, 2),
    }


def test_allocation_uses_latest_sync_with_inclusive_start_and_exclusive_end(
    spark, made_up
):
    made_up.balances("too early", 1, account_id="A2", quantity=1, price=500)
    made_up.balances("fund", 2, FUNDS, quantity=1, price=30)
    for sync, price in ((2, 99), (3, 10), (4, 700)):
        made_up.balances("share", sync, quantity=1, price=price)

    allocation_df = queries.portfolio_allocation(
        spark, made_up.deliver(), start=date(2025, 9, 2), end=date(2025, 9, 4)
    )

    assert collect_by_key("product_family", allocation_df, "gross_amount", "share") == {
        FUNDS: (30, 0.75),
        VARIABLE: (10, 0.25),
    }


def test_reconciliation_detects_difference_in_tenth_decimal_place(spark, made_up):
    made_up.equity("a", "within", 1, 1, price="1.02")
    made_up.equity("b", "beyond", 1, 1, price="1.0200000001")
    for investment_id in "ab":
        made_up.trade(investment_id, investment_id, 1)

    (row,) = queries.reported_value_reconciliation(spark, made_up.deliver()).collect()

    assert (row.verdict, row.compared_count, row.differing_count) == ("confirmed", 2, 1)


def test_group_spanning_partitions_is_written_to_one_sorted_file(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, 'small', 'large') AS owner", "id"
    )

    counts_df = write_csv_per_group(
        df, "owner", ["id"], [F.desc("id")], str(tmp_path), "ids.csv"
    )

    assert collect_by_key("owner", counts_df, "row_count") == {
        "small": 300,
        "large": 2700,
    }
    assert [file.name for file in (tmp_path / "large").iterdir()] == ["ids.csv"]
    ids = [int(record["id"]) for record in read_csv(tmp_path / "large" / "ids.csv")]
    assert ids == [number for number in range(2999, 0, -1) if number % 10]


def test_csv_writer_preserves_special_characters_and_prevents_path_traversal(
    spark, tmp_path
):
    texts = [
        'a, "b"',
        "line\nbreak",
        "both\r\nbreaks\r",
        " padded ",
        "back\\slash",
        "😀 ação",
        "",
    ]
    rows = [("../escape", n, text) for n, text in enumerate([*texts, "NULL", None])]
    df = constant_rows(spark, rows, owner="STRING", n="INT", text="STRING")
    out_dir = tmp_path / "my exports"

    counts_df = write_csv_per_group(
        df, "owner", ["n", "text"], [F.asc("n")], str(out_dir), "a.csv"
    )

    (file,) = tmp_path.rglob("*.csv")
    assert file.parent.parent == out_dir
    assert counts_df.first().row_count == len(rows)
    assert [record["text"] for record in read_csv(file)][:-2] == texts
    assert file.read_text(encoding="utf-8").endswith('6,""\n7,"NULL"\n8,NULL\n')


def test_csv_writer_creates_output_directory_through_mount_table(
    spark, mounted, tmp_path
):
    df = spark.range(2).selectExpr("'g' AS owner", "id")
    out_dir = f"{mounted}/new/my exports"

    write_csv_per_group(df, "owner", ["id"], [F.col("id")], out_dir, "f.csv")

    assert (tmp_path / "new" / "my exports" / "g" / "f.csv").read_text() == "id\n0\n1\n"


def test_csv_writer_does_not_truncate_large_records(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "'g' AS owner", "id", "repeat('x', IF(id = 1, 40000000, 1)) t"
    )

    counts_df = write_csv_per_group(
        df, "owner", ["id", "t"], [F.col("id")], str(tmp_path), "f.csv"
    )

    assert collect_by_key("owner", counts_df, "row_count") == {"g": 3}
    lines = (tmp_path / "g" / "f.csv").read_bytes().splitlines()
    assert list(map(len, lines)) == [4, 3, 40_000_002, 3]


def test_export_overwrites_existing_files_unless_result_is_empty(
    spark, made_up, tmp_path
):
    made_up.equity("a", "AAA3", 5, 50, price=10)
    made_up.equity("b", "AAA3", 1, 10, price=10)
    customer_dir = tmp_path / "exports" / "P1"
    customer_dir.mkdir(parents=True)
    for file_name in ("holdings.csv", "movements.csv"):
        (customer_dir / file_name).write_text("earlier")
    customers_df = constant_rows(
        spark, zip(["P1", "P1", "unknown", None]), party_id="STRING"
    )

    report_df = export_customers(
        *build_published_tables(spark, made_up), customers_df, str(customer_dir.parent)
    )

    assert collect_by_key("party_id file_name", report_df, "row_count", "status") == {
        ("P1", "holdings.csv"): (1, "written"),
        ("P1", "movements.csv"): (0, "error_empty"),
        ("unknown", "holdings.csv"): (0, "error_empty"),
        ("unknown", "movements.csv"): (0, "error_empty"),
    }
    assert list(customer_dir.parent.iterdir()) == [customer_dir]
    assert (customer_dir / "movements.csv").read_text() == "earlier"
    assert (customer_dir / "holdings.csv").read_text().splitlines() == [
        ",".join(page.HOLDING_COLUMNS),
        "P1,Banco Um,I1,A1,variable_incomes,AAA3,AAA3,10.0000,6.000000,60.00,6.000000,60.00,BRL,"
        '2025-09-01,2025-09-01 00:00:00,"[investment_id:multiple, movements:incomplete]"',
    ]
