"""Export each customer's data as CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.operators.groups import constant_rows
from lotbook.session import run_concurrently
from lotbook.sources.csv_files import write_csv_per_group
from lotbook.wealth import page

HOLDINGS_FILE = "holdings.csv"
MOVEMENTS_FILE = "movements.csv"

STATUS_WRITTEN = "written"
STATUS_EMPTY = "error_empty"


def get_export_requesters(party_requests: DataFrame) -> DataFrame:
    """Return the distinct customers who requested an export."""
    return (
        party_requests.filter("request_kind = 'export'")
        .select("party_id")
        .dropna()
        .distinct()
    )


def export_customers(
    holdings: DataFrame,
    movements: DataFrame,
    dimension: DataFrame,
    customers: DataFrame | Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write each customer's page to ``output_dir/PARTY_ID/`` and report the status of both files.

    An empty result is more likely caused by a wrong id or a broken build than by an empty
    portfolio. It is reported as ``error_empty`` and does not overwrite an existing file.
    """

    def write_files(
        file_name: str, df: DataFrame, columns: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        row_counts = write_csv_per_group(
            df, "party_id", columns, order, output_dir, file_name
        )
        return row_counts.withColumn("file_name", F.lit(file_name))

    holding_rows = page.build_holding_rows(holdings, dimension, customers)
    movement_rows = page.build_movement_rows(movements, holdings, dimension, customers)
    holding_files, movement_files = run_concurrently(
        holdings.sparkSession,
        lambda: write_files(
            HOLDINGS_FILE, holding_rows, page.HOLDING_COLUMNS, page.holding_order()
        ),
        lambda: write_files(
            MOVEMENTS_FILE, movement_rows, page.MOVEMENT_COLUMNS, page.movement_order()
        ),
    )
    if not isinstance(customers, DataFrame):
        customers = constant_rows(
            holdings.sparkSession, zip(customers), party_id="STRING"
        )
    file_names = F.explode(F.lit([HOLDINGS_FILE, MOVEMENTS_FILE]))
    return (
        customers.select("party_id")
        .dropna()
        .distinct()
        .withColumn("file_name", file_names)
        .join(
            holding_files.unionByName(movement_files), ["party_id", "file_name"], "left"
        )
        .fillna(0, "row_count")
        .selectExpr(
            "*", f"IF(row_count > 0, '{STATUS_WRITTEN}', '{STATUS_EMPTY}') AS status"
        )
    )
