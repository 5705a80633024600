"""Maintain the canonical tables from streams whose rows may arrive out of order.

Each table has a state table holding the latest delivery per key. Micro-batches are merged into it
with the same deduplication rule as the batch build. That rule takes a maximum, so the result is
unaffected by batch order, replayed batches or superseded rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotbook.domain import grains
from lotbook.operators.groups import semi_join
from lotbook.operators.pruning import semi_join_with_time_pruning
from lotbook.plans.admission import classify_lots
from lotbook.plans.lots import (
    lot_sides,
    newest_sides,
    repair_and_key,
    apply_per_account,
)
from lotbook.plans.transactions import (
    identified_deliveries,
    latest_deliveries,
    build_canonical_transactions,
)
from lotbook.sources.scratch import materialize
from lotbook.streaming.running import start_batch_stream
from lotbook.warehouse.canonical import store_run
from lotbook.warehouse.intake import admissible
from lotbook.warehouse.layout import (
    LOTS,
    NEWEST_DELIVERIES,
    NEWEST_LOT_SIDES,
    TRANSACTIONS,
    Warehouse,
)


def absorb_positions(warehouse: Warehouse, raw_positions: DataFrame) -> None:
    """Ingest a batch of raw positions and reclassify the lots of every affected sync."""
    rows = admissible(warehouse, raw_positions)
    absorb_sides(warehouse, lot_sides(rows), rows)


def absorb_sides(
    warehouse: Warehouse, sides: DataFrame, rows: DataFrame | None = None
) -> None:
    """Upsert the ``lot_sides`` of a batch's admissible ``rows`` and reclassify affected syncs."""
    state_table = warehouse.table(NEWEST_LOT_SIDES)
    if state_table.exists:
        sides = materialize(sides, "arrivals")
        existing_df = semi_join_with_time_pruning(
            state_table.read_with_replaced(), sides, grains.SYNC, "ingested_at"
        )
        sides = existing_df.drop("ingested_at").unionByName(sides)
        rows = None
    latest_df = apply_per_account(
        sides,
        lambda account_sides: newest_sides(account_sides).drop("account_id"),
        newest_sides,
        rows,
    ).selectExpr("*", "owner.ingested_at")
    syncs_df = state_table.upsert(latest_df, grains.SYNC).drop("ingested_at")
    store_run(
        warehouse.table(LOTS), classify_lots(repair_and_key(syncs_df)), grains.LOT
    )


def absorb_transactions(warehouse: Warehouse, raw_transactions: DataFrame) -> None:
    """Ingest a batch of raw transactions, keeping the highest-ranked delivery of each."""
    absorb_deliveries(
        warehouse, identified_deliveries(admissible(warehouse, raw_transactions))
    )


def absorb_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Deduplicate and upsert the ``identified_deliveries`` of a batch's admissible rows."""
    state_table = warehouse.table(NEWEST_DELIVERIES)
    if state_table.exists:
        deliveries = materialize(deliveries, "arrivals")
        # Skip stored rows older than the entire batch, since they cannot outrank any row in it.
        (min_ingested_at,) = deliveries.selectExpr("string(min(ingested_at))").first()
        existing_df = state_table.read_with_replaced().filter(
            F.col("ingested_at") >= F.lit(min_ingested_at)
        )
        deliveries = semi_join(existing_df, deliveries, grains.TRANSACTION).unionByName(
            deliveries
        )
    latest_df = state_table.upsert(latest_deliveries(deliveries), grains.TRANSACTION)
    store_run(
        warehouse.table(TRANSACTIONS),
        build_canonical_transactions(latest_df),
        grains.TRANSACTION,
    )


def maintain_lots(
    warehouse: Warehouse, positions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``canonical_lots`` from raw positions."""
    return start_batch_stream(
        warehouse, LOTS, positions, partial(absorb_positions, warehouse), interval
    )


def maintain_transactions(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``canonical_transactions`` from raw deliveries."""
    write_batch = partial(absorb_transactions, warehouse)
    return start_batch_stream(
        warehouse, TRANSACTIONS, transactions, write_batch, interval
    )
