"""Write the two canonical tables, in full or incrementally from a watermark.

A family's watermark is its latest ``ingested_at`` in the table. An incremental run commits the
new watermarks atomically with its rows, so the two stay consistent. Reads include the watermark
itself, because rows in one ingestion batch share a timestamp and the previous run may have seen
only part of that batch. Late-arriving rows timestamped before the watermark require a backfill.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.families import FAMILIES, raw_in_families
from lotbook.functions.sql import string_literal, format_timestamp
from lotbook.operators.groups import aggregate_by
from lotbook.operators.pruning import semi_join_with_time_pruning
from lotbook.plans.admission import judged_lots
from lotbook.plans.lots import REPAIRS
from lotbook.plans.staging import select_position_records
from lotbook.plans.transactions import latest_transactions
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize, scratch_scope
from lotbook.sources.tables import Table

Watermarks = Mapping[str, str]

# Table metadata that forces the next incremental run to read the entire feed.
NO_WATERMARKS = {"marks": {}}

_RAW_SYNC_KEYS = ("investment_type", "snapshot_id")


def _compute_watermarks(df: DataFrame) -> dict[str, str]:
    return dict(
        aggregate_by(df, ["product_family"], mark="string(max(ingested_at))").collect()
    )


def get_watermarks(table: Table) -> Watermarks:
    """Return the timestamp to read from for each family. Families without rows are omitted.

    Watermarks are computed from the rows only after a non-incremental write.
    """
    if not table.exists:
        return {}
    if (stored_watermarks := table.notes.get("marks")) is not None:
        return stored_watermarks
    # Rows are only replaced by later arrivals, so replaced rows cannot affect the watermark.
    return _compute_watermarks(table.read_with_replaced())


def store_run(
    table: Table,
    df: DataFrame,
    upsert_keys: Sequence[str] | None = None,
    previous_watermarks: Watermarks | None = None,
) -> None:
    """Overwrite or upsert into the table, tagging the rows with this run's number."""
    run_number = table.notes.get("run", 0) + 1

    def build_metadata(written_df: DataFrame) -> dict:
        if previous_watermarks is None:
            return {"run": run_number, "marks": None}
        watermark_items = [
            *previous_watermarks.items(),
            *_compute_watermarks(written_df).items(),
        ]
        return {"run": run_number, "marks": dict(sorted(watermark_items))}

    output_df = df.selectExpr("*", f"{run_number}L AS last_run")
    if upsert_keys is None:
        table.replace(output_df, notes=build_metadata)
    else:
        table.upsert(output_df, upsert_keys, notes=build_metadata)


def arrived_since(raw: DataFrame, family_marks: Watermarks) -> DataFrame:
    """Return the raw rows ingested at or after their family's watermark.

    Valid timestamps sort lexicographically, so the filter is applied to the raw string column,
    where Parquet statistics let the scan skip older data.
    """
    conditions = (
        f"({raw_in_families([family])} AND ingested_at >= {string_literal(family_marks.get(family, ''))})"
        for family in FAMILIES
    )
    return raw.filter(" OR ".join(conditions))


def filter_by_syncs(raw: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return all raw rows of ``syncs``, however old, reading payloads only for matching hours."""
    sync_keys = syncs.selectExpr(
        "upper(product_family) AS investment_type", "snapshot_id"
    )
    distinct_keys = materialize(sync_keys.distinct(), "syncs", **ZSTD_OPTIONS)
    return semi_join_with_time_pruning(
        raw, distinct_keys, _RAW_SYNC_KEYS, "ingested_at"
    )


def reopened_rows(raw_positions: DataFrame, family_marks: Watermarks) -> DataFrame:
    """Return all raw rows of the syncs that have a record at or after the watermark.

    Admission rules compare lots within a sync, so a late row cannot be evaluated in isolation.
    """
    new_records = select_position_records(arrived_since(raw_positions, family_marks))
    return filter_by_syncs(raw_positions, new_records)


def _starts(watermarks: Watermarks, backfill_from: date | None) -> Watermarks:
    return (
        dict.fromkeys(FAMILIES, format_timestamp(backfill_from))
        if watermarks and backfill_from
        else watermarks
    )


def upsert_lots(
    table: Table,
    raw_positions: DataFrame,
    backfill_from: date | None = None,
    repairs: Mapping[str, str] = REPAIRS,
) -> None:
    """Reprocess and upsert every sync with a row since the watermark or ``backfill_from``."""
    watermarks = get_watermarks(table)
    start_times = _starts(watermarks, backfill_from)
    with scratch_scope(table.spark):
        positions = (
            reopened_rows(raw_positions, start_times) if start_times else raw_positions
        )
        store_run(table, judged_lots(positions, repairs), grains.LOT, watermarks)


def upsert_transactions(
    table: Table, raw_transactions: DataFrame, backfill_from: date | None = None
) -> None:
    """Upsert every transaction delivered since the watermark or ``backfill_from``.

    The time range has no upper bound, so it includes every delivery that could supersede a row
    in it, and an older delivery never overwrites a newer one.
    """
    watermarks = get_watermarks(table)
    new_records = arrived_since(raw_transactions, _starts(watermarks, backfill_from))
    store_run(table, latest_transactions(new_records), grains.TRANSACTION, watermarks)
