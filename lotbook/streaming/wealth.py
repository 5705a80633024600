"""Incrementally update the wealth page table from both feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotbook.domain import grains
from lotbook.operators.groups import semi_join, aggregate_by, has_multiple_values
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.sources.scratch import materialize
from lotbook.streaming import canonical
from lotbook.streaming.running import start_batch_stream, start_numbered_batch_stream
from lotbook.warehouse.audit import record_batch_findings
from lotbook.warehouse.build import publish_changes
from lotbook.warehouse.intake import filter_admissible_feeds
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, WEALTH_PAGE, Warehouse
from lotbook.warehouse.refresh import refresh_published
from lotbook.warehouse.staged import Staged
from lotbook.wealth.page import HOLDING_COLUMNS, cast_to_floats, build_holding_rows


def _find_stale_portfolios(warehouse: Warehouse) -> DataFrame | None:
    """Return portfolios with a changed holding or renamed security, or None for a full refresh."""
    page_table = warehouse.table(WEALTH_PAGE)
    if not page_table.exists:
        return None
    holding_changes, security_changes = (
        warehouse.table(name).changed_since(page_table.notes[name])
        for name in (HOLDINGS, DIMENSION)
    )
    if holding_changes is None or security_changes is None:
        return None
    rename_flags_df = aggregate_by(
        security_changes, grains.SECURITY, renamed=has_multiple_values("holding_name")
    )
    outdated_names_df = semi_join(
        page_table.read(), rename_flags_df.filter("renamed"), grains.SECURITY
    )
    stale_portfolios = holding_changes.select(*grains.PORTFOLIO).union(
        outdated_names_df.select(*grains.PORTFOLIO)
    )
    return materialize(stale_portfolios.distinct(), "portfolios")


def refresh_page(warehouse: Warehouse) -> None:
    """Refresh the wealth page from the published tables, rebuilding stale portfolios in full."""
    page_table = warehouse.table(WEALTH_PAGE)
    source_versions = warehouse.versions(HOLDINGS, DIMENSION)

    def build_page_rows(holdings: DataFrame) -> DataFrame:
        return cast_to_floats(
            build_holding_rows(holdings, warehouse.read(DIMENSION)), HOLDING_COLUMNS
        )

    stale_portfolios = _find_stale_portfolios(warehouse)
    if stale_portfolios is None:
        page_table.replace(
            build_page_rows(warehouse.read(HOLDINGS)), notes=source_versions
        )
    else:
        holdings = semi_join(
            warehouse.read(HOLDINGS), stale_portfolios, grains.PORTFOLIO
        )
        page_table.upsert(
            build_page_rows(holdings),
            grains.PORTFOLIO,
            scope=stale_portfolios,
            notes=source_versions,
        )


def absorb_feeds(warehouse: Warehouse, combined_rows: DataFrame) -> None:
    """Apply a micro-batch of both feeds to the canonical, published and wealth page tables."""
    feeds = Feeds.from_combined(combined_rows)
    run_concurrently(
        warehouse.spark,
        partial(canonical.absorb_positions, warehouse, feeds.positions),
        partial(canonical.absorb_transactions, warehouse, feeds.transactions),
    )
    refresh_published(warehouse)
    refresh_page(warehouse)


def absorb_checked(
    warehouse: Warehouse, combined_rows: DataFrame, run: int, strict: bool = False
) -> None:
    """Like ``absorb_feeds``, but run data quality checks before each layer.

    Results are recorded under the ``run`` number. The batch is read only once, so the tables
    ingest exactly the rows that were checked.
    """
    staged = Staged.of(
        filter_admissible_feeds(warehouse, Feeds.from_combined(combined_rows))
    )
    record_batch_findings(warehouse, staged, run, strict)
    run_concurrently(
        warehouse.spark,
        partial(canonical.absorb_sides, warehouse, staged.lot_sides()),
        partial(canonical.absorb_deliveries, warehouse, staged.identified_deliveries()),
    )
    publish_changes(warehouse, strict)
    refresh_page(warehouse)


def maintain_wealth_page(
    warehouse: Warehouse,
    streams: Feeds,
    interval: str | None = None,
    checks: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Start a streaming query that updates the canonical, published and wealth page tables.

    Both feeds share one query, so every table has a single writer. With ``checks``, each batch and
    the rows it changes are validated, and the results are added to the audit history. With
    ``strict``, an error stops the stream before any table downstream of the failing rows changes.
    """
    combined_df = streams.combined()
    if checks or strict:
        write_batch = partial(absorb_checked, warehouse, strict=strict)
        return start_numbered_batch_stream(
            warehouse, WEALTH_PAGE, combined_df, write_batch, interval
        )
    return start_batch_stream(
        warehouse, WEALTH_PAGE, combined_df, partial(absorb_feeds, warehouse), interval
    )
