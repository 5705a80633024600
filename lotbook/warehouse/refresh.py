"""Incrementally refresh the published tables from changes to the canonical tables.

Each published table records the versions of the canonical tables it was built from. A refresh
needs no other state, so an interrupted refresh is completed by the next run.

Each set of affected keys is materialized before it is joined to a table. Spark then knows its size
and, if it is small, broadcasts it to avoid shuffling the history. Only key columns are scanned in
full; whole rows are read only for the affected accounts, as the tables are sorted by account.

If a large share of holdings is affected, each of those joins would shuffle the history again and
filter out few rows. Unaffected holdings are then dropped in the facts' own shuffles by account.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain import grains
from lotbook.operators.groups import join_groups, semi_join
from lotbook.operators.pruning import ID_PREFIX_LENGTH, build_range_predicate
from lotbook.plans import dimension
from lotbook.plans.admission import with_holding_key
from lotbook.plans.holdings import build_holding_facts
from lotbook.plans.movements import EVIDENCE_COLUMNS, build_movement_facts, with_holding
from lotbook.session import run_concurrently
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize, scratch_scope
from lotbook.sources.tables import PendingWrite
from lotbook.warehouse.layout import (
    DIMENSION,
    HOLDINGS,
    LOTS,
    MOVEMENTS,
    SECURITY_ATTRIBUTES,
    TRANSACTIONS,
    Warehouse,
)
from lotbook.warehouse.publish import (
    PUBLISHED_TABLES,
    commit_published_tables,
    stage_published_tables,
)

_ACCOUNT_INVESTMENT_KEYS = (*grains.INVESTMENT, "account_id")

# A refresh is broad if its affected holdings exceed both this count and this share of stored lots.
BROAD_HOLDINGS = 1_000
BROAD_CHANGE_THRESHOLD = 0.02


def find_affected_holdings(lots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the affected holding keys, given the ``Table.compared_with`` output of both tables.

    A changed lot affects its own holding. It can also re-key its investment id or identify it as
    a separate lot, which affects the holdings of that id's movements in any account, under both
    the old and new keys. A changed transaction affects both its old and new holdings.
    """
    # Lots are replaced but never deleted, so the added rows cover every changed id.
    changed_ids = lots.filter("added").select(*grains.INVESTMENT).distinct()
    changed_ids = materialize(changed_ids, "ids", **ZSTD_OPTIONS)
    movement_keys = materialize(
        join_groups(
            transactions,
            changed_ids.withColumn("judged", F.lit(True)),
            grains.INVESTMENT,
        )
        .filter("judged OR added OR removed")
        .select(*_ACCOUNT_INVESTMENT_KEYS)
        .distinct(),
        "carriers",
        **ZSTD_OPTIONS,
    )
    affected_ids = changed_ids.unionByName(movement_keys.select(*grains.INVESTMENT))
    lot_keys = materialize(
        semi_join(lots, affected_ids, grains.INVESTMENT)
        .select(*_ACCOUNT_INVESTMENT_KEYS, "natural_key", "added", "removed")
        .distinct(),
        "keys",
        **ZSTD_OPTIONS,
    )
    changed_lots = with_holding_key(lot_keys.filter("added OR removed"))
    holdings = changed_lots.select(*grains.HOLDING)
    for key_mapping in (lot_keys.filter("NOT added"), lot_keys.filter("NOT removed")):
        holdings = holdings.unionByName(
            with_holding(movement_keys, key_mapping).select(*grains.HOLDING)
        )
    return materialize(holdings.distinct(), "touched", **ZSTD_OPTIONS)


def _filter_affected_lots(lots: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Return the lots of the affected holdings or securities."""
    return semi_join(with_holding_key(lots), affected_keys, affected_keys.columns).drop(
        "holding_key"
    )


def _merge_security_attributes(
    stored_attrs: DataFrame,
    changes: DataFrame,
    lots: DataFrame,
    affected_keys: DataFrame,
) -> DataFrame:
    """Merge lot changes into the stored, timestamped attributes of the affected securities.

    A security's lots are re-read only if a change retracts one of its current values, or if all
    its attributes are null, in which case it may have no lots left.
    """
    added_attrs = dimension.extract_security_attributes(changes.filter("added"))
    retracted_attrs = dimension.extract_security_attributes(
        changes.filter("removed")
    ).subtract(added_attrs)
    is_retracted = " OR ".join(f"gone.{name} = {name}" for name in dimension.ATTRIBUTES)
    is_all_null = " AND ".join(f"{name} IS NULL" for name in dimension.ATTRIBUTES)
    retractions = dimension.get_latest_attributes(retracted_attrs).selectExpr(
        *grains.SECURITY, "struct(*) AS gone"
    )
    candidates = join_groups(stored_attrs, retractions, grains.SECURITY, "inner")
    recompute_keys = candidates.filter(f"{is_retracted} OR {is_all_null}").select(
        *grains.SECURITY
    )
    recompute_keys = materialize(recompute_keys, "unsure")

    valid_attrs = semi_join(
        stored_attrs, affected_keys.subtract(recompute_keys), grains.SECURITY
    )
    combined = valid_attrs.unionByName(dimension.get_latest_attributes(added_attrs))
    if not recompute_keys.isEmpty():
        combined = combined.unionByName(
            dimension.dated_attributes(_filter_affected_lots(lots, recompute_keys))
        )
    return dimension.merge_attributes(combined)


def _stage_dimension(
    warehouse: Warehouse, changes: DataFrame, source_versions: Mapping[str, int]
) -> dict[str, PendingWrite]:
    """Stage the dimension and the timestamped attribute state used to merge in new lots."""
    state_table = warehouse.table(SECURITY_ATTRIBUTES)
    dimension_table = warehouse.table(DIMENSION)
    lots = warehouse.read(LOTS)
    changed_lots = changes.filter("added OR removed")
    affected_keys = with_holding_key(changed_lots).select(*grains.SECURITY).distinct()
    if state_table.notes == dimension_table.notes:
        merged_attrs = _merge_security_attributes(
            state_table.read(), changes, lots, affected_keys
        )
        state_write = state_table.draft_upsert(
            merged_attrs, grains.SECURITY, affected_keys, source_versions
        )
    else:
        state_write = state_table.draft(
            dimension.dated_attributes(lots), source_versions
        )
    updates = dimension.drop_attribute_timestamps(
        semi_join(state_write.rows, affected_keys, grains.SECURITY)
    )
    return {
        DIMENSION: dimension_table.draft_upsert(
            updates, grains.SECURITY, affected_keys, source_versions
        ),
        SECURITY_ATTRIBUTES: state_write,
    }


def _stage_affected_facts(
    warehouse: Warehouse, lots: DataFrame, transactions: DataFrame
) -> dict[str, PendingWrite]:
    """Recompute both fact tables over the full history of each affected holding."""
    source_versions = warehouse.versions(LOTS, TRANSACTIONS)
    affected_keys = find_affected_holdings(lots, transactions)
    account_filter = build_range_predicate(
        affected_keys, "account_id", ID_PREFIX_LENGTH
    )
    stored_lots = warehouse.table(LOTS).read_with_replaced()
    affected_count = affected_keys.count()
    is_broad = (
        affected_count > BROAD_HOLDINGS
        and affected_count > BROAD_CHANGE_THRESHOLD * stored_lots.count()
    )

    def stage_upsert(name: str, df: DataFrame) -> PendingWrite:
        return warehouse.table(name).draft_upsert(
            df, grains.HOLDING, affected_keys, source_versions
        )

    def stage_movements() -> PendingWrite:
        candidates = warehouse.read(TRANSACTIONS).filter(account_filter)
        lot_lookup = warehouse.read(LOTS).select(*EVIDENCE_COLUMNS)
        if not is_broad:
            candidates = materialize(
                semi_join(candidates, affected_keys, grains.PORTFOLIO),
                "nearby",
                **ZSTD_OPTIONS,
            )
            lot_lookup = semi_join(lot_lookup, candidates, grains.INVESTMENT)
            lot_lookup = materialize(lot_lookup, "evidence", **ZSTD_OPTIONS)
        return stage_upsert(
            MOVEMENTS, build_movement_facts(candidates, lot_lookup, affected_keys)
        )

    def read_lots_and_stage_dimension() -> tuple[DataFrame, dict[str, PendingWrite]]:
        pruned_lots = lots.filter(account_filter)
        if not is_broad:
            pruned_lots = materialize(
                _filter_affected_lots(pruned_lots, affected_keys),
                "lots",
                **ZSTD_OPTIONS,
            )
        return pruned_lots, _stage_dimension(warehouse, pruned_lots, source_versions)

    movements_write, (candidate_lots, dimension_writes) = run_concurrently(
        warehouse.spark, stage_movements, read_lots_and_stage_dimension
    )
    current_lots = candidate_lots.filter("NOT removed")
    filter_keys = affected_keys if is_broad else None
    holdings_write = stage_upsert(
        HOLDINGS, build_holding_facts(current_lots, movements_write.rows, filter_keys)
    )
    return {MOVEMENTS: movements_write, HOLDINGS: holdings_write, **dimension_writes}


def get_unpublished_changes(warehouse: Warehouse) -> list[DataFrame] | None:
    """Compare the lots and transactions with the versions that were last published.

    Return None if the changes are unknown: on the first run, after a canonical table was replaced,
    or after an interrupted run left the published tables at different source versions.
    """
    base_versions, *other_versions = (
        warehouse.table(name).notes for name in PUBLISHED_TABLES
    )
    if not base_versions or any(
        versions != base_versions for versions in other_versions
    ):
        return None
    diffs = [
        warehouse.table(name).compared_with(base_versions[name])
        for name in (LOTS, TRANSACTIONS)
    ]
    return None if any(diff is None for diff in diffs) else diffs


def stage_refresh(warehouse: Warehouse) -> dict[str, PendingWrite]:
    """Stage an incremental refresh, falling back to a full rebuild if the changes are unknown."""
    changes = get_unpublished_changes(warehouse)
    if changes is None:
        return stage_published_tables(warehouse)
    if warehouse.table(HOLDINGS).notes == warehouse.versions(LOTS, TRANSACTIONS):
        return {}
    with scratch_scope(warehouse.spark):
        return _stage_affected_facts(warehouse, *changes)


def refresh_published(warehouse: Warehouse) -> None:
    """Refresh the published tables from the canonical tables, recomputing only affected rows."""
    commit_published_tables(warehouse, stage_refresh(warehouse))
