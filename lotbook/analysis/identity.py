"""Analyze how reliably provider ids and natural keys identify a single holding."""

from pyspark.sql import DataFrame

from lotbook.analysis.duplicates import RAW_HOLDING_KEYS
from lotbook.domain import grains
from lotbook.domain.families import (
    CREDIT,
    FAMILIES,
    KEY_FIELDS,
    NATURAL_KEY_FIELDS,
    TREASURE,
    VARIABLE,
    raw_in_families,
    case_by_family,
)
from lotbook.operators.components import connected_components
from lotbook.operators.groups import (
    fill_missing_groups,
    join_groups,
    semi_join,
    aggregate_by,
)
from lotbook.operators.latest import top_n_per_group
from lotbook.operators.sequences import with_running_aggregates
from lotbook.plans.staging import parse_details
from lotbook.sources.scratch import materialize

_HAS_ISIN = "trim(isin_code) <> ''"

# The column that would identify a security without its ISIN, per family.
_KEY_WITHOUT_ISIN = {
    VARIABLE: "ticker",
    TREASURE: "product_name",
    CREDIT: "debtor_cnpj",
}


def rank_equities_by_id_count(raw_positions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` equities with the most ids, within one sync and across all history.

    Groups are ranked by count first, so ids are collected only for the top-ranked groups.
    """
    group_keys = ["scope", "scope_id", "account_id", "isin_code", "ticker"]
    scopes_expr = (
        "stack(2, 'sync', snapshot_id, 'history', institution_id) AS (scope, scope_id)"
    )
    scoped_ids = (
        parse_details(
            raw_positions.filter(raw_in_families([VARIABLE])), ["isin_code", "ticker"]
        )
        .selectExpr(scopes_expr, "account_id", "isin_code", "ticker", "investment_id")
        .distinct()
    )
    multi_id_groups = aggregate_by(scoped_ids, group_keys, id_count="count(*)").filter(
        "id_count > 1"
    )
    order_by = ["id_count DESC", *(f"{column} NULLS LAST" for column in group_keys[1:])]
    return aggregate_by(
        join_groups(
            scoped_ids,
            top_n_per_group(multi_id_groups, ["scope"], order_by, top_n),
            group_keys,
            "inner",
        ),
        ["scope", "bigint(place) AS place", *group_keys[1:], "id_count"],
        investment_ids="sort_array(collect_list(investment_id))",
    )


def profile_key_quality(raw_positions: DataFrame) -> DataFrame:
    """Count rows with incomplete natural keys and ids whose key changes, per family."""
    key_parts_expr = case_by_family(
        {
            family: f"array({', '.join(f'string({field})' for field in fields)})"
            for family, fields in NATURAL_KEY_FIELDS.items()
        }
    )
    count_exprs = {
        "detail_rows": "count(*)",
        "null_key_rows": "count_if(exists(parts, part -> part IS NULL))",
        "blank_key_rows": "count_if(exists(parts, part -> trim(part) = ''))",
        "blank_isin_rows": f"count_if(({_HAS_ISIN}) IS NOT TRUE)",
    }
    id_stats = aggregate_by(
        parse_details(raw_positions, KEY_FIELDS).selectExpr(
            "*", f"{key_parts_expr} AS parts"
        ),
        grains.INVESTMENT,
        **count_exprs,
        unstable="min(parts) <> max(parts)",
    )
    family_stats = aggregate_by(
        id_stats,
        ["product_family"],
        **{name: f"sum({name})" for name in count_exprs},
        ids_with_unstable_key="count_if(unstable)",
    )
    return fill_missing_groups(
        family_stats, "product_family", FAMILIES, zero=family_stats.columns[1:]
    )


def find_key_collisions(raw_positions: DataFrame) -> DataFrame:
    """Find keys that would map to multiple ISINs in an account if the ISIN were omitted."""
    details = parse_details(
        raw_positions.filter(raw_in_families(_KEY_WITHOUT_ISIN)),
        ["isin_code", "due_date", *_KEY_WITHOUT_ISIN.values()],
    )
    return aggregate_by(
        details.filter(_HAS_ISIN),
        [
            *grains.PORTFOLIO,
            f"{case_by_family(_KEY_WITHOUT_ISIN)} AS key_text",
            f"{case_by_family({CREDIT: 'due_date'})} AS key_due_date",
        ],
        isin_count="bigint(size(collect_set(isin_code)))",
        isin_codes="sort_array(collect_set(isin_code))",
    ).filter("isin_count > 1")


def find_id_replacements(raw_lots: DataFrame) -> DataFrame:
    """Find holdings where one id was retired and another appeared after the holding's first sync."""
    id_time_ranges = aggregate_by(
        raw_lots.filter("raw_key IS NOT NULL"),
        [*RAW_HOLDING_KEYS, "investment_id"],
        first_seen="min(snapshot_created_at)",
        last_seen="max(snapshot_created_at)",
    )
    holding_time_ranges = aggregate_by(
        id_time_ranges,
        RAW_HOLDING_KEYS,
        born="min(first_seen)",
        latest="max(last_seen)",
    )
    return (
        aggregate_by(
            join_groups(id_time_ranges, holding_time_ranges, RAW_HOLDING_KEYS),
            RAW_HOLDING_KEYS,
            n_ids="count(*)",
            retired_last="max(IF(last_seen < latest, last_seen, NULL))",
            lateborn_first="min(IF(first_seen > born, first_seen, NULL))",
        )
        .dropna(subset=["retired_last", "lateborn_first"])
        .selectExpr("*", "lateborn_first <= retired_last AS overlapping")
    )


def get_id_replacement_history(raw_lots: DataFrame) -> DataFrame:
    """Return lots with balances, numbered by sync, for each holding whose id was replaced."""
    lots = materialize(
        semi_join(
            raw_lots.filter("has_balances"),
            find_id_replacements(raw_lots),
            RAW_HOLDING_KEYS,
        ),
        "handoffs",
    )
    sync_keys = [*RAW_HOLDING_KEYS, *grains.SYNC_ORDER]
    numbered_syncs = with_running_aggregates(
        lots.select(*sync_keys).distinct(),
        RAW_HOLDING_KEYS,
        grains.SYNC_ORDER,
        sums={"sync_number": "1"},
    )
    return join_groups(lots, numbered_syncs, sync_keys).selectExpr(
        *RAW_HOLDING_KEYS,
        "sync_number",
        "date(snapshot_created_at) AS sync_date",
        "snapshot_id",
        "investment_id",
        "quantity",
        "gross_amount",
    )


def build_id_lineage(lots: DataFrame) -> DataFrame:
    """Assign each id to a lineage: all ids in its account connected by shared natural keys.

    Graph nodes are natural keys rather than ids. Any number of ids sharing a key are implicitly
    connected, so only the few ids whose key changed produce edges.
    """
    id_columns = [*grains.PORTFOLIO, "investment_id"]
    lineage_columns = [*grains.PORTFOLIO, "root_key", "lone_id"]

    def node_expr(key: str) -> str:
        return f"struct(product_family, account_id, {key} AS key)"

    id_key_pairs = lots.select(*id_columns, "natural_key").distinct()
    canonical_keys = aggregate_by(id_key_pairs, id_columns, anchor="min(natural_key)")
    key_mapping = materialize(
        join_groups(id_key_pairs, canonical_keys, id_columns), "keys"
    )
    edges = key_mapping.filter("natural_key <> anchor").selectExpr(
        f"{node_expr('anchor')} AS one", f"{node_expr('natural_key')} AS other"
    )
    members = (
        key_mapping.selectExpr("*", f"{node_expr('anchor')} AS node")
        .join(connected_components(edges, "one", "other"), "node", "left")
        .selectExpr(
            *id_columns,
            "natural_key",
            "natural_key <=> anchor AS stands_for_id",
            "coalesce(component.key, anchor) AS root_key",
            "IF(anchor IS NULL, investment_id, NULL) AS lone_id",
        )
    )
    lineage_stats = aggregate_by(
        members,
        lineage_columns,
        lineage_id="min(investment_id)",
        lineage_size="count_if(stands_for_id)",
        key_count="count(DISTINCT natural_key)",
    )
    return join_groups(
        members.filter("stands_for_id"), lineage_stats, lineage_columns
    ).select(*id_columns, "lineage_id", "lineage_size", "key_count")
