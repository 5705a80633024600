"""Build the movement ledger: assign transactions to holdings and remove reissued duplicates.

When a provider replaces an investment id, it redelivers the old movements under the new id with
new transaction ids, so these duplicates can only be detected by content. However, two distinct
lots of one holding can also have identical movements, such as a dividend. Identical movements
under multiple ids are therefore treated as duplicates unless two of those ids appear in the same
sync with different values.
"""

from pyspark.sql import DataFrame

from lotbook.domain import flags, grains
from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.sql import labels_where, struct_of
from lotbook.operators.groups import (
    order_keys_for_sort,
    join_groups,
    semi_join,
    aggregate_by,
    has_multiple_values,
)
from lotbook.operators.owners import apply_per_owner, within
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize

# Deduplication key: movements that match on all of these columns are the same event.
EVENT_KEY = (
    "currency",
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "transaction_date",
    "quantity",
    "gross_amount",
    *grains.HOLDING,
)

# Lot columns used to decide whether matching movements are duplicates.
EVIDENCE_COLUMNS = (*grains.LOT_GROUP, "investment_id", "admission", "gross_amount")

_PASSTHROUGH_COLUMNS = (
    "transaction_id",
    "investment_id",
    "ingested_at",
    "party_id",
    "institution_id",
    "institution_name",
    "net_amount",
)

_ID_SET_KEY = ("product_family", "id_set")
_HAS_MULTIPLE_IDS = "id_set.lowest < id_set.highest"
_IS_RETAINED = "NOT reissued OR investment_id = kept_investment_id"


def _order_independent_hash(column: str) -> str:
    """Return a SQL aggregate that hashes a group's values in any order, without collecting them."""
    return f"sum(CAST(xxhash64({column}) AS DECIMAL(19, 0)))"


def with_holding(transactions: DataFrame, lots: DataFrame) -> DataFrame:
    """Add ``holding_key``: the investment's maximum natural key, falling back to its id."""
    natural_keys = aggregate_by(
        lots.filter("natural_key IS NOT NULL"),
        grains.INVESTMENT,
        natural_key="max(natural_key)",
    )
    return join_groups(transactions, natural_keys, grains.INVESTMENT).selectExpr(
        *transactions.columns, "coalesce(natural_key, investment_id) AS holding_key"
    )


def _event_id_aggregates(window: str = "") -> dict[str, str]:
    """Return SQL aggregates for an event's earliest ingested investment id and its id set.

    ``id_set`` identifies an event's ids by their minimum, maximum and order-independent hash,
    without collecting them. Many events share an id set, so each set is only checked once.
    """
    return {
        "kept_investment_id": f"(min(struct(ingested_at, investment_id)) {window}).investment_id",
        "id_set": f"""struct(
            min(investment_id) {window} AS lowest,
            max(investment_id) {window} AS highest,
            {_order_independent_hash("investment_id")} {window} AS digest)""",
    }


def _match_events_via_windows(rows: DataFrame) -> DataFrame:
    natural_key_expr = f"max(natural_key) {within('account_id', grains.INVESTMENT)}"
    id_exprs = _event_id_aggregates(within("account_id", EVENT_KEY))
    return (
        rows.selectExpr(
            "*", f"coalesce({natural_key_expr}, investment_id) AS holding_key"
        )
        .filter("natural_key IS NULL")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in id_exprs.items()))
        .selectExpr(
            *EVENT_KEY,
            *_PASSTHROUGH_COLUMNS,
            *(f"IF({_HAS_MULTIPLE_IDS}, {name}, NULL) AS {name}" for name in id_exprs),
        )
    )


def _match_events_via_joins(rows: DataFrame) -> DataFrame:
    transactions = rows.filter("natural_key IS NULL").drop("natural_key")
    movements = with_holding(transactions, rows).selectExpr(
        *EVENT_KEY, *_PASSTHROUGH_COLUMNS
    )
    return join_groups(
        movements,
        aggregate_by(movements, EVENT_KEY, **_event_id_aggregates()).filter(
            _HAS_MULTIPLE_IDS
        ),
        EVENT_KEY,
    )


def _match_events(transactions: DataFrame, lots: DataFrame) -> DataFrame:
    """Add each transaction's holding, plus ``_event_id_aggregates`` for events with multiple ids.

    Lot keys are unioned with the transactions and are the only rows with a non-null ``natural_key``.
    """
    lot_keys = lots.select(*grains.ACCOUNT, *grains.INVESTMENT, "natural_key")
    return apply_per_owner(
        transactions.unionByName(
            lot_keys.filter("natural_key IS NOT NULL"), allowMissingColumns=True
        ),
        grains.ACCOUNT,
        _match_events_via_windows,
        _match_events_via_joins,
        order=grains.INVESTMENT,
        group=grains.INVESTMENT,
    )


def _filter_candidate_lots(lots: DataFrame) -> DataFrame:
    """Return admitted lots, with best-effort pruning of single-value groups, which cannot conflict."""
    window = within("account_id", grains.LOT_GROUP)
    amounts_differ_expr = f"min(struct(gross_amount)) {window} <> max(struct(gross_amount)) {window} AS differ"
    return apply_per_owner(
        lots.filter(f"admission = '{flags.ADMIT}' AND natural_key IS NOT NULL").select(
            *EVIDENCE_COLUMNS
        ),
        grains.ACCOUNT,
        lambda rows: rows.selectExpr("*", amounts_differ_expr)
        .filter("differ")
        .drop("differ"),
        lambda rows: rows,
        order=grains.INVESTMENT,
    )


def _find_conflicting_observations(members: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the id set members' admitted lots from lot groups where their gross amounts differ.

    Groups with the same ids and the same ``pattern`` of equal amounts are equivalent, so only one
    representative is kept. Most syncs of a holding repeat the previous sync's pattern.
    """
    observations = semi_join(_filter_candidate_lots(lots), members, grains.INVESTMENT)
    ids_by_amount = aggregate_by(
        observations,
        [*grains.LOT_GROUP, "gross_amount"],
        ids=_order_independent_hash("investment_id"),
    )
    group_patterns = aggregate_by(
        ids_by_amount,
        grains.LOT_GROUP,
        pattern=_order_independent_hash("ids"),
        n="count(*)",
    )
    representative_groups = aggregate_by(
        group_patterns.filter("n > 1"),
        ["product_family", "pattern"],
        example=f"min({struct_of(grains.LOT_GROUP)})",
    ).select("pattern", "example.*")
    conflicts = join_groups(
        observations, representative_groups, grains.LOT_GROUP, "inner"
    )
    return materialize(
        conflicts.select(*grains.INVESTMENT, "pattern", "gross_amount"), "sightings"
    )


def join_anchor_values(multi_id_movements: DataFrame, lots: DataFrame) -> DataFrame:
    """Join observations of each id set's non-anchor members to their lot group's ``anchor_value``.

    A set's anchor is its most frequently observed member. Its observations are looked up from
    those of the other members, which avoids a join explosion for ids in many sets and many syncs.
    """
    members = multi_id_movements.select(*_ID_SET_KEY, "investment_id").distinct()
    observations = _find_conflicting_observations(members, lots)
    observation_counts = aggregate_by(observations, grains.INVESTMENT, n="count(*)")
    observed_members = join_groups(
        members, observation_counts, grains.INVESTMENT, "inner"
    )
    anchors = aggregate_by(
        observed_members,
        _ID_SET_KEY,
        anchor="max(struct(n, investment_id)).investment_id",
    )
    non_anchor_members = join_groups(
        observed_members, anchors, _ID_SET_KEY, "inner"
    ).filter("investment_id <> anchor")
    anchor_values = observations.selectExpr(
        "product_family",
        "pattern",
        "investment_id AS anchor",
        "struct(gross_amount) AS anchor_value",
    )
    return non_anchor_members.join(
        observations, order_keys_for_sort(grains.INVESTMENT)
    ).join(anchor_values, ["anchor", "pattern", "product_family"], "left")


def _find_sets_with_distinct_lots(
    multi_id_movements: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return id sets with two members admitted in the same sync at different gross amounts.

    Uses an aggregate instead of pairwise comparison: two members differ if and only if their
    lot group has more than one distinct value.
    """
    differs_from_anchor = (
        "anchor_value IS NOT NULL AND NOT anchor_value.gross_amount <=> gross_amount"
    )
    flagged_patterns = aggregate_by(
        join_anchor_values(multi_id_movements, lots),
        [*_ID_SET_KEY, "pattern"],
        separate_lots=f"{has_multiple_values('gross_amount')} OR bool_or({differs_from_anchor})",
    )
    return (
        flagged_patterns.filter("separate_lots")
        .select(*_ID_SET_KEY, "separate_lots")
        .distinct()
    )


def flag_reissued_movements(
    transactions: DataFrame, lots: DataFrame, holdings: DataFrame | None = None
) -> DataFrame:
    """Add the holding key and an event-level ``reissued`` flag to each canonical transaction.

    For a reissued event, ``kept_investment_id`` identifies the rows to retain. Events never span
    holdings, so processing can be restricted to the given ``holdings``.
    """
    matched_movements = _match_events(transactions, lots)
    if holdings is not None:
        matched_movements = semi_join(matched_movements, holdings, grains.HOLDING)
    matched_movements = materialize(matched_movements, "movements", **ZSTD_OPTIONS)
    # Most events have a single id. They bypass the join to avoid skew on the null join key.
    single_id_movements = matched_movements.filter("id_set IS NULL").selectExpr(
        "* EXCEPT (id_set)", "false AS reissued"
    )
    multi_id_movements = matched_movements.filter("id_set IS NOT NULL")
    distinct_lot_sets = materialize(
        _find_sets_with_distinct_lots(multi_id_movements, lots), "separate"
    )
    flagged_movements = join_groups(
        multi_id_movements, distinct_lot_sets, _ID_SET_KEY
    ).selectExpr(
        "* EXCEPT (id_set, separate_lots)", "separate_lots IS NULL AS reissued"
    )
    return single_id_movements.unionByName(flagged_movements)


def build_movement_facts(
    transactions: DataFrame, lots: DataFrame, holdings: DataFrame | None = None
) -> DataFrame:
    """Build the ``fct_movements`` rows, optionally restricted to the given ``holdings``."""
    movement_flags = labels_where(
        {
            "transaction_date:missing": "transaction_date IS NULL",
            "transaction_id:reissued": "reissued",
        }
    )
    return (
        flag_reissued_movements(transactions, lots, holdings)
        .filter(_IS_RETAINED)
        .selectExpr(
            "transaction_date",
            "ingested_at",
            "party_id",
            "account_id",
            "institution_id",
            "institution_name",
            "product_family",
            "transaction_id",
            "holding_key",
            "investment_id",
            "movement_type",
            "transaction_type",
            "transaction_type_additional_info",
            f"CAST(quantity AS {MEASURE_TYPE}) AS quantity",
            f"CAST(gross_amount AS {MEASURE_TYPE}) AS gross_amount",
            f"CAST(net_amount AS {MEASURE_TYPE}) AS net_amount",
            "currency",
            f"{movement_flags} AS data_quality_flags",
        )
    )


def get_dropped_duplicates(transactions: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the duplicates dropped by ``build_movement_facts``, with the retained row's ids."""
    reissued = flag_reissued_movements(transactions, lots).filter("reissued")
    retained_ids = aggregate_by(
        reissued.filter(_IS_RETAINED),
        EVENT_KEY,
        kept_transaction_id="min(transaction_id)",
    )
    return join_groups(
        reissued.filter(f"NOT ({_IS_RETAINED})"), retained_ids, EVENT_KEY
    ).selectExpr(
        *grains.TRANSACTION,
        "account_id",
        "holding_key",
        "investment_id",
        "transaction_date",
        "quantity",
        "gross_amount",
        "kept_investment_id",
        "kept_transaction_id",
    )
