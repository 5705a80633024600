"""Holdings: admitted lots summed per security, tracked across syncs and reconciled to the ledger.

Unsuffixed columns (``quantity``, ``gross_amount``) hold the best estimate from both feeds.
``_reported`` columns hold the values reported by the provider.
"""

from functools import partial

from pyspark.sql import DataFrame

from lotbook.domain import flags, grains
from lotbook.functions.amounts import (
    MEASURE_TYPE,
    safe_divide,
    multiply_as_measure,
    weighted_average_price,
)
from lotbook.functions.ledger import is_zero_transient, quantities_differ
from lotbook.functions.sql import case_by, labels_where, struct_of
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.owners import apply_per_owner, within
from lotbook.operators.sequences import with_lag_and_lead
from lotbook.plans.admission import UNIT_PRICE, filter_admitted
from lotbook.plans.replay import replay_movements
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize

_SHARED_LOT_COLUMNS = (
    "party_id",
    "institution_id",
    "institution_name",
    "snapshot_created_at",
    "reference_date",
    "currency",
    "due_date",
)

_ZERO_TRANSIENT = is_zero_transient("gross_amount_reported", "quantity_reported")

_REPLAY_COLUMNS = ("replay_quantity", "incomplete")

_HOLDING_FLAGS = {
    "investment_id:multiple": "n_investment_ids > 1",
    "lot:zero_kept": "n_investment_ids > 1 AND has_zero_lot",
    flags.ZERO_TRANSIENT: "zero_transient",
    "investment_id:replaced": """
        earlier_ids IS NOT NULL
        AND size(array_intersect(investment_ids, earlier_ids))
            < least(size(investment_ids), size(earlier_ids))""",
    flags.INCOMPLETE_MOVEMENTS: "incomplete IS NOT FALSE",
    flags.STALE_QUANTITY: (
        f"NOT incomplete AND {quantities_differ('quantity_reported', 'replay_quantity')}"
    ),
    flags.MATURED: "due_date < reference_date AND gross_amount_reported > 0",
}

# Selects the source of a holding's quantity. If the ledger is incomplete and the reported quantity
# is inconsistent with the price and gross amount, the quantity is treated as a placeholder.
QUANTITY_SOURCE = f"""
    CASE
        WHEN NOT {flags.has_flag(flags.INCOMPLETE_MOVEMENTS)} THEN 'replay'
        WHEN {flags.has_flag(flags.GROSS_MISMATCH)}
            AND gross_amount_reported IS NOT NULL AND unit_price > 0 THEN 'value_over_price'
        ELSE 'reported'
    END"""

_QUANTITY_BY_SOURCE = {
    "replay": "replay_quantity",
    "value_over_price": safe_divide("gross_amount_reported", "unit_price"),
    "reported": "quantity_reported",
}


def _aggregate_lots(admitted_lots: DataFrame, *extra_shared_columns: str) -> DataFrame:
    priced_lots = admitted_lots.selectExpr("*", f"{UNIT_PRICE} AS lot_price")
    return aggregate_by(
        priced_lots,
        grains.HOLDING_IN_SYNC,
        **{
            column: f"max({column})"
            for column in (*_SHARED_LOT_COLUMNS, *extra_shared_columns)
        },
        quantity_reported=f"CAST(sum(quantity) AS {MEASURE_TYPE})",
        gross_amount_reported=f"CAST(sum(gross_amount) AS {MEASURE_TYPE})",
        net_amount_reported=f"CAST(sum(net_amount) AS {MEASURE_TYPE})",
        unit_price=weighted_average_price("quantity", "lot_price"),
        n_investment_ids="count(*)",
        investment_ids="sort_array(collect_list(investment_id))",
        has_zero_lot="bool_or(gross_amount IS NULL OR gross_amount = 0)",
        lot_flags="flatten(collect_set(data_quality_flags))",
    )


def compute_valuation(lots: DataFrame) -> DataFrame:
    """Aggregate admitted lots into one row per holding and sync, with totals and ``lot_flags``.

    The unit price is a quantity-weighted average, or a simple mean when there are no weights.
    """
    return _aggregate_lots(filter_admitted(lots))


def _find_timeline_events(valuations: DataFrame) -> DataFrame:
    """Find rows with a ``zero_transient`` or with ids that differ from the previous sync's.

    Only a narrow projection is sorted. ``earlier_ids`` is then joined to the few rows that need it.
    """
    measures = ["quantity_reported", "gross_amount_reported"]
    projected = valuations.selectExpr(
        *grains.HOLDING,
        *grains.SYNC_ORDER,
        *measures,
        "xxhash64(investment_ids) AS ids_hash",
    )
    timeline = with_lag_and_lead(
        projected,
        grains.HOLDING,
        grains.SYNC_ORDER,
        [*measures, "ids_hash", "snapshot_id"],
    )
    events = timeline.selectExpr(
        *grains.HOLDING_IN_SYNC,
        f"{_ZERO_TRANSIENT} AS zero_transient",
        "IF(ids_hash <> prev.ids_hash, prev.snapshot_id, NULL) AS earlier_sync",
    ).filter("zero_transient OR earlier_sync IS NOT NULL")
    id_lists = valuations.selectExpr(
        *grains.HOLDING, "snapshot_id AS earlier_sync", "investment_ids AS earlier_ids"
    ).filter("earlier_sync IS NOT NULL")
    return join_groups(events, id_lists, [*grains.HOLDING, "earlier_sync"]).drop(
        "earlier_sync"
    )


def _with_history_via_joins(rows: DataFrame, only_replayed: bool) -> DataFrame:
    """Compute valuations and join replay results and timeline events, for any history length."""
    valuations = materialize(
        _aggregate_lots(rows.filter("replayed IS NULL")), "valued", **ZSTD_OPTIONS
    )
    events = materialize(_find_timeline_events(valuations), "events")
    replays = rows.filter("replayed IS NOT NULL").select(*grains.HOLDING, "replayed.*")
    with_events = join_groups(valuations, events, grains.HOLDING_IN_SYNC)
    return join_groups(
        with_events, replays, grains.HOLDING, "inner" if only_replayed else "left"
    )


def _with_history_via_windows(rows: DataFrame, only_replayed: bool) -> DataFrame:
    """Shuffle-free ``_with_history_via_joins``. Each holding's rows must be in one partition."""
    lots = (
        rows.selectExpr(
            "*", f"max(replayed) {within('account_id', grains.HOLDING)} AS own"
        )
        .filter(
            "replayed IS NULL AND own IS NOT NULL"
            if only_replayed
            else "replayed IS NULL"
        )
        .select("*", "own.*")
    )
    window = within("account_id", grains.HOLDING, grains.SYNC_ORDER)
    snapshot_struct = (
        "struct(quantity_reported, gross_amount_reported, snapshot_id, investment_ids)"
    )
    ids_changed = """
        prev.snapshot_id IS NOT NULL
        AND xxhash64(prev.investment_ids) <> xxhash64(investment_ids)"""
    return (
        _aggregate_lots(lots, *_REPLAY_COLUMNS)
        .selectExpr(
            "*",
            f"lag({snapshot_struct}) {window} AS prev",
            f"lead({snapshot_struct}) {window} AS next",
        )
        .selectExpr(
            "* EXCEPT (prev, next)",
            f"{_ZERO_TRANSIENT} AS zero_transient",
            f"IF({ids_changed}, prev.investment_ids, NULL) AS earlier_ids",
        )
    )


def flag_holdings(
    lots: DataFrame, movements: DataFrame, holding_keys: DataFrame | None = None
) -> DataFrame:
    """Compute valuations with each holding's replay result and sorted ``data_quality_flags``.

    Replay results are unioned with the lots and identified by a non-null ``replayed``. If
    ``holding_keys`` is given, exactly those holdings get a replay row and all others are excluded.
    """
    replays = replay_movements(movements)
    if holding_keys is not None:
        replays = join_groups(holding_keys, replays, grains.HOLDING)
    replays = replays.selectExpr(
        *grains.HOLDING, f"{struct_of(_REPLAY_COLUMNS)} AS replayed"
    )
    admitted_lots = filter_admitted(lots)
    with_history = apply_per_owner(
        admitted_lots.unionByName(
            materialize(replays, "replays", **ZSTD_OPTIONS), allowMissingColumns=True
        ),
        [*grains.ACCOUNT, "holding_key"],
        partial(_with_history_via_windows, only_replayed=holding_keys is not None),
        partial(_with_history_via_joins, only_replayed=holding_keys is not None),
        order=["investment_id"],
        census=admitted_lots,
    )
    all_flags = f"sort_array(array_union(lot_flags, {labels_where(_HOLDING_FLAGS)}))"
    return with_history.selectExpr(
        "* EXCEPT (lot_flags, zero_transient, earlier_ids)",
        f"{all_flags} AS data_quality_flags",
    )


def build_holding_facts(
    lots: DataFrame, movements: DataFrame, holding_keys: DataFrame | None = None
) -> DataFrame:
    """Build ``fct_holdings`` from canonical lots and ``fct_movements``.

    Pass ``holding_keys`` to restrict the output to those holdings. The keys must be unique.
    """
    reconciled = flag_holdings(lots, movements, holding_keys).selectExpr(
        "*", f"{case_by(QUANTITY_SOURCE, _QUANTITY_BY_SOURCE)} AS quantity"
    )
    return reconciled.selectExpr(
        "reference_date",
        "snapshot_created_at",
        "snapshot_id",
        "party_id",
        "account_id",
        "institution_id",
        "institution_name",
        "product_family",
        "holding_key",
        "unit_price",
        "quantity",
        f"{multiply_as_measure('quantity', 'unit_price')} AS gross_amount",
        "replay_quantity AS quantity_derived",
        "quantity_reported",
        "gross_amount_reported",
        "net_amount_reported",
        "currency",
        "n_investment_ids",
        "investment_ids",
        "data_quality_flags",
    )


def cast_derived_measures_to_float(holdings: DataFrame) -> DataFrame:
    """Cast the measures derived by multiplication or division to double."""
    derived_columns = ("unit_price", "quantity", "gross_amount")
    return holdings.selectExpr(
        *(
            f"double({name}) AS {name}" if name in derived_columns else name
            for name in holdings.columns
        )
    )
