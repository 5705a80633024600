"""Heuristic data repairs, reported alongside the published values without overwriting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain import flags, grains
from lotbook.domain.families import BANK, TREASURE, in_families
from lotbook.functions.amounts import multiply_as_measure
from lotbook.functions.sql import labels_where, struct_of
from lotbook.operators.groups import join_groups, semi_join, aggregate_by
from lotbook.operators.latest import latest_non_null
from lotbook.operators.owners import presort_for_shuffle
from lotbook.operators.sequences import with_running_aggregates
from lotbook.plans.admission import filter_admitted
from lotbook.sources.scratch import materialize

# Maps treasury product name patterns to indexers. The first match takes precedence.
INDEXER_BY_NAME_PATTERN = {
    "selic": "SELIC",
    r"ipca|renda\+": "IPCA",
    "prefixado": "PRE_FIXADO",
}

# Select the most frequent value, breaking ties by recency, then by greatest string value.
_MAJORITY_VOTE_EXPR = "max(struct(tally, last_cast, choice)).choice"


def impute_bank_dates(transactions: DataFrame, lots: DataFrame) -> DataFrame:
    """Fill missing bank movement dates with the purchase date of the ID's latest dated lot."""
    purchase_dates = aggregate_by(
        lots.filter(f"{in_families([BANK])} AND purchase_date IS NOT NULL"),
        ["investment_id"],
        purchase_date=f"max({struct_of([*grains.SYNC_ORDER, 'purchase_date'])}).purchase_date",
    )
    movements = join_groups(
        transactions.filter(in_families([BANK])), purchase_dates, ["investment_id"]
    )
    return movements.selectExpr(
        "transaction_id",
        "investment_id",
        "movement_type",
        "quantity",
        "coalesce(transaction_date, purchase_date) AS transaction_date",
        """CASE
            WHEN transaction_date IS NOT NULL THEN 'delivered'
            WHEN purchase_date IS NOT NULL THEN 'purchase_date'
            ELSE 'missing'
        END AS date_source""",
    )


def revalue_transient_zeros(holdings: DataFrame) -> DataFrame:
    """Revalue holdings flagged as transient zeros by forward-filling the last non-zero price."""
    is_transient_zero = flags.has_flag(flags.ZERO_TRANSIENT)
    # Unflagged syncs are only needed for their price.
    projected = holdings.selectExpr(
        *grains.HOLDING,
        *grains.SYNC_ORDER,
        "unit_price",
        f"IF({is_transient_zero}, quantity, NULL) AS quantity",
        f"IF({is_transient_zero}, gross_amount_reported, NULL) AS gross_amount_reported",
        f"{is_transient_zero} AS is_flap",
    )
    presorted = presort_for_shuffle(projected, [*grains.ACCOUNT, *grains.SECURITY])
    affected_history = semi_join(
        presorted, holdings.filter(is_transient_zero), grains.HOLDING
    )
    quote_expr = (
        f"IF(unit_price <> 0, {struct_of([*grains.SYNC_ORDER, 'unit_price'])}, NULL)"
    )
    forward_filled = with_running_aggregates(
        affected_history,
        grains.HOLDING,
        grains.SYNC_ORDER,
        maxima={"quote": quote_expr},
    )
    return forward_filled.filter("is_flap").selectExpr(
        *grains.HOLDING_IN_SYNC,
        "double(quantity) AS quantity",
        "gross_amount_reported",
        "double(quote.unit_price) AS last_price",
        "quote.snapshot_id AS price_snapshot_id",
        f"double({multiply_as_measure('quantity', 'quote.unit_price')}) AS revalued_gross",
    )


def repair_indexer_percentages(bond_lots: DataFrame) -> DataFrame:
    """Return each bond's latest indexer percentage, with and without negative placeholders."""
    percentage_col = "post_fixed_indexer_percentage"
    is_placeholder = f"{percentage_col} < 0"
    return aggregate_by(
        filter_admitted(bond_lots),
        grains.SECURITY,
        percentage_shipped=latest_non_null(percentage_col, "snapshot_created_at"),
        percentage_repaired=latest_non_null(
            f"IF({is_placeholder}, NULL, {percentage_col})", "snapshot_created_at"
        ),
        placeholder_lots=f"count_if({is_placeholder})",
        flagged=f"count_if({is_placeholder}) > 0",
    )


def _count_indexer_votes(bond_lots: DataFrame) -> DataFrame:
    """Count lots per bond and indexer (``choice``). A null indexer gets a count of zero."""
    return aggregate_by(
        filter_admitted(bond_lots),
        [*grains.SECURITY, "indexer AS choice"],
        tally="count(indexer)",
        last_cast="max(snapshot_created_at)",
    )


def get_majority_indexers(bond_lots: DataFrame) -> DataFrame:
    """Return the most frequent indexer across each bond's lots, alongside the published one."""
    return aggregate_by(
        _count_indexer_votes(bond_lots),
        grains.SECURITY,
        indexer=_MAJORITY_VOTE_EXPR,
        votes="max(tally)",
        total_votes="sum(tally)",
        n_indexers="count(choice)",
        indexer_shipped=latest_non_null("choice", "last_cast"),
        data_quality_flags=labels_where({"indexer:unstable": "count(choice) > 1"}),
    )


def summarize_indexer_conflicts(bond_lots: DataFrame) -> DataFrame:
    """Count conflicting bonds and lots per family, majority indexer and minority indexer."""
    vote_counts = materialize(_count_indexer_votes(bond_lots), "tallies")
    majority_indexers = aggregate_by(
        vote_counts, grains.SECURITY, majority_indexer=_MAJORITY_VOTE_EXPR
    )
    return aggregate_by(
        join_groups(vote_counts, majority_indexers, grains.SECURITY).filter(
            "choice <> majority_indexer"
        ),
        ["product_family", "majority_indexer", "choice AS dissenting_indexer"],
        securities="count(*)",
        dissenting_lots="sum(tally)",
    )


def infer_indexers_from_name(lots: DataFrame) -> DataFrame:
    """Infer treasury lot indexers from product names and flag mismatches with the payload."""
    inferred_indexer = F.coalesce(
        *(
            F.when(F.col("product_name").rlike(f"(?i){pattern}"), indexer)
            for pattern, indexer in INDEXER_BY_NAME_PATTERN.items()
        )
    )
    return (
        lots.filter(in_families([TREASURE]))
        .withColumn("name_indexer", inferred_indexer)
        .selectExpr(
            *grains.LOT,
            "product_name",
            "indexer AS indexer_delivered",
            "name_indexer",
            "coalesce(name_indexer, indexer) AS indexer",
            "(name_indexer <> indexer) IS TRUE AS contradicted",
        )
    )
