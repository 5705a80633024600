"""Lot admission: decide which lots count towards a holding and flag data quality issues.

A sync may deliver one security under several ids. Lots with different quantities are distinct.
Lots with the same quantity are duplicates, resolved as follows:

* same gross amount: one lot is admitted and the rest are rejected;
* a pair with one positive gross amount: the zero-valued duplicate is rejected;
* anything else: the correct amount is ambiguous, so the lots are quarantined.

No lot is deleted; the outcome is recorded in the ``admission`` column.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lotbook.domain import flags, grains
from lotbook.domain.families import EXPECTED_FIELDS, case_by_family
from lotbook.functions import amounts
from lotbook.functions.sql import labels_where
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.operators.owners import apply_per_owner, within
from lotbook.plans.lots import (
    REPAIRS,
    build_keyed_lots,
    lot_sides,
    newest_sides,
    repair_and_key,
    apply_per_account,
)

UNIT_PRICE = amounts.unit_price("price", "price_factor")
NET_ABOVE_GROSS = amounts.net_exceeds_gross("net_amount", "gross_amount")
GROSS_MISMATCH = amounts.is_gross_mismatch("gross_amount", "quantity", UNIT_PRICE)
PLACEHOLDER_TAX = amounts.is_tax_not_deducted(
    "financial_transaction_tax_amount",
    "gross_amount",
    "net_amount",
    "income_tax_amount",
)

# Only funds flag a missing quantity, and fund quantities are measured in quotas.
_FLAG_FIELD_NAMES = {"quantity": "quota_quantity"}


def _group_evidence_aggregates(window: str = "") -> dict[str, str]:
    """Return the SQL aggregates used to detect and resolve duplicates in a lot group."""
    group_size = f"count(*) {window}"
    id_with_amount = "IF(gross_amount IS NULL, NULL, investment_id)"
    return {
        "contested": f"{group_size} > 1 AND min(quantity) {window} <=> max(quantity) {window}",
        "are_copies": f"min(gross_amount) {window} <=> max(gross_amount) {window}",
        "one_of_two_valued": f"{group_size} = 2 AND count(IF(gross_amount > 0, 1, NULL)) {window} = 1",
        "first_id": f"coalesce(min({id_with_amount}) {window}, min(investment_id) {window})",
    }


def _with_group_evidence(lots: DataFrame, gathered: bool) -> DataFrame:
    if gathered:
        window_exprs = _group_evidence_aggregates(
            within("account_id", grains.LOT_GROUP)
        )
        return lots.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in window_exprs.items())
        )
    group_stats = aggregate_by(
        lots.filter("natural_key IS NOT NULL"),
        grains.LOT_GROUP,
        **_group_evidence_aggregates(),
    )
    return join_groups(lots, group_stats.filter("contested"), grains.LOT_GROUP)


def with_admission(lots: DataFrame, gathered: bool = False) -> DataFrame:
    """Add ``admission``, and ``zero_copy_dropped`` to mark lots kept over a zero-valued duplicate.

    Set ``gathered`` if the lots are already partitioned by account, to avoid another shuffle.
    """
    has_duplicates = "(contested AND natural_key IS NOT NULL)"
    is_resolvable = "NOT are_copies AND one_of_two_valued AND quantity > 0"
    admission_expr = f"""
        CASE
            WHEN {has_duplicates} IS NOT TRUE THEN '{flags.ADMIT}'
            WHEN are_copies
                THEN IF(investment_id = first_id, '{flags.ADMIT}', '{flags.REJECT_DUPLICATE}')
            WHEN {is_resolvable}
                THEN IF(gross_amount = 0, '{flags.REJECT_ZERO_DUPLICATE}', '{flags.ADMIT}')
            ELSE '{flags.QUARANTINE}'
        END"""
    return _with_group_evidence(lots, gathered).selectExpr(
        *lots.columns,
        f"{admission_expr} AS admission",
        f"({has_duplicates} AND {is_resolvable} AND gross_amount > 0) IS TRUE AS zero_copy_dropped",
    )


def with_lot_flags(classified_lots: DataFrame) -> DataFrame:
    """Replace ``zero_copy_dropped`` with ``data_quality_flags``, the issues left after repair."""
    identity_flags = labels_where(
        {
            "natural_key:missing": "natural_key IS NULL",
            "lot:zero_copy_dropped": "zero_copy_dropped",
        }
    )
    missing_field_flags = case_by_family(
        {
            family: labels_where(
                {
                    _FLAG_FIELD_NAMES.get(field, field)
                    + flags.MISSING_SUFFIX: f"{field} IS NULL"
                    for field in fields
                }
            )
            for family, fields in EXPECTED_FIELDS.items()
        }
    )
    consistency_flags = labels_where(
        {
            "net:above_gross": NET_ABOVE_GROSS,
            flags.GROSS_MISMATCH: GROSS_MISMATCH,
            "financial_transaction_tax:placeholder": PLACEHOLDER_TAX,
        }
    )
    return classified_lots.selectExpr(
        "* EXCEPT (zero_copy_dropped)",
        f"concat({identity_flags}, {missing_field_flags}, {consistency_flags}) AS data_quality_flags",
    )


def classify_lots(lots: DataFrame) -> DataFrame:
    """Add the admission status and data quality flags. ``lots`` must contain complete syncs."""
    classify_partitioned = partial(with_admission, gathered=True)
    return with_lot_flags(
        apply_per_owner(
            lots,
            grains.ACCOUNT,
            classify_partitioned,
            with_admission,
            order=grains.INVESTMENT,
        )
    )


def classify_lots_from_sides(
    sides: DataFrame,
    envelopes: DataFrame | None = None,
    repairs: Mapping[str, str] = REPAIRS,
) -> DataFrame:
    """Merge lot sides and classify the lots, sharing one shuffle by account between both steps."""

    def merge_and_classify(rows: DataFrame, gathered: bool = False) -> DataFrame:
        return with_admission(repair_and_key(newest_sides(rows), repairs), gathered)

    classify_partitioned = partial(merge_and_classify, gathered=True)
    return with_lot_flags(
        apply_per_account(sides, classify_partitioned, merge_and_classify, envelopes)
    )


def judged_lots(
    raw_positions: DataFrame, repairs: Mapping[str, str] = REPAIRS
) -> DataFrame:
    """Build the canonical lot table from a position feed."""
    return classify_lots_from_sides(lot_sides(raw_positions), raw_positions, repairs)


def get_lot_admissions(raw_positions: DataFrame) -> DataFrame:
    """Return only lot identifiers, quantity, value and admission. Cheaper than ``judged_lots``."""
    return with_admission(
        build_keyed_lots(raw_positions, ["quantity", "gross_amount"])
    ).select(
        *grains.LOT,
        "snapshot_created_at",
        "account_id",
        "natural_key",
        "quantity",
        "gross_amount",
        "admission",
        "zero_copy_dropped",
    )


def with_holding_key(lots: DataFrame) -> DataFrame:
    """Add ``holding_key``. A lot without a natural key becomes its own holding."""
    return lots.selectExpr("*", "coalesce(natural_key, investment_id) AS holding_key")


def filter_admitted(lots: DataFrame) -> DataFrame:
    """Return the admitted lots with their ``holding_key``."""
    return with_holding_key(lots.filter(f"admission = '{flags.ADMIT}'"))
