"""Summarize cross-record defects, their counts and how the data model handles them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.analysis import duplicates
from lotbook.analysis.identity import find_id_replacements
from lotbook.analysis.timelines import find_holding_transient_zeros
from lotbook.functions.sql import case_by, labels_where, string_literal
from lotbook.operators.groups import fill_missing_groups, aggregate_by

DEFECT_ACTIONS = {
    "hard_duplicate": "reject_copies",
    "partition": "admit_and_sum",
    "partition_with_zero_lot": "admit_with_flag",
    "zero_conflict": "reject_zero_copy",
    "other_conflict": "quarantine",
    "handoff": "admit_with_flag",
    "zero_flap": "admit_with_flag",
    "missing_identity": "admit_with_flag",
}

_ZERO_VALUE_CONFLICT_CONDITION = (
    "n_ids = 2 AND n_zero_gross = 1 AND n_positive_gross = 1 AND min_quantity > 0"
)

_GROUP_DEFECT_CONDITIONS = {
    "hard_duplicate": f"subclass = '{duplicates.HARD_DUP}'",
    "partition": f"subclass = '{duplicates.PARTITION}'",
    "partition_with_zero_lot": duplicates.PARTITION_WITH_ZERO_LOT,
    "zero_conflict": f"subclass = '{duplicates.CONFLICT}' AND {_ZERO_VALUE_CONFLICT_CONDITION}",
    "other_conflict": f"subclass = '{duplicates.CONFLICT}' AND ({_ZERO_VALUE_CONFLICT_CONDITION}) IS NOT TRUE",
}


def build_decision_matrix(raw_lots: DataFrame) -> DataFrame:
    """Return one row per defect type with its count in the raw lots and the action taken."""
    defects = duplicates.classify_duplicate_groups(raw_lots).selectExpr(
        f"explode({labels_where(_GROUP_DEFECT_CONDITIONS)}) AS defect"
    )
    other_defects = {
        "handoff": find_id_replacements(raw_lots),
        "zero_flap": find_holding_transient_zeros(raw_lots),
        "missing_identity": raw_lots.filter("raw_key IS NULL"),
    }
    for defect, df in other_defects.items():
        defects = defects.union(df.select(F.lit(defect)))
    defect_counts = aggregate_by(defects, ["defect"], occurrences="count(*)")
    decision_expr = case_by(
        "defect",
        {defect: string_literal(action) for defect, action in DEFECT_ACTIONS.items()},
    )
    return fill_missing_groups(
        defect_counts, "defect", DEFECT_ACTIONS, zero=["occurrences"]
    ).selectExpr("*", f"{decision_expr} AS decision")
