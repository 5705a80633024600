"""Summaries of how the canonical layer handles defects: repairs and admission decisions."""

from pyspark.sql import DataFrame

from lotbook.functions.amounts import MEASURE_TYPE
from lotbook.functions.sql import string_literal
from lotbook.operators.groups import aggregate_by
from lotbook.plans.lots import REPAIRS
from lotbook.plans.staging import parse_details


def summarize_repairs(raw_positions: DataFrame) -> DataFrame:
    """Count the detail values that repairs correct or set to null, per product family and field."""
    outcome_exprs = ", ".join(f"""{string_literal(field)},
        CASE
            WHEN {repair_expr} <> {field} THEN 'recovered'
            WHEN {repair_expr} IS NULL AND {field} IS NOT NULL THEN 'removed'
        END""" for field, repair_expr in REPAIRS.items())
    outcomes = parse_details(raw_positions, list(REPAIRS)).selectExpr(
        "product_family", f"stack({len(REPAIRS)}, {outcome_exprs}) AS (field, outcome)"
    )
    return aggregate_by(
        outcomes.filter("outcome IS NOT NULL"),
        ["product_family", "field"],
        recovered="count_if(outcome = 'recovered')",
        removed="count_if(outcome = 'removed')",
    )


def summarize_admissions(lots: DataFrame) -> DataFrame:
    """Summarize lots, customers and value by institution, family, currency and admission status."""
    return aggregate_by(
        lots,
        ["institution_id", "product_family", "currency", "admission"],
        lot_count="count(*)",
        customer_count="count(DISTINCT party_id)",
        gross_amount=f"CAST(sum(gross_amount) AS {MEASURE_TYPE})",
    )
