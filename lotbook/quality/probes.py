"""Record-level plausibility checks that go beyond the requirements of the standard."""

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.fields import BALANCES, DETAIL, TRANSACTION
from lotbook.functions.amounts import multiply_exact
from lotbook.functions.parsing import parse_json_object
from lotbook.functions.sql import labels_where, string_literal
from lotbook.operators.groups import aggregate_by
from lotbook.plans.admission import PLACEHOLDER_TAX, GROSS_MISMATCH, UNIT_PRICE
from lotbook.plans.staging import parse_balances, parse_transactions
from lotbook.sources.feeds import Feeds

# At ingestion, a balance's gross amount must be within 0.02% of quantity times price.
INTAKE_TOLERANCE = "0.0002"

_PLAUSIBILITY_CHECKS = {
    BALANCES: {
        "negative_amount": "gross_amount < 0",
        "value_without_quantity": "quantity = 0 AND gross_amount > 0",
    },
    TRANSACTION: {
        "negative_amount": "gross_amount < 0 OR transaction_amount < 0",
        "future_dated": "transaction_date > date(snapshot_created_at)",
    },
}


def find_implausible_records(feeds: Feeds) -> DataFrame:
    """Return one row per record and failed plausibility check."""

    def apply_checks(df: DataFrame, record_kind: str) -> DataFrame:
        probe_expr = (
            f"explode({labels_where(_PLAUSIBILITY_CHECKS[record_kind])}) AS probe"
        )
        return df.selectExpr("*", f"'{record_kind}' AS record_kind", probe_expr)

    measure_cols = ["quantity", "gross_amount"]
    output_cols = ["transaction_id", "transaction_date", *measure_cols]
    balances = parse_balances(feeds.positions, measure_cols)
    transactions = parse_transactions(
        feeds.transactions, [*output_cols, "transaction_amount"]
    )
    return (
        apply_checks(balances, BALANCES)
        .unionByName(apply_checks(transactions, TRANSACTION), allowMissingColumns=True)
        .selectExpr(
            "probe",
            "product_family",
            "record_kind",
            "snapshot_id",
            "investment_id",
            "ingested_at",
            *output_cols,
        )
    )


def check_balance_arithmetic(raw_positions: DataFrame) -> DataFrame:
    """Check that each distinct balance's gross amount matches quantity times unit price."""
    balance_cols = [*grains.LOT, "ingested_at", "quantity", "gross_amount"]
    balances = parse_balances(
        raw_positions, ["quantity", "gross_amount", "price", "price_factor"]
    )
    expected = multiply_exact("quantity", "unit_price")
    within_tolerance = (
        f"abs(gross_amount - {expected}) <= {INTAKE_TOLERANCE} * {expected}"
    )
    return (
        balances.selectExpr(*balance_cols, f"{UNIT_PRICE} AS unit_price")
        .distinct()
        .selectExpr(
            *balance_cols,
            f"coalesce(double({expected}), double(quantity) * unit_price) AS quantity_times_price",
            f"IF({within_tolerance}, 'pass', 'FAIL') AS arithmetic_check",
        )
    )


def find_placeholder_values(
    raw_positions: DataFrame, min_investments: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find likely placeholders: values that repeatedly conflict with the rest of their balance.

    Ordinary quantity or tax errors vary between investments, and legitimately common values are
    consistent with most balances they appear in. A placeholder must therefore be inconsistent in
    at least ``min_investments`` investments and at least ``min_share`` of its balances.
    """
    tax_cols = ["income_tax_amount", "financial_transaction_tax_amount"]
    balances = parse_balances(
        raw_positions,
        ["quantity", "price", "price_factor", "gross_amount", "net_amount", *tax_cols],
    )
    field_values = balances.selectExpr(
        "investment_id",
        "institution_id",
        f"""stack(2,
            'quantity', quantity, gross_amount <> 0 AND {GROSS_MISMATCH},
            'financial_transaction_tax_amount', financial_transaction_tax_amount, {PLACEHOLDER_TAX})
            AS (field, value, contradicts)""",
    )
    return aggregate_by(
        field_values.filter("value IS NOT NULL"),
        ["field", "value"],
        records="count_if(contradicts)",
        investment_count="count(DISTINCT IF(contradicts, investment_id, NULL))",
        institution_count="count(DISTINCT IF(contradicts, institution_id, NULL))",
        contradicting_share="count_if(contradicts) / count(*)",
    ).filter(
        f"investment_count >= {min_investments} AND contradicting_share >= {min_share}"
    )


def count_dotted_tax_ids(raw_positions: DataFrame) -> DataFrame:
    """Count tax ids that contain a dot, per raw investment type (including unknown types)."""

    def count_dotted(field: str) -> str:
        # Parsing drops the trailing zeros and decimal point from an unquoted number such as 12.00.
        decimal_pattern = string_literal(rf'"{field}"\s*:\s*-?[0-9]+\.')
        is_raw_decimal = (
            f"ids.{field} IS NOT NULL AND payload_json RLIKE {decimal_pattern}"
        )
        return f"count_if(contains(ids.{field}, '.') OR {is_raw_decimal})"

    schema = "STRUCT<data: STRUCT<issuerInstitutionCnpjNumber: STRING, debtorCnpjNumber: STRING>>"
    details = raw_positions.filter(f"payload_kind = '{DETAIL}'").selectExpr(
        "investment_type",
        "payload_json",
        f"{parse_json_object('payload_json', schema)}.data AS ids",
    )
    return aggregate_by(
        details,
        ["investment_type"],
        issuer_tail_count=count_dotted("issuerInstitutionCnpjNumber"),
        debtor_tail_count=count_dotted("debtorCnpjNumber"),
        record_count="count(*)",
    )
