"""Lots: the latest detail and balances records per investment and sync, repaired and keyed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.families import (
    FUNDS,
    KEY_FIELDS,
    NATURAL_KEY_FIELDS,
    in_families,
    case_by_family,
)
from lotbook.domain.fields import BALANCES, DETAIL, get_fields
from lotbook.functions.parsing import as_text
from lotbook.functions.repairs import (
    nullify_placeholder_date,
    repair_cnpj,
    normalize_indexer,
    trim_to_null,
)
from lotbook.functions.sql import struct_of
from lotbook.operators.groups import aggregate_by
from lotbook.operators.owners import Work, apply_per_owner
from lotbook.plans.staging import parse_positions

OWNER_COLUMNS = (
    "snapshot_created_at",
    "institution_id",
    "institution_name",
    "party_id",
    "account_id",
    "connection_id",
)

DETAIL_COLUMNS = (
    "isin_code",
    "issuer_cnpj",
    "debtor_cnpj",
    "debtor_name",
    "fund_cnpj",
    "fund_name",
    "product_name",
    "ticker",
    "product_type",
    "indexer",
    "pre_fixed_rate",
    "post_fixed_indexer_percentage",
    "issue_date",
    "due_date",
    "purchase_date",
)

BALANCE_COLUMNS = (
    "reference_date",
    "quantity",
    "price",
    "price_factor",
    "gross_amount",
    "net_amount",
    "income_tax_amount",
    "financial_transaction_tax_amount",
    "blocked_amount",
    "purchase_unit_price",
    "gross_amount_currency",
)

CNPJ_COLUMNS = ("issuer_cnpj", "debtor_cnpj", "fund_cnpj")

# SQL repair expression for each column that needs cleaning.
REPAIRS = {
    **{column: repair_cnpj(column) for column in CNPJ_COLUMNS},
    "isin_code": f"IF({in_families([FUNDS])}, isin_code, {trim_to_null('isin_code')})",
    "ticker": trim_to_null("ticker"),
    "product_name": trim_to_null("product_name"),
    "indexer": normalize_indexer("indexer"),
    "purchase_date": nullify_placeholder_date("purchase_date"),
}


def build_lot_sides(
    staged: DataFrame,
    detail_columns: Sequence[str] | None = DETAIL_COLUMNS,
    balance_columns: Sequence[str] | None = BALANCE_COLUMNS,
) -> DataFrame:
    """Map each staged record to an ``owner`` struct and one lot side, ``detail`` or ``balances``.

    Each struct starts with its ordering fields, so ``max`` selects the one to keep.
    """

    def build_side_expr(kind: str, columns: Sequence[str] | None) -> str:
        fields = [f"{kind}.{field.name}" for field in get_fields(kind, columns)]
        struct_fields = [
            "ingested_at",
            *([f"{struct_of(fields)} AS fields"] if fields else []),
        ]
        return f"IF(record_kind = '{kind}', {struct_of(struct_fields)}, NULL) AS {kind}"

    owner_struct = struct_of(
        [f"record_kind = '{DETAIL}' AS preferred", "ingested_at", *OWNER_COLUMNS]
    )
    side_exprs = build_side_expr(DETAIL, detail_columns), build_side_expr(
        BALANCES, balance_columns
    )
    return staged.selectExpr(*grains.LOT, f"{owner_struct} AS owner", *side_exprs)


def lot_sides(
    raw_positions: DataFrame,
    detail_columns: Sequence[str] | None = DETAIL_COLUMNS,
    balance_columns: Sequence[str] | None = BALANCE_COLUMNS,
) -> DataFrame:
    """Parse a raw position feed and apply ``build_lot_sides`` to its records."""
    staged = parse_positions(raw_positions, detail_columns, balance_columns)
    return build_lot_sides(staged, detail_columns, balance_columns)


def newest_sides(sides: DataFrame) -> DataFrame:
    """Return one row per lot with the latest version of each side.

    A single aggregation drops superseded records and pairs detail with balances. The output has
    the same schema as the input, so later records can be merged incrementally into a stored result.
    """
    keys = [
        *grains.LOT,
        *(column for column in grains.ACCOUNT if column in sides.columns),
    ]
    return aggregate_by(
        sides, keys, owner="max(owner)", detail="max(detail)", balances="max(balances)"
    )


def apply_per_account(
    sides: DataFrame,
    transform: Work,
    fallback: Work,
    envelopes: DataFrame | None = None,
) -> DataFrame:
    """Run ``apply_per_owner`` on lot sides. ``transform`` gets a top-level ``account_id`` column.

    Pass the source ``envelopes`` to count rows per account without parsing any payloads.
    """
    return apply_per_owner(
        sides.selectExpr("*", "owner.account_id"),
        grains.ACCOUNT,
        transform,
        lambda rows: fallback(rows.drop("account_id")),
        order=grains.INVESTMENT,
        group=["snapshot_id", "investment_id"],
        census=envelopes,
    )


def flatten_sides(latest_sides: DataFrame) -> DataFrame:
    """Flatten lot sides into columns, without repairs. ``has_KIND`` marks each side's presence."""
    fields = (
        f"{kind}.fields.*"
        for kind in (DETAIL, BALANCES)
        if "fields" in latest_sides.schema[kind].dataType.names
    )
    return latest_sides.selectExpr(
        *grains.LOT,
        *(
            column if column in latest_sides.columns else f"owner.{column}"
            for column in OWNER_COLUMNS
        ),
        "greatest(detail.ingested_at, balances.ingested_at) AS ingested_at",
        "detail IS NOT NULL AS has_detail",
        "balances IS NOT NULL AS has_balances",
        *fields,
    ).withColumnRenamed("gross_amount_currency", "currency")


def security_key(format_field: Callable[[str], str]) -> str:
    """Return SQL that concatenates a family's natural key fields with ``|``; null if any is null."""
    return case_by_family(
        {
            family: " || '|' || ".join(
                format_field(f"string({field})") for field in fields
            )
            for family, fields in NATURAL_KEY_FIELDS.items()
        }
    )


def repair_and_key(
    latest_sides: DataFrame, repairs: Mapping[str, str] = REPAIRS
) -> DataFrame:
    """Build canonical lots from their latest sides by applying repairs and adding ``natural_key``.

    The natural key is derived after the repairs, so a security gets the same key whether or not
    its tax id arrived with a decimal suffix.
    """
    flattened = flatten_sides(latest_sides)
    repaired = flattened.selectExpr(
        *(f"{repairs.get(column, column)} AS {column}" for column in flattened.columns)
    )
    envelope_columns = (*grains.LOT, *OWNER_COLUMNS, "ingested_at")
    return repaired.selectExpr(
        *envelope_columns,
        f"{security_key(as_text)} AS natural_key",
        f"* EXCEPT ({', '.join(envelope_columns)}, has_detail, has_balances)",
    )


def build_canonical_lots(
    raw_positions: DataFrame, repairs: Mapping[str, str] = REPAIRS
) -> DataFrame:
    """Build one repaired and keyed lot per family, sync and investment id in the feed."""
    return repair_and_key(newest_sides(lot_sides(raw_positions)), repairs)


def build_keyed_lots(
    raw_positions: DataFrame, balance_columns: Sequence[str] = ()
) -> DataFrame:
    """Build canonical lots more cheaply by parsing only the key fields and ``balance_columns``."""
    return repair_and_key(
        newest_sides(lot_sides(raw_positions, KEY_FIELDS, balance_columns))
    )
