"""Data contracts for the published tables: columns, types, keys and descriptions.

The contracts are declared separately from the code that builds the tables, so a
consumer-visible change cannot ship without also updating this file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableContract:
    """One version of a published table's schema."""

    name: str
    columns: Mapping[str, str]
    unique: Sequence[str]
    not_null: Sequence[str]
    clustered_by: Sequence[str]
    description: str
    meanings: Mapping[str, str]
    schema_version: int = 1


_SECURITY_COLUMN_DESCRIPTIONS = {
    "product_family": "Bank or credit fixed income, funds, treasury titles or variable income.",
    "holding_key": "The security's natural key, or the provider's id if the security is unknown.",
}

_FACT_COLUMN_DESCRIPTIONS = {
    **_SECURITY_COLUMN_DESCRIPTIONS,
    "party_id": "The customer.",
    "account_id": "The customer's account at the institution.",
    "institution_id": "The provider; group by this rather than by its name.",
    "institution_name": "The provider's name as delivered, which drifts over time.",
    "currency": "The currency of the row's amounts, which are never converted.",
    "data_quality_flags": "What is doubtful about the row; empty if nothing is.",
}

FCT_HOLDINGS = TableContract(
    name="fct_holdings",
    columns={
        "reference_date": "date",
        "snapshot_created_at": "timestamp",
        "snapshot_id": "string",
        "party_id": "string",
        "account_id": "string",
        "institution_id": "string",
        "institution_name": "string",
        "product_family": "string",
        "holding_key": "string",
        "unit_price": "decimal(38,10)",
        "quantity": "decimal(38,10)",
        "gross_amount": "decimal(38,10)",
        "quantity_derived": "decimal(38,10)",
        "quantity_reported": "decimal(38,10)",
        "gross_amount_reported": "decimal(38,10)",
        "net_amount_reported": "decimal(38,10)",
        "currency": "string",
        "n_investment_ids": "bigint",
        "investment_ids": "array<string>",
        "data_quality_flags": "array<string>",
    },
    unique=("product_family", "snapshot_id", "account_id", "holding_key"),
    not_null=(
        "reference_date",
        "snapshot_created_at",
        "snapshot_id",
        "party_id",
        "account_id",
        "product_family",
        "holding_key",
        "data_quality_flags",
    ),
    clustered_by=("party_id", "snapshot_created_at"),
    description="One security in one account at one sync. Every sync repeats all its holdings.",
    meanings={
        **_FACT_COLUMN_DESCRIPTIONS,
        "reference_date": "The day for which the provider valued the holding.",
        "snapshot_created_at": "When the sync started, in UTC.",
        "snapshot_id": "The sync that delivered the holding.",
        "unit_price": "The price of one unit, weighted over the lots by quantity.",
        "quantity": "The best supported quantity: the replayed one unless movements are missing.",
        "gross_amount": "The quantity times the unit price.",
        "quantity_derived": "The sum of all the holding's movements; null without any.",
        "quantity_reported": "The provider's quantity, summed over the admitted lots.",
        "gross_amount_reported": "The provider's value before taxes, summed over those lots.",
        "net_amount_reported": "The provider's value after taxes; equities have none.",
        "n_investment_ids": "The number of admitted lots.",
        "investment_ids": "The provider's ids of the admitted lots, ascending.",
    },
)

FCT_MOVEMENTS = TableContract(
    name="fct_movements",
    columns={
        "transaction_date": "date",
        "ingested_at": "timestamp",
        "party_id": "string",
        "account_id": "string",
        "institution_id": "string",
        "institution_name": "string",
        "product_family": "string",
        "transaction_id": "string",
        "holding_key": "string",
        "investment_id": "string",
        "movement_type": "string",
        "transaction_type": "string",
        "transaction_type_additional_info": "string",
        "quantity": "decimal(38,10)",
        "gross_amount": "decimal(38,10)",
        "net_amount": "decimal(38,10)",
        "currency": "string",
        "data_quality_flags": "array<string>",
    },
    unique=("transaction_id",),
    not_null=(
        "party_id",
        "account_id",
        "product_family",
        "transaction_id",
        "movement_type",
        "data_quality_flags",
    ),
    clustered_by=("party_id", "transaction_date"),
    description="One movement, from its latest delivery, without reissued copies.",
    meanings={
        **_FACT_COLUMN_DESCRIPTIONS,
        "transaction_date": "When the movement happened; null if the provider lost the date.",
        "ingested_at": "When its latest delivery arrived, in UTC.",
        "transaction_id": "The provider's id of the movement.",
        "investment_id": "The provider's id of the lot that it moved.",
        "movement_type": "ENTRADA (into the holding) or SAIDA (out of it).",
        "transaction_type": "The provider's kind of movement, such as COMPRA or DIVIDENDOS.",
        "transaction_type_additional_info": "The provider's free text on the movement.",
        "quantity": "The units moved; null for a movement of cash only.",
        "gross_amount": "The amount before taxes.",
        "net_amount": "The amount after taxes.",
    },
)

DIM_HOLDING = TableContract(
    name="dim_holding",
    columns={
        "product_family": "string",
        "holding_key": "string",
        "holding_name": "string",
        "isin_code": "string",
        "issuer_cnpj": "string",
        "debtor_cnpj": "string",
        "debtor_name": "string",
        "fund_cnpj": "string",
        "ticker": "string",
        "investment_type": "string",
        "indexer": "string",
        "pre_fixed_rate": "decimal(12,6)",
        "post_fixed_indexer_percentage": "decimal(12,6)",
        "issue_date": "date",
        "due_date": "date",
        "purchase_date": "date",
    },
    unique=("product_family", "holding_key"),
    not_null=("product_family", "holding_key"),
    clustered_by=(),
    description="One security, with the latest attributes that any admitted lot stated.",
    meanings={
        **_SECURITY_COLUMN_DESCRIPTIONS,
        "holding_name": "What the page calls it: product type, debtor, fund name, title or ticker.",
        "isin_code": "The international securities number.",
        "issuer_cnpj": "The tax id of the issuer.",
        "debtor_cnpj": "The tax id of a credit bond's debtor.",
        "debtor_name": "The name of a credit bond's debtor.",
        "fund_cnpj": "The tax id of a fund.",
        "ticker": "The exchange symbol of an equity.",
        "investment_type": "The kind of bond, such as CDB or DEBENTURES.",
        "indexer": "The index that a bond's return follows.",
        "pre_fixed_rate": "The fixed part of a bond's rate.",
        "post_fixed_indexer_percentage": "The share of the index that a bond pays.",
        "issue_date": "When a bond was issued.",
        "due_date": "When a bond falls due.",
        "purchase_date": "The purchase date on the latest lot of anybody, not a given customer's.",
    },
)

PUBLISHED = (FCT_HOLDINGS, FCT_MOVEMENTS, DIM_HOLDING)

# Version 2 of the holdings table also records the source of each quantity.
FCT_HOLDINGS_V2 = replace(
    FCT_HOLDINGS,
    columns={**FCT_HOLDINGS.columns, "quantity_source": "string"},
    not_null=(*FCT_HOLDINGS.not_null, "quantity_source"),
    meanings={
        **FCT_HOLDINGS.meanings,
        "quantity_source": "Which witness gave the quantity.",
    },
    schema_version=2,
)
