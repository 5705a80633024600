"""The security dimension: attributes of each security, derived from lots across all accounts."""

from pyspark.sql import DataFrame

from lotbook.domain import grains
from lotbook.domain.families import DISPLAY_NAME_EXPRS, case_by_family
from lotbook.operators.groups import aggregate_by
from lotbook.operators.latest import latest_timestamped_value
from lotbook.plans.admission import filter_admitted

ATTRIBUTES = (
    "holding_name",
    "isin_code",
    "issuer_cnpj",
    "debtor_cnpj",
    "debtor_name",
    "fund_cnpj",
    "ticker",
    "investment_type",
    "indexer",
    "pre_fixed_rate",
    "post_fixed_indexer_percentage",
    "issue_date",
    "due_date",
    "purchase_date",
)


def extract_security_attributes(lots: DataFrame) -> DataFrame:
    """Select the security key, attributes and snapshot timestamp of each admitted lot."""
    admitted_lots = filter_admitted(lots).selectExpr(
        "*",
        f"{case_by_family(DISPLAY_NAME_EXPRS)} AS holding_name",
        "product_type AS investment_type",
    )
    return admitted_lots.select(*grains.SECURITY, *ATTRIBUTES, "snapshot_created_at")


def get_latest_attributes(security_attributes: DataFrame) -> DataFrame:
    """Return the ``latest_timestamped_value`` of each extracted attribute, one row per security.

    Nearly all lots of a security have identical attributes, so they are deduplicated first.
    """
    deduplicated = aggregate_by(
        security_attributes,
        [*grains.SECURITY, *ATTRIBUTES],
        last_seen="max(snapshot_created_at)",
    )
    return aggregate_by(
        deduplicated,
        grains.SECURITY,
        **{name: latest_timestamped_value(name, "last_seen") for name in ATTRIBUTES},
    )


def dated_attributes(lots: DataFrame) -> DataFrame:
    """Return the latest timestamped attributes of each security in the admitted lots."""
    return get_latest_attributes(extract_security_attributes(lots))


def merge_attributes(timestamped_attributes: DataFrame) -> DataFrame:
    """Merge ``dated_attributes`` rows into one per security, keeping the latest values."""
    return aggregate_by(
        timestamped_attributes,
        grains.SECURITY,
        **{name: f"max({name})" for name in ATTRIBUTES},
    )


def drop_attribute_timestamps(timestamped_attributes: DataFrame) -> DataFrame:
    """Convert ``dated_attributes`` rows to ``dim_holding`` rows by dropping the timestamps."""
    return timestamped_attributes.selectExpr(
        *grains.SECURITY, *(f"{name}.value AS {name}" for name in ATTRIBUTES)
    )


def security_dimension(lots: DataFrame) -> DataFrame:
    """Build the ``dim_holding`` table.

    Each attribute takes its latest non-null value, so a sync that omits a field does not erase it.
    """
    return drop_attribute_timestamps(dated_attributes(lots))
