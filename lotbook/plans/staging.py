"""Stage raw text rows as typed records. Invalid values are not repaired and never fail a job.

JSON parsing dominates the cost of reading a feed, so each function extracts only the requested
columns and parses each payload exactly once.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.domain.families import (
    FAMILIES,
    raw_in_families,
    in_families,
    case_by_family,
)
from lotbook.domain.fields import (
    BALANCES,
    DETAIL,
    FIELDS,
    TRANSACTION,
    Field,
    get_fields,
)
from lotbook.functions.parsing import (
    as_envelope_timestamp,
    parse_json_values,
    single_value_or_null,
)
from lotbook.functions.sql import is_in, struct_of
from lotbook.sources.feeds import Feeds

ENVELOPE_TIME_COLUMNS = ("snapshot_created_at", "ingested_at")

ENVELOPE_COLUMNS = (
    "snapshot_id",
    "investment_id",
    "snapshot_created_at",
    "institution_id",
    "institution_name",
    "party_id",
    "account_id",
    "connection_id",
    "ingested_at",
)

# Optional session config for parsing parallelism when Spark cannot split the input, e.g. a file with
# one row group or a micro-batch of a few files. If unset, payloads are parsed without repartitioning.
PARSE_TASKS_SETTING = "spark.lotbook.parseTasks"

_FAMILY_EXPR = "lower(investment_type) AS product_family"


def _repartition_for_parsing(records: DataFrame) -> DataFrame:
    num_partitions = records.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    lot_hash = F.xxhash64("snapshot_id", "investment_id")
    return (
        records.repartition(int(num_partitions), lot_hash)
        if num_partitions
        else records
    )


def parse_envelope_timestamps(raw_records: DataFrame) -> DataFrame:
    """Parse both envelope time columns as timestamps; unparseable values become null."""
    return raw_records.withColumns(
        {
            column: F.expr(as_envelope_timestamp(column))
            for column in ENVELOPE_TIME_COLUMNS
        }
    )


def position_envelopes(raw_positions: DataFrame) -> DataFrame:
    """Return position rows of a known family and kind, including those with invalid timestamps."""
    is_known_type = (
        f"{raw_in_families(FAMILIES)} AND {is_in('payload_kind', (DETAIL, BALANCES))}"
    )
    return parse_envelope_timestamps(raw_positions.filter(is_known_type)).selectExpr(
        _FAMILY_EXPR, *ENVELOPE_COLUMNS, "payload_kind AS record_kind", "payload_json"
    )


def transaction_envelopes(raw_transactions: DataFrame) -> DataFrame:
    """Return transaction rows of a known family, including those with invalid timestamps."""
    return parse_envelope_timestamps(
        raw_transactions.filter(raw_in_families(FAMILIES))
    ).selectExpr(
        _FAMILY_EXPR,
        *ENVELOPE_COLUMNS,
        "payload_source",
        f"'{TRANSACTION}' AS record_kind",
        "transaction_json",
    )


def with_both_times(rows: DataFrame) -> DataFrame:
    """Filter to rows where both envelope timestamps are non-null."""
    return rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in ENVELOPE_TIME_COLUMNS)
    )


def select_position_records(raw_positions: DataFrame) -> DataFrame:
    """Return position envelopes with valid timestamps, leaving their payloads unparsed."""
    return with_both_times(position_envelopes(raw_positions))


def select_transaction_records(raw_transactions: DataFrame) -> DataFrame:
    """Return transaction envelopes with valid timestamps, leaving their payloads unparsed."""
    return with_both_times(transaction_envelopes(raw_transactions))


def _build_string_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema with a string field at each dotted path."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    field_definitions = (
        f"`{name}`: {_build_string_schema(subpaths) if subpaths else 'STRING'}"
        for name, subpaths in subpaths_by_field.items()
    )
    return f"STRUCT<{', '.join(field_definitions)}>"


def _parse_payload(records: DataFrame, kind: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the JSON into a ``payload`` struct holding the raw string values for ``fields``."""
    json_column, path_prefix = (
        ("transaction_json", "") if kind == TRANSACTION else ("payload_json", "data.")
    )
    paths = (
        path_prefix + source.path
        for field in fields
        for source in field.sources.values()
    )
    parse_expr = parse_json_values(json_column, _build_string_schema(paths))
    # Predicate pushdown through a projection would re-parse the JSON for each filtered field.
    # Wrapping the expression in a generator blocks the pushdown.
    return records.selectExpr(
        "*", f"explode(array({parse_expr})) AS parsed"
    ).selectExpr(
        *records.columns,
        f"{single_value_or_null('parsed')}{'.data' if path_prefix else ''} AS payload",
    )


def _typed_field_sql(field: Field) -> str:
    """Return SQL that extracts ``field`` from ``payload`` using the path for the row's family."""
    family_exprs = {
        family: parser(f"payload.{path}")
        for family, (path, parser) in field.sources.items()
    }
    same_for_all_families = (
        len(family_exprs) == len(FAMILIES) and len(set(family_exprs.values())) == 1
    )
    return f"{family_exprs[FAMILIES[0]] if same_for_all_families else case_by_family(family_exprs)} AS {field.name}"


def with_payload_fields(
    records: DataFrame, kind: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add the typed payload ``columns`` (all by default) to records of one kind."""
    fields = get_fields(kind, columns)
    return _parse_payload(records, kind, fields).selectExpr(
        *records.columns, *map(_typed_field_sql, fields)
    )


def _stage_kind(
    raw_positions: DataFrame, kind: str, columns: Sequence[str] | None
) -> DataFrame:
    records = _repartition_for_parsing(
        select_position_records(raw_positions).filter(f"record_kind = '{kind}'")
    )
    return with_payload_fields(records, kind, columns).drop(
        "record_kind", "payload_json"
    )


def parse_details(
    raw_positions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``detail`` payload (instrument attributes) into a typed row."""
    return _stage_kind(raw_positions, DETAIL, columns)


def parse_balances(
    raw_positions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``balances`` payload (lot valuation) into a typed row."""
    return _stage_kind(raw_positions, BALANCES, columns)


def parse_transactions(
    raw_transactions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each transaction delivery into a typed row."""
    parsed_deliveries = parse_delivery_records(
        select_transaction_records(raw_transactions), columns
    )
    return parsed_deliveries.drop("record_kind", "transaction_json")


def parse_delivery_records(
    records: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add the typed payload ``columns`` to unparsed transaction records from the feed."""
    return with_payload_fields(_repartition_for_parsing(records), TRANSACTION, columns)


def parse_position_records(
    records: DataFrame,
    detail_columns: Sequence[str] | None = None,
    balance_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the JSON payload with typed columns for position records of both kinds.

    The columns are nested in ``detail`` and ``balances`` structs, each of which is null for
    records of the other kind. A struct is omitted if none of its columns are requested.
    """
    fields_by_kind = {
        DETAIL: get_fields(DETAIL, detail_columns),
        BALANCES: get_fields(BALANCES, balance_columns),
    }
    struct_exprs = (
        f"IF(record_kind = '{kind}', {struct_of(map(_typed_field_sql, fields))}, NULL) AS {kind}"
        for kind, fields in fields_by_kind.items()
        if fields
    )
    parsed = _parse_payload(
        _repartition_for_parsing(records),
        DETAIL,
        fields_by_kind[DETAIL] + fields_by_kind[BALANCES],
    )
    return parsed.selectExpr(*records.columns, *struct_exprs).drop("payload_json")


def parse_positions(
    raw_positions: DataFrame,
    detail_columns: Sequence[str] | None = None,
    balance_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``parse_position_records`` to a raw feed's valid envelopes in a single scan."""
    return parse_position_records(
        select_position_records(raw_positions), detail_columns, balance_columns
    )


def build_family_datasets(feeds: Feeds) -> dict[tuple[str, str], DataFrame]:
    """Build one staging dataset per family and record kind, with only that family's fields."""
    staged_by_kind = {
        DETAIL: parse_details(feeds.positions),
        BALANCES: parse_balances(feeds.positions),
        TRANSACTION: parse_transactions(feeds.transactions),
    }

    def build_dataset(family: str, kind: str) -> DataFrame:
        other_family_columns = (
            field.name for field in FIELDS[kind] if family not in field.sources
        )
        return (
            staged_by_kind[kind]
            .filter(in_families([family]))
            .drop(*other_family_columns)
        )

    return {
        (family, kind): build_dataset(family, kind)
        for family in FAMILIES
        for kind in staged_by_kind
    }
