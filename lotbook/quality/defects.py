"""Warning-level checks on unrepaired payloads, with a defect ledger and summary reports.

All checks for a feed are evaluated in a single scan with no shuffle, so they run unchanged on
streaming DataFrames.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotbook.domain.families import (
    BANK,
    CREDIT,
    FUNDS,
    TREASURE,
    VARIABLE,
    in_families,
    case_by_family,
)
from lotbook.domain.fields import BALANCES, DETAIL, FIELDS, TRANSACTION
from lotbook.functions.parsing import is_full_match
from lotbook.functions.repairs import (
    CNPJ_PATTERN,
    EPOCH_DATE,
    ISIN_PATTERN,
    MINIMUM_DATE,
)
from lotbook.functions.sql import case_by, labels_where, is_in
from lotbook.operators.groups import aggregate_by
from lotbook.operators.latest import top_n_per_group
from lotbook.plans.admission import GROSS_MISMATCH, NET_ABOVE_GROSS
from lotbook.operators.owners import apply_per_owner
from lotbook.plans.staging import (
    select_position_records,
    parse_positions,
    select_transaction_records,
    parse_delivery_records,
)
from lotbook.sources.feeds import Feeds

RECORD_TYPE_KEY = ("product_family", "record_kind")
DEFECT_KEY = (*RECORD_TYPE_KEY, "check_name", "field")

_RECORD_COLUMNS = (
    "snapshot_id",
    "investment_id",
    "ingested_at",
    "institution_id",
    "institution_name",
    "transaction_id",
)


@dataclass(frozen=True)
class ValidationRule:
    """A field-level check for records of ``kind``; ``failing`` is the SQL failure predicate."""

    kind: str
    check: str
    field: str
    failing: str
    also_reads: Sequence[str] = ()


def _build_catalogue_rules() -> Iterator[ValidationRule]:
    """Yield the ``required`` and ``enum`` rules declared in the field catalogue."""
    for kind, fields in FIELDS.items():
        for field in fields:
            if field.required_in:
                is_missing = (
                    f"{in_families(field.required_in)} AND {field.name} IS NULL"
                )
                yield ValidationRule(kind, "required", field.name, is_missing)
            if field.allowed:
                enum_predicates = {
                    family: is_in(field.name, values)
                    for family, values in field.allowed.items()
                }
                yield ValidationRule(
                    kind, "enum", field.name, f"NOT {case_by_family(enum_predicates)}"
                )


def _build_format_rule(
    check: str, field: str, pattern: str, families: Sequence[str]
) -> ValidationRule:
    is_malformed = f"{in_families(families)} AND NOT {is_full_match(field, pattern)}"
    return ValidationRule(DETAIL, check, field, is_malformed)


RULES = (
    *_build_catalogue_rules(),
    _build_format_rule("cnpj_form", "issuer_cnpj", CNPJ_PATTERN, [BANK, VARIABLE]),
    _build_format_rule("cnpj_form", "debtor_cnpj", CNPJ_PATTERN, [CREDIT]),
    _build_format_rule("cnpj_form", "fund_cnpj", CNPJ_PATTERN, [FUNDS]),
    _build_format_rule("isin_form", "isin_code", ISIN_PATTERN, [TREASURE, VARIABLE]),
    ValidationRule(
        DETAIL, "placeholder_date", "purchase_date", f"purchase_date = {MINIMUM_DATE}"
    ),
    ValidationRule(
        TRANSACTION,
        "placeholder_date",
        "transaction_date",
        f"transaction_date = {EPOCH_DATE}",
    ),
    ValidationRule(
        DETAIL,
        "before_issue",
        "purchase_date",
        f"purchase_date <> {MINIMUM_DATE} AND purchase_date < issue_date",
        ["issue_date"],
    ),
    ValidationRule(
        DETAIL, "after_due", "issue_date", "issue_date > due_date", ["due_date"]
    ),
    ValidationRule(
        DETAIL, "after_due", "purchase_date", "purchase_date > due_date", ["due_date"]
    ),
    ValidationRule(
        BALANCES, "net_above_gross", "net_amount", NET_ABOVE_GROSS, ["gross_amount"]
    ),
    ValidationRule(
        BALANCES,
        "gross_mismatch",
        "gross_amount",
        GROSS_MISMATCH,
        ["quantity", "price", "price_factor"],
    ),
)


def get_rules_for_checks(*checks: str) -> list[ValidationRule]:
    """Return the rules for the given check names."""
    return [rule for rule in RULES if rule.check in checks]


def get_required_columns(rules: Sequence[ValidationRule], kind: str) -> list[str]:
    """Return the payload columns needed to evaluate the rules for one record kind."""
    names = (name for r in rules if r.kind == kind for name in (r.field, *r.also_reads))
    return list(dict.fromkeys(names))


def _apply_rules(
    records: DataFrame, rules: Sequence[ValidationRule], keep_clean: bool
) -> DataFrame:
    failure_labels_expr = case_by(
        "record_kind",
        {
            kind: labels_where(
                {f"{r.check}:{r.field}": r.failing for r in rules if r.kind == kind}
            )
            for kind in dict.fromkeys(rule.kind for rule in rules)
        },
    )
    generator = "posexplode_outer" if keep_clean else "posexplode"
    value_exprs = {rule.field: f"string({rule.field})" for rule in rules}
    return (
        records.selectExpr(
            "*", f"{generator}({failure_labels_expr}) AS (ordinal, label)"
        )
        .selectExpr(
            "*",
            "substring_index(label, ':', 1) AS check_name",
            "substring_index(label, ':', -1) AS field",
        )
        .selectExpr(
            *DEFECT_KEY,
            *_RECORD_COLUMNS,
            "snapshot_created_at",
            "ordinal",
            f"{case_by('field', value_exprs)} AS value",
        )
    )


def _apply_position_rules(
    staged: DataFrame, rules: Sequence[ValidationRule], keep_clean: bool
) -> DataFrame:
    fields = (f"{kind}.*" for kind in (DETAIL, BALANCES) if kind in staged.columns)
    records = staged.selectExpr("*", *fields, "string(NULL) AS transaction_id")
    return _apply_rules(
        records, [rule for rule in rules if rule.kind != TRANSACTION], keep_clean
    )


def _apply_delivery_rules(
    staged: DataFrame, rules: Sequence[ValidationRule], keep_clean: bool
) -> DataFrame:
    return _apply_rules(
        staged, [rule for rule in rules if rule.kind == TRANSACTION], keep_clean
    )


def find_position_failures(
    raw_positions: DataFrame,
    rules: Sequence[ValidationRule] = RULES,
    keep_clean: bool = False,
) -> DataFrame:
    """Return one row per position record and failed rule, with the invalid ``value``.

    ``ordinal`` is the zero-based index of the failure within its record. With ``keep_clean``,
    a record that passes every rule produces one row with a null ``check_name``.
    """
    staged = parse_positions(
        raw_positions,
        get_required_columns(rules, DETAIL),
        get_required_columns(rules, BALANCES),
    )
    return _apply_position_rules(staged, rules, keep_clean)


def find_transaction_failures(
    raw_transactions: DataFrame,
    rules: Sequence[ValidationRule] = RULES,
    keep_clean: bool = False,
) -> DataFrame:
    """Return one row per transaction record and failed rule; see ``find_position_failures``."""
    columns = ["transaction_id", *get_required_columns(rules, TRANSACTION)]
    staged = parse_delivery_records(
        select_transaction_records(raw_transactions), columns
    )
    return _apply_delivery_rules(staged, rules, keep_clean)


def _find_feed_failures(
    feeds: Feeds, rules: Sequence[ValidationRule], keep_clean: bool = False
) -> DataFrame:
    return find_position_failures(feeds.positions, rules, keep_clean).unionByName(
        find_transaction_failures(feeds.transactions, rules, keep_clean)
    )


def build_defect_ledger(feeds: Feeds) -> DataFrame:
    """Build the defect audit ledger, with one row per record, failed check and field."""
    return _find_feed_failures(feeds, RULES).selectExpr(*DEFECT_KEY, *_RECORD_COLUMNS)


def build_defect_ledger_from_typed(
    positions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Build the defect ledger from records with the ``get_required_columns`` fields already parsed."""
    failures = _apply_position_rules(positions, RULES, keep_clean=False).unionByName(
        _apply_delivery_rules(deliveries, RULES, keep_clean=False)
    )
    return failures.selectExpr(*DEFECT_KEY, *_RECORD_COLUMNS)


def compute_failure_rates(feeds: Feeds) -> DataFrame:
    """Compute the failure rate of each failing check and field, by family and record kind."""
    counts = aggregate_by(
        _find_feed_failures(feeds, RULES, keep_clean=True),
        DEFECT_KEY,
        failures="count(*)",
        first_rows="count_if(ordinal IS NULL OR ordinal = 0)",
    )
    return (
        counts.selectExpr(
            *DEFECT_KEY,
            "failures",
            f"sum(first_rows) OVER (PARTITION BY {', '.join(RECORD_TYPE_KEY)}) AS records",
        )
        .filter("check_name IS NOT NULL")
        .selectExpr(
            "*", "CAST(100.0 * failures / records AS DECIMAL(5, 2)) AS failure_pct"
        )
    )


def attribute_defects_to_institutions(defect_ledger: DataFrame) -> DataFrame:
    """Count occurrences of each defect in the ledger by source institution."""
    institution_counts = aggregate_by(
        defect_ledger,
        [*DEFECT_KEY, "institution_name"],
        n="count(*)",
        investment_count="count(DISTINCT investment_id)",
    )
    num_institutions_expr = (
        f"count(institution_name) OVER (PARTITION BY {', '.join(DEFECT_KEY)})"
    )
    return institution_counts.selectExpr(
        "*", f"{num_institutions_expr} AS institutions_involved"
    )


def count_invalid_enum_values(feeds: Feeds) -> DataFrame:
    """Count occurrences of each value outside its field's allowed values."""
    failures = _find_feed_failures(feeds, get_rules_for_checks("enum"))
    return aggregate_by(
        failures, [*RECORD_TYPE_KEY, "field", "value AS illegal_value"], n="count(*)"
    )


def get_top_malformed_values(raw_positions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most frequent malformed values per family and identifier or date field."""
    rules = get_rules_for_checks("cnpj_form", "isin_form", "placeholder_date")
    details = raw_positions.filter(f"payload_kind = '{DETAIL}'")
    group_keys = ["product_family", "field"]
    value_counts = aggregate_by(
        find_position_failures(details, rules),
        [*group_keys, "value AS bad_value"],
        n="count(*)",
    )
    return top_n_per_group(
        value_counts, group_keys, ["n DESC", "bad_value"], top_n
    ).selectExpr(*group_keys, "bigint(place) AS place", "bad_value", "n")


def with_payload_digest(positions: DataFrame) -> DataFrame:
    """Add ``payload_digest``, a SHA-256 hash used to compare position payloads."""
    return positions.selectExpr("*", "unhex(sha2(payload_json, 256)) AS payload_digest")


def find_feed_redeliveries(raw_positions: DataFrame) -> DataFrame:
    """Find redelivered lots in a raw positions feed; see ``find_redelivered_lots``."""
    return find_redelivered_lots(
        with_payload_digest(select_position_records(raw_positions))
    )


def find_redelivered_lots(records: DataFrame) -> DataFrame:
    """Find lots with more than one delivery of the same payload kind within a sync.

    Rows with the same key and ingestion time are duplicates and are aggregated first. Payloads
    are compared by SHA-256 digest, so the payloads themselves are never shuffled.
    """
    return apply_per_owner(
        records, ["snapshot_id"], _aggregate_redeliveries, order=["investment_id"]
    )


def _aggregate_redeliveries(records: DataFrame) -> DataFrame:
    group_keys = [*RECORD_TYPE_KEY, "snapshot_id", "investment_id"]
    arrivals = aggregate_by(
        records,
        ["ingested_at", *group_keys],
        copies="count(*)",
        payload="max(payload_digest)",
    )
    return aggregate_by(
        arrivals,
        group_keys,
        n_records="sum(copies)",
        n_arrivals="count(*)",
        n_payloads="count(DISTINCT payload)",
        first_ingested_at="min(ingested_at)",
        last_ingested_at="max(ingested_at)",
    ).filter("n_records > 1")
