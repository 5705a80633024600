"""Declarative data quality checks: row conditions, unique keys and column types."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from lotbook.functions.sql import string_literal
from lotbook.operators.groups import constant_rows, aggregate_by
from lotbook.operators.owners import apply_per_owner


class SchemaMismatchError(ValueError):
    """Raised when the columns to be written do not match the declared schema."""


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails in strict mode."""


def not_null(columns: Sequence[str]) -> dict[str, str]:
    """Build a row-level not-null check for each column."""
    return {f"not_null:{column}": f"{column} IS NULL" for column in columns}


def diff_schemas(actual: Mapping[str, str], declared: Mapping[str, str]) -> list[str]:
    """Return one message per column that is missing, undeclared or of the wrong type."""
    return [
        f"{column}: found {actual.get(column, 'nothing')}, "
        f"declared {declared.get(column, 'nothing')}"
        for column in {**declared, **actual}
        if actual.get(column) != declared.get(column)
    ]


def validate_schema(
    dataset_name: str, actual: Mapping[str, str], declared: Mapping[str, str]
) -> None:
    """Raise ``SchemaMismatchError`` if the column names or types differ from the declared schema."""
    if differences := diff_schemas(actual, declared):
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(differences)}")


def run_checks(
    df: DataFrame,
    unique: tuple[str, Sequence[str]],
    failing: Mapping[str, str] | None = None,
    known: Mapping[str, int] | None = None,
    per: Mapping[str, Sequence[str]] | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Evaluate all checks for a table in a single scan and return one report row per check.

    ``unique`` is the name and key columns of the uniqueness check, which counts keys that occur
    more than once and treats null as a value. ``failing`` maps check names to SQL predicates that
    match failing rows; a null result passes. ``known`` adds checks with precomputed failure counts.
    ``per`` maps the report's grouping columns to the values that must always appear in it.
    Set ``owner`` to the key column the data is clustered by to reduce the shuffle size.
    """
    unique_check, key_columns = unique
    conditions = {
        f"_failed_{i}": item for i, item in enumerate((failing or {}).items())
    }
    per = per or {}
    group_columns = list(dict.fromkeys([*per, *key_columns]))
    flagged = df.selectExpr(
        *group_columns,
        *(f"{condition} AS {column}" for column, (_, condition) in conditions.items()),
    )

    def count_by_key(subset: DataFrame) -> DataFrame:
        failures = {column: f"count_if({column})" for column in conditions}
        return aggregate_by(subset, group_columns, _copies="count(*)", **failures)

    if owner:
        key_counts = apply_per_owner(
            flagged, [owner], count_by_key, order=[*key_columns, *per]
        )
    else:
        key_counts = count_by_key(flagged)
    if per:
        types = dict.fromkeys(per, "STRING")
        expected_groups = constant_rows(
            df.sparkSession, product(*per.values()), **types
        )
        key_counts = key_counts.unionByName(expected_groups, allowMissingColumns=True)
    totals = aggregate_by(
        key_counts,
        list(per),
        rows_checked="coalesce(sum(_copies), 0)",
        _repeated="count_if(_copies > 1)",
        **{column: f"coalesce(sum({column}), 0)" for column in conditions},
    )
    failure_counts = {
        **{name: f"{count}L" for name, count in (known or {}).items()},
        unique_check: "_repeated",
        **{name: column for column, (name, _) in conditions.items()},
    }
    stack_args = ", ".join(
        f"{string_literal(name)}, {count}" for name, count in failure_counts.items()
    )
    return totals.selectExpr(
        *per,
        f"stack({len(failure_counts)}, {stack_args}) AS (check_name, failures)",
        "rows_checked",
    ).selectExpr("*", "IF(failures > 0, 'error', 'pass') AS status")


def enforce_quality_gate(gate_name: str, report: DataFrame) -> None:
    """Raise ``QualityGateError`` if the report (one row per declared check) contains an error."""
    errors = report.filter("status = 'error'").drop("status").collect()
    if errors:
        lines = sorted(
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in errors
        )
        raise QualityGateError(
            "\n".join([f"{gate_name} failed {len(errors)} checks:", *lines])
        )
