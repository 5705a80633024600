"""Helpers for comparing Spark results with each other and with the SQL specifications."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from lotbook.plans.holdings import cast_derived_measures_to_float
from lotbook.sources.feeds import SCHEMAS
from lotbook.sqlspec import SqlSpecs
from lotbook.warehouse.layout import DIMENSION, HOLDINGS, MOVEMENTS

SPECS = SqlSpecs()

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "VARCHAR[]": "array<string>"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_spec(name, data_dir, specs=SPECS):
    """Run the SQL specification ``name`` on ``data_dir`` and return the DuckDB relation."""
    return connect_duckdb(data_dir).sql(specs.statement(name))


def _row_multiset(rows):
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def _rows_approx_equal(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual = _row_multiset(actual)
    expected = _row_multiset(expected)
    missing = list((expected - actual).elements())
    unexpected = []
    for row in (actual - expected).elements():
        approx_match = next(
            (other for other in missing if _rows_approx_equal(row, other)), None
        )
        if approx_match is None:
            unexpected.append(row)
        else:
            missing.remove(approx_match)
    assert not (missing or unexpected), (
        f"{len(missing)} rows missing, such as {sorted(missing, key=str)[:2]}; "
        f"{len(unexpected)} rows too many, such as {sorted(unexpected, key=str)[:2]}"
    )


def assert_same_frames(actual, expected):
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_spec(result, name, data_dir, specs=SPECS):
    """Assert that a DataFrame has the columns, types and rows of the specification ``name``."""
    expected = run_spec(name, data_dir, specs)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_published_matches_spec(warehouse, data_dir):
    """Assert that the three published tables match a single full build of ``data_dir``."""
    assert_matches_spec(
        cast_derived_measures_to_float(warehouse.read(HOLDINGS)), HOLDINGS, data_dir
    )
    assert_matches_spec(warehouse.read(MOVEMENTS), MOVEMENTS, data_dir)
    assert_matches_spec(warehouse.read(DIMENSION), DIMENSION, data_dir)


def collect_by_key(key, df, *columns):
    """Collect a dict mapping ``key`` to the values of ``columns`` (a scalar for one column)."""
    key_columns = key.split()

    def get_values(row, names):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = df.collect()
    values_by_key = {
        get_values(row, key_columns): get_values(row, columns) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key
