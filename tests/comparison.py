"""Helpers for comparing Spark query results against DuckDB."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from serieslake.sources.inputs import ALL_INPUTS

# Columns rounded to two decimals, where floating-point error in a mean can flip a rounding tie.
_TWO_DECIMAL_COLUMNS = {"mom_pct", "yoy_pct", "old_mom_pct", "new_mom_pct"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_INPUTS:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_size_estimate_bits(df: DataFrame) -> int:
    """Return the bit length of the optimizer's ``sizeInBytes`` estimate for ``df``."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ).bit_length()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    assert_same_tables(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sorted(actual)
    expected = _sorted(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
        mismatches = [
            (i, left, right)
            for i, (left, right) in pairs
            if not _values_equal(left, right)
        ]
        for i, left, right in mismatches:
            context = (
                name,
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )
            assert name in _TWO_DECIMAL_COLUMNS and None not in (left, right), context
            assert math.isclose(abs(left - right), 0.01, rel_tol=1e-3), context
        assert (
            len(mismatches) <= 1 + actual.num_rows // 200
        ), "too many differences to be ties"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
