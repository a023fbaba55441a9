"""Helpers for comparing Spark and DuckDB results, ignoring row and column order."""

from __future__ import annotations

import json
import math

import duckdb
from pyspark.sql import DataFrame

from tomescope.plans.definitions import build_reference_sql
from tomescope.sources.tables import ALL_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def run_sql(statement: str, data_dir: str) -> tuple[list[dict], dict[str, str]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its rows and Spark column types."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{table.path(data_dir)}'"
            )
        relation = connection.sql(statement)
        dtypes = {
            name: SPARK_TYPES[str(duckdb_type)]
            for name, duckdb_type in zip(relation.columns, relation.types)
        }
        return [dict(zip(dtypes, row)) for row in relation.fetchall()], dtypes


def reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql(build_reference_sql(name), data_dir)[0]


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _normalize_value(column: str, value):
    """Canonicalize the JSON in `localized_aspects` so that formatting and key order are ignored."""
    if column == "localized_aspects" and value:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            pass
    return value


def _normalize_and_sort(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [value for _, value in sorted(row.items())]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6e}" for value in values if isinstance(value, float)
        ]

    return sorted(
        (
            {name: _normalize_value(name, value) for name, value in row.items()}
            for row in rows
        ),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        _normalize_and_sort(actual), _normalize_and_sort(expected)
    ):
        assert row.keys() == expected_row.keys()
        diff = {
            name: (row[name], value)
            for name, value in expected_row.items()
            if not _values_equal(row[name], value)
        }
        assert not diff, f"(got, wanted) {diff} in {expected_row}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    expected_rows, expected_dtypes = run_sql(statement, data_dir)
    assert dict(result_df.dtypes) == expected_dtypes
    assert_same_rows(records(result_df), expected_rows)
