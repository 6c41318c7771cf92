"""Helpers for comparing results as multisets of plain tuples."""

import math
import re
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result):
    """Return the rows of a DataFrame, an Arrow table or an iterable as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _rows_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@cache
def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the input tables and return its rows."""
    return connect_duckdb(data_dir).execute(query).fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).execute(query)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _rows_match(actual, expected):
    return actual == expected or (
        len(actual) == len(expected) and all(map(_values_match, actual, expected))
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def measure_max_shuffle_rows(df, capsys):
    """Execute a DataFrame and return the row count of its largest shuffle."""
    df.collect()
    df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*?rowCount=([^)]+)\)",
        capsys.readouterr().out,
    )
    return max(map(float, row_counts))
