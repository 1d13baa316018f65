"""Helpers for comparing Spark results with DuckDB and collecting them as Python objects."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from specimenflow.sources.schemas import REQUIRED_COLUMNS


def create_df(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from tuples and a space-separated string of column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_equals_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(folder, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _count_arrow_rows(actual)
    expected_rows = _count_arrow_rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def count_rows(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row, keyed by its tuple of values."""
    return _count_arrow_rows(df.toArrow())


def records(source: DataFrame | pa.Table) -> list[SimpleNamespace]:
    table = source.toArrow() if isinstance(source, DataFrame) else source
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def read_table_records(folder: str, table: str) -> list[SimpleNamespace]:
    return records(pq.read_table(f"{folder}/{table}.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def read_csv_parts(location: str) -> list[list[list[str]]]:
    """Return the records of each output part file, parsed with Python's ``csv`` module."""
    parts = sorted(to_local_path(location).glob("part-*"))
    return [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in parts
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _count_arrow_rows(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_floating(column.type):
            return [
                None if value is None else round(value, 9)
                for value in column.to_pylist()
            ]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))
