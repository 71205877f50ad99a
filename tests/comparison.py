"""Compare Spark and DuckDB results on the same tables by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.crosscheck import expand_sql

SHOP_TABLES = (
    "cart_events",
    "cart_feed",
    "cart_file_lines",
    "cart_changes",
    "cart_archive",
    "order_export",
    "quarantine_backlog",
    "quarantine_fixes",
    "privacy_requests",
    "backlog_context",
    "stored_events",
    "stored_metrics",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``. The query may use the shared tables and expressions."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(expand_sql(query)))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def normalize_table(table: pa.Table) -> pa.Table:
    """Convert timestamps to naive UTC and strip engine-specific type details."""
    return pa.table(
        {
            field.name: table[field.name].cast(_normalize_type(field.type))
            for field in table.schema
        }
    )


def sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in normalize_table(table).columns))
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        normalize_table(actual).schema == normalize_table(expected).schema
    ), f"{normalize_table(actual).schema}\n--\n{normalize_table(expected).schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, query))
