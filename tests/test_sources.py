"""Test that database tables and file lines are read without losing or altering data."""

import sqlite3
from contextlib import closing

import pytest

from cartlake import CART
from cartlake.sources.databases import read_sqlite
from tests.helpers import get_query_plan, rows_of

# The table name simulates a SQL injection attempt.
TABLE_NAME = 'odd "name"; DROP TABLE x --'
QUOTED_TABLE_NAME = '"odd ""name""; DROP TABLE x --"'
EXPECTED_STRING_BY_VALUE = {None: None} | {
    value: str(value) for value in ("", " 007\n", "文" * 9000, 2**63 - 1, 0.1 + 0.2)
}
TWO_COLUMNS = CART.only(["order_id", "session_id"])


def create_database(tmp_path, definition: str, rows=(), extra_sql: str = "") -> str:
    path = str(tmp_path / "a b?#.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE {QUOTED_TABLE_NAME} {definition}")
        connection.executemany(f"INSERT INTO {QUOTED_TABLE_NAME} VALUES (?, ?)", rows)
        connection.execute(extra_sql)
    return path


@pytest.mark.parametrize(
    "definition",
    [
        "(row_id INTEGER PRIMARY KEY, value)",
        "(row_id INTEGER, value)",
        "(row_id PRIMARY KEY, value) WITHOUT ROWID",
    ],
)
def test_sqlite_rows_are_read_exactly_once_and_unchanged(spark, tmp_path, definition):
    ids = [-(2**63), -5, 0, 1, 10**12, 2**63 - 1]
    df = read_sqlite(
        spark,
        create_database(tmp_path, definition, zip(ids, EXPECTED_STRING_BY_VALUE)),
        TABLE_NAME,
    )
    assert sorted(rows_of(df)) == list(zip(ids, EXPECTED_STRING_BY_VALUE.values()))
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("table", [TABLE_NAME, "a_view"])
def test_missing_row_ids_are_assigned_in_storage_order(spark, tmp_path, table):
    rows = [(letter, None) for letter in "zyxwvutsr"]
    path = create_database(
        tmp_path,
        '("a.b", other)',
        rows,
        f"CREATE VIEW a_view AS SELECT * FROM {QUOTED_TABLE_NAME}",
    )
    df = read_sqlite(spark, path, table)
    assert df.columns == ["row_id", "a.b", "other"]
    assert rows_of(df) == [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


@pytest.mark.parametrize(
    "definition",
    ["(row_id INTEGER PRIMARY KEY, value)", "(row_id, value)", "(other, value)"],
)
@pytest.mark.parametrize("table", [TABLE_NAME, "a_view"])
def test_filter_and_projection_are_pushed_down_to_database(
    spark, tmp_path, definition, table
):
    path = create_database(
        tmp_path,
        definition,
        enumerate("abcdefghi", 1),
        f"CREATE VIEW a_view AS SELECT * FROM {QUOTED_TABLE_NAME}",
    )
    df = read_sqlite(spark, path, table, columns=["value", "absent"], after=6)
    assert rows_of(df) == [
        (7, "g"),
        (8, "h"),
        (9, "i"),
    ] and "Filter" not in get_query_plan(df)
    assert read_sqlite(spark, path, table, after=9).isEmpty()


def test_empty_table_returns_no_rows_and_missing_source_raises(spark, tmp_path):
    path = create_database(tmp_path, "(row_id, value)")
    assert read_sqlite(spark, path, TABLE_NAME).isEmpty()
    for invalid_args in ((path, "absent"), (str(tmp_path / "absent.db"), TABLE_NAME)):
        with pytest.raises(sqlite3.Error):
            read_sqlite(spark, *invalid_args)
    assert not (tmp_path / "absent.db").exists()
