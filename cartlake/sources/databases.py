"""Parallel table reads from SQLite files and from any database with a JDBC driver.

A table is partitioned into ranges of an integer key. The ranges are counted in parallel and dense ones are split
again, so tasks stay balanced even when the keys are skewed.
"""

import logging
import math
import sqlite3
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import closing
from functools import reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.sources.inline import inline_table

log = logging.getLogger(__name__)

_ROWS_PER_TASK = 1_000_000
_ROWS_PER_FETCH = 10_000


class KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high``, with its row count."""

    low: int
    high: int
    rows: int


def read_sqlite(
    spark: SparkSession,
    database: str,
    table: str,
    row_id: str = "row_id",
    columns: Collection[str] | None = None,
    after: int | None = None,
) -> DataFrame:
    """Read a table or view from a SQLite file, which must be available at the same path on every executor.

    A SQLite column can mix types, so values are read as strings and parsed during validation. Only ``row_id`` is an
    integer; if the table has no such column, it is generated in storage order. A view without it has no key to
    partition on and is read by a single task.

    Args:
        columns: Columns to read. Any that the table lacks are ignored.
        after: Read only rows whose ``row_id`` is greater than this value.

    Raises:
        sqlite3.Error: If the file or the table can't be read.
    """
    uri = f"{Path(database).absolute().as_uri()}?mode=ro"
    source = _quote_identifier(table)
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        all_columns = [
            column[0]
            for column in connection.execute(
                f"SELECT * FROM {source} LIMIT 0"
            ).description
        ]
        id_column = _quote_identifier(row_id) if row_id in all_columns else None
        key = "_rowid_" if _uses_sqlite_rowid(connection, table, row_id) else id_column
        from_where = f"{source} WHERE " + (
            f"{id_column} > {after:d}" if id_column and after is not None else "1"
        )
        bound_queries = (
            f"SELECT min({key}) FROM {from_where if key == id_column else source}",
            f"SELECT max({key}) FROM {source}",
        )
        low, high = [
            connection.execute(query).fetchone()[0] if key else None
            for query in bound_queries
        ]
    data_columns = [
        name
        for name in all_columns
        if name != row_id and (columns is None or name in columns)
    ]
    if skipped_columns := [
        name for name in all_columns if name not in (row_id, *data_columns)
    ]:
        log.warning("Not reading the columns: %s", ", ".join(skipped_columns))

    def get_range_stats(ranges: list[tuple[int, int]]) -> list:
        queries = [
            (
                None,
                f"SELECT count(*), min({key}), max({key}) FROM {from_where} {_range_predicate(key, bounds)}",
            )
            for bounds in ranges
        ]
        return (
            _execute_in_parallel(spark, uri, queries, ["rows", "low", "high"])
            .select(*KeyRange._fields)
            .collect()
        )

    parallelism = spark.sparkContext.defaultParallelism
    skip_rows = max(after or 0, 0)
    if not key:
        splits = [(skip_rows + 1, f"LIMIT -1 OFFSET {skip_rows}")]
    elif not id_column:
        splits = list(
            _iter_range_clauses(
                key,
                compute_balanced_ranges(low, high, parallelism, get_range_stats),
                skip_rows,
            )
        )
    elif low is not None and int(high) - int(low) < parallelism * _ROWS_PER_TASK:
        splits = [
            (None, _range_predicate(key, bounds))
            for bounds in _split_range(int(low), int(high), parallelism)
        ]
    else:
        splits = [
            (None, _range_predicate(key, bounds))
            for bounds in compute_balanced_ranges(
                low, high, parallelism, get_range_stats
            )
        ]
    if (id_column and key == id_column) or not splits:
        splits.append((None, f"AND {key} IS NULL"))
    base_query = f"SELECT {', '.join([id_column or 'NULL', *map(_quote_identifier, data_columns)])} FROM {from_where}"
    return _execute_in_parallel(
        spark,
        uri,
        [(first_id, f"{base_query} {clauses}") for first_id, clauses in splits],
        [row_id, *data_columns],
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    row_id: str = "row_id",
    connections: int = 16,
    after: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a table over parallel JDBC connections, optionally only rows with a ``row_id`` greater than ``after``.

    ``table`` is an unqualified name in the connection's default schema. ``options`` are passed to Spark's JDBC source.
    """
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    source = dialect.quoteIdentifier(table)
    key = dialect.quoteIdentifier(row_id)
    options = {"fetchsize": str(_ROWS_PER_FETCH), **options}

    def query_bounds(extra_aggs: str, condition: str) -> DataFrame:
        statement = f"SELECT min({key}) AS lowest, max({key}) AS highest{extra_aggs} FROM {source} WHERE {condition}"
        return (
            spark.read.format("jdbc")
            .options(url=url, query=statement, **options)
            .load()
        )

    def get_range_stats(ranges: list[tuple[int, int]]) -> list:
        stats_dfs = (
            query_bounds(", count(*) AS total", f"{key} BETWEEN {start} AND {end}")
            for start, end in ranges
        )
        return reduce(DataFrame.union, stats_dfs).coalesce(connections).collect()

    low, high = query_bounds(
        "", "1 = 1" if after is None else f"{key} > {after:d}"
    ).first()
    ranges = compute_balanced_ranges(
        low, high, connections, get_range_stats, rows_per_task=math.inf
    )
    predicates = [f"{key} BETWEEN {start} AND {end}" for start, end, _ in ranges] or [
        "1 = 0"
    ]
    if after is None:
        predicates[0] += f" OR {key} IS NULL"
    return spark.read.jdbc(url, source, predicates=predicates, properties=options)


def compute_balanced_ranges(
    low: int | None,
    high: int | None,
    num_tasks: int,
    get_range_stats: Callable[[list[tuple[int, int]]], Sequence[Sequence]],
    rows_per_task: float = _ROWS_PER_TASK,
) -> list[KeyRange]:
    """Split the keys from ``low`` to ``high`` into ``num_tasks`` ranges with roughly equal row counts.

    More ranges are used if the average would exceed ``rows_per_task``. ``get_range_stats`` returns the minimum key,
    maximum key and row count of each range passed to it.
    """
    if low is None:
        return []
    accepted, pending, total_rows = [], _split_range(int(low), int(high), num_tasks), 0
    while pending:
        range_stats = [
            KeyRange(*map(int, stats)) for stats in get_range_stats(pending) if stats[2]
        ]
        total_rows = sum(stats.rows for stats in (*accepted, *range_stats))
        num_tasks, pending = max(num_tasks, math.ceil(total_rows / rows_per_task)), []
        for stats in range_stats:
            if stats.low < stats.high and stats.rows * num_tasks > 1.25 * total_rows:
                pending += _split_range(
                    stats.low,
                    stats.high,
                    math.ceil(2 * stats.rows * num_tasks / total_rows),
                )
            else:
                accepted.append(stats)
    task_ranges, rows_before = {}, 0
    for stats in sorted(accepted):
        task_id = (rows_before + stats.rows // 2) * num_tasks // total_rows
        start, _, row_count = task_ranges.get(task_id, (stats.low, None, 0))
        task_ranges[task_id], rows_before = (
            KeyRange(start, stats.high, row_count + stats.rows),
            rows_before + stats.rows,
        )
    return list(task_ranges.values())


def _split_range(low: int, high: int, num_splits: int) -> list[tuple[int, int]]:
    boundaries = sorted(
        {
            low + (high + 1 - low) * index // num_splits
            for index in range(num_splits + 1)
        }
    )
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def _range_predicate(key: str, bounds: Sequence[int]) -> str:
    return f"AND {key} BETWEEN {bounds[0]} AND {bounds[1]}"


def _iter_range_clauses(
    key: str, ranges: list[KeyRange], skip_rows: int
) -> Iterator[tuple[int, str]]:
    """Yield each range's starting row number and SQL clauses, skipping the first ``skip_rows`` rows overall."""
    rows_before = 0
    for key_range in ranges:
        if (offset := max(skip_rows - rows_before, 0)) < key_range.rows:
            yield rows_before + offset + 1, f"{_range_predicate(key, key_range)} ORDER BY {key} LIMIT -1 OFFSET {offset}"
        rows_before += key_range.rows


def _uses_sqlite_rowid(connection: sqlite3.Connection, table: str, row_id: str) -> bool:
    """Return whether this is a SQLite rowid table with no primary key that starts with ``row_id``."""
    table_type = connection.execute(
        "SELECT type, wr FROM pragma_table_list(?)", (table,)
    ).fetchone()
    first_pk_column = connection.execute(
        "SELECT name FROM pragma_table_info(?) WHERE pk = 1", (table,)
    ).fetchone()
    return table_type == ("table", 0) and first_pk_column != (row_id,)


def _execute_in_parallel(
    spark: SparkSession,
    uri: str,
    statements: list[tuple[int | None, str]],
    column_names: list[str],
) -> DataFrame:
    """Run each statement in its own task. The first selected column must be an integer; the rest become strings."""
    task_rows = [(task_id, *statement) for task_id, statement in enumerate(statements)]
    tasks_df = inline_table(
        spark, task_rows, "task int, first_id bigint, statement string"
    )
    fields = [f"c{index}" for index in range(len(column_names) - 1)]
    schema = ", ".join(["id bigint", *(f"{field} binary" for field in fields)])
    raw_df = tasks_df.repartitionById(len(statements), "task").mapInArrow(
        _make_scanner(uri, ["id", *fields]), schema
    )
    return raw_df.select("id", *(col(field).cast("string") for field in fields)).toDF(
        *column_names
    )


def _make_scanner(
    uri: str, column_names: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that runs each task's statement and numbers its rows from ``first_id``, if set.

    Values are returned as bytes so that invalid UTF-8 reaches validation instead of failing the scan.
    """

    def to_binary_array(values):
        try:
            return pa.array(values, pa.binary())
        except pa.ArrowTypeError:
            return pa.array(
                [
                    repr(value) if isinstance(value, int | float) else value
                    for value in values
                ],
                pa.binary(),
            )

    def scan(task_batches):
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            connection.text_factory = bytes
            for task in (task for batch in task_batches for task in batch.to_pylist()):
                cursor, next_id = (
                    connection.execute(task["statement"]),
                    task["first_id"],
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    ids, *columns = zip(*rows)
                    if next_id is not None:
                        ids, next_id = range(
                            next_id, next_id + len(rows)
                        ), next_id + len(rows)
                    yield pa.record_batch(
                        [pa.array(ids, pa.int64()), *map(to_binary_array, columns)],
                        names=column_names,
                    )

    return scan


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
