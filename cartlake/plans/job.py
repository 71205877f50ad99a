"""Run the full load as a scheduled job, configured entirely by arguments and environment variables."""

import os
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.masking import MaskingKey
from cartlake.plans.load import LoadRun, Paths, load
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.sources.databases import read_jdbc, read_sqlite
from cartlake.storage.scratch import materialize, scratch_scope

DEFAULT_TABLE = "cart_events"
RUN_LOG = "run_log"
_SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")


def is_database(source: str) -> bool:
    return source.startswith("jdbc:") or source.lower().endswith(_SQLITE_SUFFIXES)


def open_source(
    spark: SparkSession,
    source: str,
    table: str = DEFAULT_TABLE,
    settings: LoadSettings = DEFAULT_SETTINGS,
    after: int | None = None,
) -> DataFrame:
    """Read raw rows from a JDBC URL, SQLite file or Parquet path, optionally limited to row ids above ``after``.

    ``table`` applies to JDBC and SQLite sources. SQLite reads are pruned to the columns that the settings use.
    """
    if source.startswith("jdbc:"):
        return read_jdbc(spark, source, table, settings.row_id, after=after)
    if is_database(source):
        columns = [*settings.source_ids, *settings.declaration.names]
        return read_sqlite(spark, source, table, settings.row_id, columns, after)
    df = spark.read.parquet(source)
    return df if after is None else df.filter(df[settings.row_id] > after)


@scratch_scope()
def run_load(
    spark: SparkSession,
    source: str,
    paths: Paths,
    settings: LoadSettings = DEFAULT_SETTINGS,
    table: str = DEFAULT_TABLE,
    run_time: datetime | None = None,
    environ: Mapping[str, str] = os.environ,
) -> LoadRun:
    """Load a source into a lake using the masking key in ``PII_SALT``. Fail before reading if the key is missing.

    A database table is staged to files first, so it is queried only once and can't change during the load.
    The run is appended to the run log, which is stored in the lake directory unless ``paths.run_log`` is set.
    """
    key = MaskingKey.from_environment(environ)
    df = open_source(spark, source, table, settings)
    paths = replace(paths, run_log=paths.run_log or f"{paths.lake}/{RUN_LOG}")
    return load(
        materialize(df) if is_database(source) else df, paths, key, settings, run_time
    )
