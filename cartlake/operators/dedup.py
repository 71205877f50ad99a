"""Deduplicate and rank rows by key without sending all rows for a hot key to one task."""

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
)

from cartlake.functions.times import to_microseconds
from cartlake.operators.ordered import assign_run_numbers
from cartlake.storage.scratch import materialize


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null keys compare equal, and nulls sort first.

    Partial aggregation lets each task deduplicate its own rows before the shuffle. ``count_as`` names an optional
    column for the number of input rows per key.
    """
    return _deduplicate_by_key(min_by, df, keys, order_by, count_as)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Otherwise behaves like ``keep_first_per_key``."""
    return _deduplicate_by_key(max_by, df, keys, order_by, None)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_kept"),
        count("*").alias("_n"),
    )
    columns = [name if name in keys else f"_kept.`{name}`" for name in df.columns]
    return (
        deduped_df.select(*columns, col("_n").alias(count_as))
        if count_as
        else deduped_df.select(*columns)
    )


def deduplicate_within_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, with no shuffle and no state.

    Streaming ``dropDuplicates`` has no partial aggregation, so it sends all duplicates of a row to one task. Applying
    this first reduces them to one per few thousand input rows.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = (
                pa.Table.from_batches([batch])
                .select(keys)
                .append_column("_place", [np.arange(len(batch))])
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based ``rank``.

    Spark plans this as a window group limit: each task keeps only its own top rows per key before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def find_near_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    row_id: str,
    max_gap: timedelta,
) -> DataFrame:
    """Find rows within ``max_gap`` of the previous row with the same key, such as retries with a later timestamp.

    Consecutive near-duplicates form a run. Each is returned with ``original_row_id``, the ID of the first row in its
    run, and ``gap_micros``, the time since the previous row.
    """

    def gap_micros(earlier: Column, later: Column) -> Column:
        return unix_micros(later) - unix_micros(earlier)

    runs = assign_run_numbers(
        materialize(df.select(*keys, time_column, row_id)),
        keys,
        [time_column, row_id],
        breaks=lambda previous, current: gap_micros(
            previous[time_column], current[time_column]
        )
        > to_microseconds(max_gap),
    )
    return runs.select(
        row_id,
        col("run_start")[row_id].alias("original_row_id"),
        gap_micros(col("previous")[time_column], col(time_column)).alias("gap_micros"),
    ).filter(col("original_row_id") != col(row_id))
