"""Skew-resistant running aggregates and run detection over each key's ordered rows.

A window partitioned by session or order would sort a hot key, such as the guest session, in a single task. Instead,
hot keys are split into slices. Each slice is scanned independently, and one summary row per slice carries state
across slice boundaries. All other keys skip that second step.

For all functions: keys are compared null-safely; the ``order`` columns must be non-null timestamps or finite numbers,
unique within a key; and the input is read several times, so it should be materialized or cached.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.operators.joins import lookup_join
from cartlake.operators.slices import compute_hot_key_boundaries, add_slice_number

_SLICE_KEYS = ["_key", "_busy", "_slice"]


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """For each ``name=column``, add the column's cumulative sum per key. The column must not contain nulls."""
    return _running_aggregate(
        df,
        keys,
        order,
        totals,
        F.sum,
        lambda partial, carried: partial + zeroifnull(carried),
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **maxima: str
) -> DataFrame:
    """For each ``name=column``, add the column's cumulative maximum per key, ignoring nulls."""
    return _running_aggregate(df, keys, order, maxima, F.max, greatest)


def assign_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    breaks: Callable[[Column, Column], Column],
    values: Sequence[str] = (),
) -> DataFrame:
    """Split each key's rows into runs, starting a new run wherever ``breaks(previous, current)`` is true.

    Rows are represented as structs of their ``order`` and ``values`` columns. Four columns are added: ``run``, the
    1-based run number within the key; ``run_start``, the run's first row; and ``previous`` and ``following``, the
    adjacent rows within the key, or null where there is none.
    """
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current = col("_this")
    previous = col("previous")
    flagged_df = (
        _slice_hot_keys(df, keys, order)
        .withColumn("_this", struct(*order, *values))
        .withColumns(
            {
                "previous": lag(current).over(slice_window),
                "following": lead(current).over(slice_window),
            }
        )
        .withColumn(
            "_start", when(previous.isNotNull() & breaks(previous, current), current)
        )
    )
    partial_df = flagged_df.withColumns(
        {
            "_starts": count("_start").over(running_window),
            "_latest_start": last("_start", ignorenulls=True).over(running_window),
            "_first": F.first(current).over(running_window),
        }
    )
    return partial_df.join(
        _merge_runs_across_slices(flagged_df, breaks), _SLICE_KEYS, "left"
    ).select(
        *df.columns,
        (coalesce("_open_run", lit(1)) + col("_starts")).alias("run"),
        coalesce("_latest_start", "_open_run_start", "_first").alias("run_start"),
        coalesce("previous", "_before").alias("previous"),
        coalesce("following", "_after").alias("following"),
    )


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    output_column: str,
) -> DataFrame:
    """Return the exact value at rank ceil(n/2) per key, given one row per distinct value with its frequency."""
    cumulative_df = running_sum(df, keys, [value_column], _reached=weight_column)
    totals_df = df.groupBy(*keys).agg(F.sum(weight_column).alias("_size"))
    upper_half_df = lookup_join(cumulative_df, totals_df, keys, like=df).filter(
        "2 * _reached >= _size"
    )
    return upper_half_df.groupBy(*keys).agg(F.min(value_column).alias(output_column))


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_key``, the hot key flag ``_busy``, and ``_slice``, which increases with ``order`` within a hot key."""
    dtypes = dict(df.dtypes)
    sort_columns = [
        unix_micros(name) if dtypes[name] == "timestamp" else col(name)
        for name in order
    ]
    boundaries = compute_hot_key_boundaries(df, keys, sort_columns)
    fields = [f"col{index + 1}" for index in range(len(order) + 1)]
    sort_key = struct(
        *(
            value.alias(field)
            for value, field in zip([xxhash64(*keys), *sort_columns], fields)
        )
    )
    hot_key_hashes = ", ".join(
        f"{key_hash}L"
        for key_hash in dict.fromkeys(boundary[0] for boundary in boundaries)
    )
    keyed_df = df.withColumns({"_key": struct(*keys), "_position": sort_key})
    keyed_df = keyed_df.withColumn(
        "_busy",
        expr(f"_position.col1 IN ({hot_key_hashes})" if boundaries else "false"),
    )
    boundary_structs = [dict(zip(fields, boundary)) for boundary in boundaries]
    return add_slice_number(keyed_df, "_position", boundary_structs, "_slice").drop(
        "_position"
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sources: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced_df = _slice_hot_keys(df, keys, order)
    running_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = sliced_df.withColumns(
        {
            name: aggregate(source).over(running_window)
            for name, source in sources.items()
        }
    )
    carried_df = (
        sliced_df.filter("_busy")
        .groupBy(*_SLICE_KEYS)
        .agg(*(aggregate(source).alias(name) for name, source in sources.items()))
        .select(
            *_SLICE_KEYS,
            *(
                aggregate(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sources
            ),
        )
    )
    results = [
        combine(col(name), col(f"_carried_{name}")).alias(name) for name in sources
    ]
    return partial_df.join(carried_df, _SLICE_KEYS, "left").select(
        *df.columns, *results
    )


def _merge_runs_across_slices(
    flagged_df: DataFrame, breaks: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each hot key slice's adjacent rows, and the number and start of the run containing its first row."""
    key_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous, first = col("_before"), col("first")
    summary_df = (
        flagged_df.filter("_busy")
        .groupBy(*_SLICE_KEYS)
        .agg(
            F.min("_this").alias("first"),
            F.max("_this").alias("last"),
            count("_start").alias("inner_starts"),
            F.max("_start").alias("last_inner_start"),
        )
        .withColumns(
            {
                "_before": lag("last").over(key_window),
                "_after": lead(first).over(key_window),
            }
        )
        .withColumn(
            "start_at_cut", when(previous.isNull() | breaks(previous, first), first)
        )
    )
    carried_start = last(
        coalesce("last_inner_start", "start_at_cut"), ignorenulls=True
    ).over(preceding_window)
    return summary_df.select(
        *_SLICE_KEYS,
        "_before",
        "_after",
        (
            count("start_at_cut").over(key_window)
            + zeroifnull(F.sum("inner_starts").over(preceding_window))
        ).alias("_open_run"),
        coalesce("start_at_cut", carried_start).alias("_open_run_start"),
    )
