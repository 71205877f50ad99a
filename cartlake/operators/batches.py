"""Assign source rows to fixed-size batches, and find the batches that fail a user-supplied step."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    get,
    length,
    lit,
    octet_length,
    row_number,
    when,
)

from cartlake.operators.sizing import (
    has_oversized_split,
    with_bounded_splits,
    max_bypass_shuffle_partitions,
)
from cartlake.operators.slices import (
    compute_range_boundaries,
    literal_array,
    add_slice_number,
)

BATCH_ID = "batch_id"
BATCH_GROUP = "_batch_group"
BATCH_ERROR = "_batch_error"
_TOO_LONG_ERROR = "value too long"
# Limits task memory: a task holds its group's full rows in several sorts at once, at 1 KB or more per row.
_ROWS_PER_GROUP = 125_000

# Validates the raw rows of one batch. Raising an exception quarantines the whole batch.
BatchStep = Callable[[pa.Table], object]


def assign_batch_ids(df: DataFrame, row_id: str, batch_size: int) -> DataFrame:
    """Add ``batch_id``: 1 for the ``batch_size`` lowest IDs, 2 for the next, and so on. Gaps in the IDs are ignored.

    A few passes over only the ID column find evenly spaced batch boundaries. The full rows are then shuffled once,
    into groups of whole batches identified by ``BATCH_GROUP``. Per-batch operations that also partition by that
    column need no further shuffle. Group size stays bounded: a larger source gets more groups and more read tasks.
    A second shuffle is needed only if the source files can't be split finely enough.

    The source must not change between passes; snapshot a live database table to files first.
    """
    ids = df.select(col(row_id).cast("bigint").alias("id")).dropna()
    boundaries, slice_sizes = _compute_slice_boundaries(ids)
    group_starts = _find_group_starts(ids, boundaries, slice_sizes, batch_size)
    first_batch_ids = literal_array(
        [1, *(batch_id for _, batch_id in group_starts)], "bigint"
    )
    row_index = row_number().over(Window.partitionBy(BATCH_GROUP).orderBy(row_id)) - 1
    batch_id = get(first_batch_ids, BATCH_GROUP) + call_function(
        "div", row_index, lit(batch_size)
    )
    return _repartition_by_id_range(
        df,
        sum(slice_sizes),
        row_id,
        [first_id for first_id, _ in group_starts],
        BATCH_GROUP,
    ).withColumn(BATCH_ID, batch_id)


def _repartition_by_id_range(
    df: DataFrame, row_count: int, row_id: str, boundaries: Sequence[int], name: str
) -> DataFrame:
    """Repartition into one partition per slice (ID range), adding the slice number as the column ``name``.

    A task sorts its shuffle output when writing to many partitions, and one Parquet row group can hold millions of
    rows. Such a source is first shuffled into buckets of adjacent slices, few enough to bypass the sort. Each task
    then sorts only one bucket.
    """

    def repartition_at(source_df: DataFrame, split_points: Sequence[int]) -> DataFrame:
        return add_slice_number(source_df, row_id, split_points, name).repartitionById(
            len(split_points) + 1, name
        )

    slices_per_bucket = math.ceil(
        (len(boundaries) + 1) / max_bypass_shuffle_partitions(df.sparkSession)
    )
    bucket_boundaries = boundaries[slices_per_bucket - 1 :: slices_per_bucket]
    split_df = with_bounded_splits(df, row_count)
    if slices_per_bucket > 1 and has_oversized_split(
        df, row_count, shares=len(bucket_boundaries) + 1
    ):
        split_df = repartition_at(split_df, bucket_boundaries).drop(name)
    return repartition_at(split_df, boundaries)


def _compute_slice_boundaries(ids: DataFrame) -> tuple[list[int], list[int]]:
    """Return the boundary IDs for slices of about one group each, and the row count of each slice."""
    boundaries = [
        boundary
        for (boundary,) in compute_range_boundaries(
            ids, [col("id")], most_rows=_ROWS_PER_GROUP
        )
    ]
    slice_sizes = dict(
        add_slice_number(ids, "id", boundaries, "slice")
        .groupBy("slice")
        .count()
        .collect()
    )
    return boundaries, [
        slice_sizes.get(index, 0) for index in range(len(boundaries) + 1)
    ]


def _find_group_starts(
    ids: DataFrame,
    boundaries: Sequence[int],
    slice_sizes: Sequence[int],
    batch_size: int,
) -> list[tuple[int, int]]:
    """Return (first row ID, batch ID) for the first batch that starts in each slice; at most ``MAX_SLICES`` pairs."""
    if sum(slice_sizes) <= batch_size:
        return []
    slice_offsets = literal_array(accumulate(slice_sizes[:-1], initial=0), "bigint")
    row_index = row_number().over(Window.partitionBy("slice").orderBy("id")) - 1
    ranked_df = _repartition_by_id_range(
        ids, sum(slice_sizes), "id", boundaries, "slice"
    ).withColumn("place", row_index)
    ranked_df = ranked_df.withColumn("rank", get(slice_offsets, "slice") + col("place"))
    group_starts = ranked_df.filter(
        f"place < {batch_size} AND rank > 0 AND rank % {batch_size} = 0"
    ).select("id", "rank")
    return sorted(
        (first_id, rank // batch_size + 1) for first_id, rank in group_starts.collect()
    )


def find_failed_batches(
    df: DataFrame,
    batch_column: str,
    columns: Sequence[str],
    steps: Sequence[BatchStep],
    part: str,
) -> DataFrame:
    """Run the steps on the given columns of each batch; return ``batch_column`` and ``BATCH_ERROR`` for failed batches.

    The steps run on the executors, on all batches in parallel. Exceptions are caught inside the task, so they don't
    trigger stage retries. Each call receives one (``part``, ``batch_column``) group, whose size the caller must bound.
    """
    schema = pa.schema([(batch_column, pa.int64()), (BATCH_ERROR, pa.string())])
    input_columns = list(columns)

    def run_steps(table):
        try:
            for step in steps:
                step(table.select(input_columns))
        except Exception as error:
            return pa.table(
                [[table[batch_column][0].as_py()], [str(error)]], schema=schema
            )
        return schema.empty_table()

    grouped = df.select(part, batch_column, *input_columns).groupBy(part, batch_column)
    errors = grouped.applyInArrow(
        run_steps, f"`{batch_column}` bigint, {BATCH_ERROR} string"
    )
    return errors.groupBy(batch_column).agg(F.min(BATCH_ERROR).alias(BATCH_ERROR))


def length_error(string_columns: Sequence[str], max_length: int) -> Column:
    """Return the batch error for a row if any of the columns exceeds ``max_length`` code points, otherwise null."""
    longest = array_max(
        array(
            *(
                when(octet_length(name) > max_length, length(name))
                for name in string_columns
            )
        )
    )
    return when(longest > max_length, _TOO_LONG_ERROR)


def make_max_length_step(max_length: int) -> BatchStep:
    """Create a step that enforces the ``max_length`` setting (in code points), so it can be ordered among other steps."""

    def check_max_length(batch: pa.Table) -> None:
        string_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        if any(
            (pc.max(pc.utf8_length(column)).as_py() or 0) > max_length
            for column in string_columns
        ):
            raise ValueError(_TOO_LONG_ERROR)

    return check_max_length
