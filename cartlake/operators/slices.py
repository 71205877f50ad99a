"""Split ordered data into slices of roughly equal size, so that it can be processed in parallel.

This is range partitioning with the boundaries embedded in the plan as literals. They come from a sample, but any
boundaries give the same results, and slice assignment is deterministic across task retries.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, lit, when, xxhash64

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16
_MIN_SAMPLES = 1024


def compute_range_boundaries(
    df: DataFrame,
    sort_columns: Sequence[Column],
    slices_per_core: int = 1,
    most_rows: float = math.inf,
) -> list[tuple]:
    """Return ascending boundaries on ``sort_columns``, which must be finite numbers, that split ``df`` evenly.

    The input is read twice, so it should be materialized or cached. The collected sample is capped at about a million
    sort keys, regardless of input size. Set ``most_rows`` to request slices smaller than ``ROWS_PER_SLICE``.
    """
    sort_keys_df = df.select(
        [column.alias(f"_{index}") for index, column in enumerate(sort_columns)]
    )
    row_count = sort_keys_df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        MAX_SLICES,
        max(
            slices_per_core * num_cores,
            math.ceil(row_count / min(most_rows, ROWS_PER_SLICE)),
        ),
    )
    fraction = min(
        1.0, max(_MIN_SAMPLES, num_slices * _SAMPLES_PER_SLICE) / max(row_count, 1)
    )
    sample = sorted(
        tuple(row) for row in sort_keys_df.sample(fraction, seed=0).collect()
    )
    return (
        sorted(
            {
                sample[len(sample) * index // num_slices]
                for index in range(1, num_slices)
            }
        )
        if sample
        else []
    )


def compute_hot_key_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    most_rows: float = math.inf,
) -> list[tuple]:
    """Return ascending (key hash, *order) boundaries that split the keys with too many rows for one slice.

    There are several slices per core, so no unsplit key accounts for a large part of a core's workload.
    """
    boundaries = compute_range_boundaries(
        df, [xxhash64(*keys), *order], slices_per_core=4, most_rows=most_rows
    )
    boundary_counts = Counter(boundary[0] for boundary in boundaries)
    return [boundary for boundary in boundaries if boundary_counts[boundary[0]] > 1]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def add_slice_number(
    df: DataFrame, sort_column: str, boundaries: Sequence, output_column: str
) -> DataFrame:
    """Add each row's slice number: the count of ascending ``boundaries`` at or below its ``sort_column`` value.

    The binary search is unrolled into one projection per tree level, which keeps it in generated code; the branches
    taken form the bits of the result. The result passes through a one-row generator as an optimization barrier.
    Otherwise Catalyst would inline the levels into any filter on it, doubling the filter's size with each level.
    """
    dtype = dict(df.dtypes)[sort_column]
    value = col(sort_column)
    left_child = expr("2 * _node")
    search_df = df.withColumn("_node", lit(0))
    for stride in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        level = literal_array(boundaries[stride - 1 :: 2 * stride], dtype)
        search_df = search_df.withColumn(
            "_node", left_child + when(get(level, "_node") <= value, 1).otherwise(0)
        )
    return search_df.selectExpr(
        "* EXCEPT (_node)", f"explode(array(_node)) AS `{output_column}`"
    )
