"""DataFrame size estimates and the broadcast and partitioning decisions based on them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

# This many events take up a little over 100 MB in a sort or a hash table.
ROWS_PER_TASK = 400_000
_MIN_BYTES_PER_TASK = 256 * 1024
_SPLITTABLE_BYTES_PER_CORE = 2 * 1024 * 1024
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is based on its file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether the plan only projects and filters files, a cache or literals, and so is cheap to recompute."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def is_estimated_small(rows: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``. Compressed files can deceive it."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether both the estimated size and the measured size of the values are within the broadcast threshold."""
    if not is_estimated_small(rows):
        return False
    size_exprs = [str(8 * len(rows.columns))]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            size_exprs.append(f"zeroifnull(octet_length(string(`{name}`)))")
    (size_bytes,) = rows.selectExpr(
        f"zeroifnull(sum({' + '.join(size_exprs)}))"
    ).first()
    return size_bytes <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def compute_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use every core and average at most ``ROWS_PER_TASK`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def with_bounded_splits(rows: DataFrame, row_count: int) -> DataFrame:
    """Replan a scan with enough input splits for ``row_count`` rows, without shuffling or copying data.

    Spark splits files by compressed size, so one task may get many millions of rows, all of which it sorts before a
    shuffle into many partitions. The session's minimum partition setting is read at planning time, so a large scan
    is planned here and the setting then restored. Later filters and projections are not pushed down to the scan, so
    apply them first. A Parquet row group is never split.
    """
    spark = rows.sparkSession
    num_tasks = compute_num_tasks(spark, row_count)
    original_setting = spark.conf.get(_MIN_PARTITIONS_SETTING, None)
    if num_tasks <= int(
        original_setting or spark.sparkContext.defaultParallelism
    ) or not is_simple_scan(rows):
        return rows
    spark.conf.set(_MIN_PARTITIONS_SETTING, num_tasks)
    try:
        scan_rdd = rows.select("*")._jdf.queryExecution().toRdd()
    finally:
        if original_setting is None:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)
        else:
            spark.conf.set(_MIN_PARTITIONS_SETTING, original_setting)
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            scan_rdd, rows._jdf.schema(), False
        ),
        spark,
    )


def has_oversized_split(rows: DataFrame, row_count: int, shares: int) -> bool:
    """Return whether any split is still oversized after ``with_bounded_splits``.

    A split is oversized if its row count exceeds twice the larger of ``ROWS_PER_TASK`` and ``row_count / shares``.
    """
    probe_df = with_bounded_splits(rows.select(lit(0)), row_count)
    (max_split_rows,) = (
        probe_df.groupBy(spark_partition_id())
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    return max_split_rows > 2 * max(ROWS_PER_TASK, row_count / shares)


def max_bypass_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for a bypass merge shuffle, which writes rows without buffering them."""
    return max(
        1,
        int(
            spark.sparkContext.getConf().get(
                "spark.shuffle.sort.bypassMergeThreshold", "200"
            )
        ),
    )


def rebalanced(rows: DataFrame, *by: str) -> DataFrame:
    """Rebalance partitions for well-sized output files, co-locating equal values of ``by`` unless they are skewed.

    This requires adaptive query execution. If it is disabled, as in stateful streams, the input is returned unchanged.
    """
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *map(col, by)) if aqe_enabled else rows


def repartition_if_small(rows: DataFrame, by: str) -> DataFrame:
    """Repartition across cores if the input files are too small for Spark to split. A large table is not shuffled."""
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks, by)
        if num_tasks > 1 and size_bytes < num_cores * _SPLITTABLE_BYTES_PER_CORE
        else rows
    )
