"""Root cause analysis for surges of rejected rows in a feed, by time interval, delivery, column and value pattern."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    log,
    sequence,
    struct,
    when,
)

from cartlake.declarations import Declaration
from cartlake.functions.numbers import safe_divide, total
from cartlake.functions.text import shape
from cartlake.functions.times import period_start
from cartlake.operators.dedup import keep_last_per_key
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordered import running_sum
from cartlake.operators.validation import (
    Rule,
    raw_column_name,
    parse_columns,
    get_rules,
)
from cartlake.storage.scratch import materialize

_HOUR = timedelta(hours=1)
# Detection is tuned for intervals in which a fault's rate is at least this multiple of its overall rate.
_SURGE_FACTOR = 4.0
# Hourly counts: rows with a given fault type, all rejected rows, and all rows.
_MEASURES = ("hits", "rejects", "rows")


def explain_surges(
    feed: DataFrame, declaration: Declaration, min_evidence: float = 12.0
) -> DataFrame:
    """Return one row per fault type and interval of arrival hours in which its rate was far above the baseline.

    A fault type is the first rule that a row violates plus the pattern of the invalid value, so each rejected row
    has exactly one. Intervals are detected with a CUSUM test (Page, 1954) against the fault type's baseline rate,
    so neither high traffic nor a constant background error rate counts as a surge.

    Args:
        min_evidence: The minimum log-likelihood ratio for reporting an interval. Random noise rarely exceeds 10.

    Returns:
        The fault (``reason``, ``column_name``, ``value_pattern``), the interval (``started_at`` up to ``ended_at``),
        the affected deliveries, ``rejected_rows`` versus ``expected_rows``, the fault's
        ``share_of_rejects`` in that interval, and the log-likelihood ratio as ``evidence``.
    """
    counts = materialize(_count_faults(feed.dropDuplicates(["event_id"]), declaration))
    total_rows = counts.agg(F.sum("count")).first()[0] or 1
    surges = _score_intervals(
        _find_candidate_intervals(_build_hourly_timeline(counts), total_rows),
        total_rows,
    ).filter(col("evidence") >= min_evidence)
    surge_hours = surges.withColumn(
        "hour", explode(sequence("started_at", "last_hour", lit(_HOUR)))
    )
    metric_columns = ["rejected_rows", "expected_rows", "share_of_rejects", "evidence"]
    return (
        lookup_join(counts, materialize(surge_hours), ["fault", "hour"])
        .groupBy(
            "fault",
            "started_at",
            (col("last_hour") + _HOUR).alias("ended_at"),
            *metric_columns,
        )
        .agg(
            count_distinct("delivery_id").alias("deliveries"),
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
        )
        .select(
            "fault.*",
            "started_at",
            "ended_at",
            "deliveries",
            "first_delivery_id",
            "last_delivery_id",
            *metric_columns,
        )
    )


def _count_faults(feed: DataFrame, declaration: Declaration) -> DataFrame:
    """Count rows per hour, delivery and fault type. ``fault`` is null for valid rows."""

    def build_fault_struct(rule: Rule) -> Column:
        reason = lit(rule.reason).alias("reason")
        column = lit(rule.column).alias("column_name")
        return when(
            rule.broken,
            struct(
                reason, column, col(raw_column_name(rule.column)).alias("value_pattern")
            ),
        )

    with_faults = parse_columns(feed, declaration).withColumn(
        "fault", coalesce(*map(build_fault_struct, get_rules(feed, declaration)))
    )
    fault_type = col("fault").withField("value_pattern", shape("fault.value_pattern"))
    return with_faults.groupBy(
        period_start("arrived_at", _HOUR).alias("hour"),
        "delivery_id",
        fault_type.alias("fault"),
    ).count()


def _build_hourly_timeline(counts: DataFrame) -> DataFrame:
    """Compute counts, running totals (``_so_far``) and the overall ``all_hits`` per fault and hour in which it occurs.

    Each fault's window partition has one row per hour, so its size is bounded by the time range, not the data volume.
    """
    is_reject = isnotnull("fault")
    hourly_totals = counts.groupBy(lit("all").alias("traffic"), "hour").agg(
        F.sum("count").alias("rows"),
        total(when(is_reject, col("count"))).alias("rejects"),
    )
    running_totals = running_sum(
        materialize(hourly_totals),
        ["traffic"],
        ["hour"],
        rows_so_far="rows",
        rejects_so_far="rejects",
    )
    fault_counts = (
        counts.filter(is_reject)
        .groupBy("fault", "hour")
        .agg(F.sum("count").alias("hits"))
    )
    fault_window = Window.partitionBy("fault")
    return lookup_join(fault_counts, running_totals, ["hour"]).withColumns(
        {
            "hits_so_far": F.sum("hits").over(fault_window.orderBy("hour")),
            "all_hits": F.sum("hits").over(fault_window),
        }
    )


def _find_candidate_intervals(timeline: DataFrame, total_rows: int) -> DataFrame:
    """Find each fault's candidate surge intervals and sum the measures over each interval.

    A fault's CUSUM score increases with each occurrence and decreases with total row volume. An interval runs from
    a running minimum of the score to its peak before the next new minimum.
    """

    def build_cusum_point(running_totals: dict[str, Column]) -> Column:
        expected_hits = col("all_hits") / total_rows * running_totals["rows"]
        score = (
            math.log(_SURGE_FACTOR) * running_totals["hits"]
            - (_SURGE_FACTOR - 1) * expected_hits
        )
        return struct(
            score.alias("score"),
            "hour",
            *(value.alias(name) for name, value in running_totals.items()),
        )

    hour_start = build_cusum_point(
        {name: col(f"{name}_so_far") - col(name) for name in _MEASURES}
    )
    hour_end = build_cusum_point({name: col(f"{name}_so_far") for name in _MEASURES})
    running_min = F.min(hour_start).over(Window.partitionBy("fault").orderBy("hour"))
    intervals = timeline.select(
        "fault", "all_hits", running_min.alias("low"), hour_end.alias("high")
    )
    return keep_last_per_key(
        intervals.filter("high.score > low.score"), ["fault", "low"], ["high"]
    ).selectExpr(
        "fault",
        "all_hits",
        "low.hour AS started_at",
        "high.hour AS last_hour",
        *(f"high.{name} - low.{name} AS {name}" for name in _MEASURES),
    )


def _score_intervals(intervals: DataFrame, total_rows: int) -> DataFrame:
    """Score each interval by the log-likelihood ratio of separate fault rates inside and outside it versus a single rate."""

    def log_likelihood(count: Column, exposure: Column) -> Column:
        return when(count > 0, count * log(safe_divide(count, exposure))).otherwise(0.0)

    hits = col("hits")
    rows = col("rows")
    total_hits = col("all_hits")
    two_rate_log_likelihood = log_likelihood(hits, rows) + log_likelihood(
        total_hits - hits, total_rows - rows
    )
    return intervals.withColumns(
        {
            "rejected_rows": hits,
            "expected_rows": rows * safe_divide(total_hits - hits, total_rows - rows),
            "share_of_rejects": safe_divide(hits, "rejects"),
            "evidence": two_rate_log_likelihood
            - log_likelihood(total_hits, lit(total_rows)),
        }
    )
