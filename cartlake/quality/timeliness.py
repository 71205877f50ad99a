"""Measure the arrival lag of feed events, which determines how long a streaming job must wait for late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from cartlake.functions.times import to_microseconds, utc_day

LAG_LIMITS = {
    "within_1m": timedelta(minutes=1),
    "within_1h": timedelta(hours=1),
    "within_1d": timedelta(days=1),
    "within_7d": timedelta(days=7),
}


def compute_arrival_lag(feed: DataFrame) -> DataFrame:
    """Count events, redeliveries and events within each lag limit, per arrival day. Expects valid feed rows.

    An event whose event time is after its arrival time counts as ``future_dated`` and falls within no lag limit.
    """
    lag = unix_micros("arrived_at") - unix_micros("order_date")
    return (
        feed.groupBy("event_id", "arrived_at", "order_date")
        .count()
        .groupBy(utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("events"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if(lag < 0).alias("future_dated"),
            *(
                count_if(lag.between(0, to_microseconds(limit))).alias(name)
                for name, limit in LAG_LIMITS.items()
            ),
        )
    )
