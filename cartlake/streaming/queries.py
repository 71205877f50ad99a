"""Preconfigured streaming jobs. Each reads a shop table as a file stream until all available data is processed.

By default a job starts with empty state in a scratch directory. Pass ``root`` to persist state and resume across calls.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.masking import MaskingKey
from cartlake.sources.shop import (
    CHANGE_COLUMNS,
    FEED_COLUMNS,
    SAMPLE_KEY,
    stream_table,
    valid_cart_events,
)
from cartlake.storage.scratch import new_folder
from cartlake.streaming.carts import HeldStock, OrderState
from cartlake.streaming.changes import ChangeMetrics
from cartlake.streaming.idle import IdleCarts
from cartlake.streaming.ingest import DeliveryIngest, DistinctActions
from cartlake.streaming.job import FEED_SETTINGS
from cartlake.streaming.metrics import AbandonedValue, HourlyAbandonment, QualityAlerts
from cartlake.streaming.recoveries import RecoveredCarts

_MICROBATCH_BYTES = str(64 * 1024**3)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(
        spark, data_dir, "cart_feed", FEED_COLUMNS, maxBytesPerTrigger=_MICROBATCH_BYTES
    )


def microbatch_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    secret: str = SAMPLE_KEY,
) -> DataFrame:
    """Ingest the feed and return the stored events. A value over the length limit quarantines its entire delivery."""
    settings = replace(FEED_SETTINGS, max_length=1000)
    job = DeliveryIngest(
        spark, root or new_folder(spark), MaskingKey(secret), settings=settings
    )
    return job.drain(_read_feed_stream(spark, data_dir))


def stream_dedup_actions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    secret: str = SAMPLE_KEY,
) -> DataFrame:
    """Return the deduplicated actions in the feed."""
    return DistinctActions(spark, root or new_folder(spark), MaskingKey(secret)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_abandoned_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the count and value of the feed's abandoned items per department."""
    return AbandonedValue(spark, root or new_folder(spark)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_hourly_abandonment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the feed's on-time event counts per hour and department."""
    return HourlyAbandonment(spark, root or new_folder(spark)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the feed's reject rate over one-hour sliding windows."""
    return QualityAlerts(spark, root or new_folder(spark)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    secret: str = SAMPLE_KEY,
) -> DataFrame:
    """Return the current state of each order in the feed."""
    return OrderState(spark, root or new_folder(spark), MaskingKey(secret)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_held_stock(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the stock reserved by the feed's open carts per department."""
    return HeldStock(spark, root or new_folder(spark)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_idle_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return alerts for open carts that were inactive for 30 minutes, excluding retracted alerts."""
    return IdleCarts(spark, root or new_folder(spark)).drain(
        _read_feed_stream(spark, data_dir)
    )


def stream_recovered_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the feed's payments that recover a cart abandoned in the preceding week, in live or historical data."""
    job = RecoveredCarts(
        spark, root or new_folder(spark), valid_cart_events(spark, data_dir)
    )
    return job.drain(_read_feed_stream(spark, data_dir))


def stream_metrics_from_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return abandoned item counts per department before and after applying the change log."""
    changes_df = stream_table(
        spark,
        data_dir,
        "cart_changes",
        CHANGE_COLUMNS,
        maxBytesPerTrigger=_MICROBATCH_BYTES,
    )
    return ChangeMetrics(
        spark, root or new_folder(spark), valid_cart_events(spark, data_dir)
    ).drain(changes_df)
