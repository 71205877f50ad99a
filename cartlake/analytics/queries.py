"""Predefined analytics queries over the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import abandonment, baskets, carts, shoppers, summaries
from cartlake.declarations import CART
from cartlake.functions.masking import MaskingKey
from cartlake.operators.validation import filter_valid_rows
from cartlake.sources.shop import (
    SAMPLE_KEY,
    read_feed,
    read_table,
    valid_cart_events,
    valid_order_export,
)
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import new_folder


def _write_and_reload(df: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` under ``folder``, or a scratch directory if none is given, and read it back."""
    spark = df.sparkSession
    table = Dataset(spark, f"{folder or new_folder(spark)}/{name}", df.schema)
    table.replace(df)
    return table.read()


def abandonment_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart abandonment rate and lost value per department."""
    return abandonment.abandonment_by_department(valid_cart_events(spark, data_dir))


def abandonment_rate_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart abandonment rate per referrer host."""
    return abandonment.abandonment_by_referrer(valid_cart_events(spark, data_dir))


def abandonment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate abandonment metrics by department, month and device, with all subtotals."""
    return abandonment.cube(valid_cart_events(spark, data_dir))


def daily_abandonment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily abandonment rates per department, flagging spikes above the trailing baseline."""
    return abandonment.daily_trend(valid_cart_events(spark, data_dir))


def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by abandoned value in each department."""
    return abandonment.top_products(valid_order_export(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first item through checkout to payment, per week and device."""
    return carts.funnel(valid_cart_events(spark, data_dir))


def cart_recovery_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovered cart counts and time to recovery, by week of abandonment."""
    return carts.recovery_cohorts(valid_cart_events(spark, data_dir))


def open_cart_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrently open carts."""
    return carts.peak_open_carts(valid_cart_events(spark, data_dir))


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each order's status."""
    return _write_and_reload(
        carts.status_history(valid_cart_events(spark, data_dir)),
        "order_status_history",
        output_dir,
    )


def completion_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an order eventually completes, by department and status."""
    return carts.completion_probabilities_by_status(valid_cart_events(spark, data_dir))


def session_visits(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Split sessions into visits at inactivity gaps of over 30 minutes, and report each visit's final status."""
    return shoppers.sessionize_visits(
        valid_cart_events(spark, data_dir), MaskingKey(secret)
    )


def bot_session_bursts(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Detect likely bot sessions from bursts of add-to-cart events."""
    return shoppers.detect_bursts(
        valid_cart_events(spark, data_dir), MaskingKey(secret)
    )


def session_identity_graph(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Resolve each session to a shopper identity."""
    events = valid_cart_events(spark, data_dir)
    export = valid_order_export(spark, data_dir)
    return shoppers.resolve_identities(events, export, MaskingKey(secret))


def win_back_audience(
    spark: SparkSession,
    data_dir: str,
    secret: str = SAMPLE_KEY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the audience for abandoned cart reminders, keyed by masked email address."""
    export = valid_order_export(spark, data_dir)
    requests = read_table(spark, data_dir, "privacy_requests")
    return _write_and_reload(
        shoppers.win_back_candidates(export, requests, MaskingKey(secret)),
        "win_back_audience",
        output_dir,
    )


def abandoned_department_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of departments in abandoned carts."""
    return baskets.frequent_department_sets(valid_cart_events(spark, data_dir))


def approx_rolling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct abandoning sessions per day and trailing week from stored HyperLogLog sketches."""
    sketches = summaries.SessionSketches(spark, f"{new_folder(spark)}/session_sketches")
    sketches.write(valid_cart_events(spark, data_dir))
    return sketches.rolling()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per department for abandoned and non-abandoned items."""
    return summaries.price_quantiles(valid_cart_events(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products among abandoned items."""
    return summaries.heavy_hitter_products(valid_order_export(spark, data_dir))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid feed events that may duplicate a historical action, using a Bloom filter."""
    action_filter = summaries.ActionFilter(spark, f"{new_folder(spark)}/action_filter")
    action_filter.write(valid_cart_events(spark, data_dir))
    feed_events = filter_valid_rows(
        read_feed(spark, data_dir).dropDuplicates(["event_id"]), CART
    )
    return action_filter.screen(feed_events).select("event_id", "maybe_seen")
