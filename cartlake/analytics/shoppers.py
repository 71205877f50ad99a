"""Sessionization, bot detection, identity resolution and win-back audiences. Session and shopper IDs are masked."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from cartlake.declarations import (
    ABANDONED,
    CART,
    COMPLETED,
    GUEST_SESSION,
    PENDING,
    PLACEHOLDER_ORDER,
)
from cartlake.functions.masking import MaskingKey
from cartlake.functions.text import ascii_lower, blank_as_null
from cartlake.functions.times import to_microseconds, period_number
from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordered import assign_run_numbers
from cartlake.privacy.requests import ERASE, OPT_OUT, own_session, requested_sessions
from cartlake.storage.scratch import materialize


def _normalized_address() -> Column:
    """Return the normalized email address used as the shopper key, or null if it is missing or blank."""
    return blank_as_null(ascii_lower("customer_email"))


def sessionize_visits(
    events: DataFrame, key: MaskingKey, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each session into numbered visits at inactivity gaps longer than ``max_gap``."""

    def exceeds_max_gap(previous: Column, current: Column) -> Column:
        return unix_micros(current["order_date"]) - unix_micros(
            previous["order_date"]
        ) > to_microseconds(max_gap)

    session_events = materialize(
        events.select("session_id", "order_date", "row_id", "order_id", "order_status")
    )
    latest_event = F.max(struct("order_date", "row_id", "order_status"))
    return (
        assign_run_numbers(
            session_events, ["session_id"], ["order_date", "row_id"], exceeds_max_gap
        )
        .groupBy("session_id", col("run").alias("visit_number"))
        .agg(
            F.min("order_date").alias("started_at"),
            latest_event["order_date"].alias("ended_at"),
            count("*").alias("event_rows"),
            count_distinct("order_id").alias("orders"),
            latest_event["order_status"].alias("last_status"),
        )
        .withColumn("session_id", key.digest("session_id"))
    )


def detect_bursts(
    events: DataFrame,
    key: MaskingKey,
    window_size: timedelta = timedelta(minutes=1),
    min_adds: int = 15,
) -> DataFrame:
    """Find sessions that add at least ``min_adds`` items within ``window_size``, with peak and abandoned item counts.

    Events are bucketed into periods of ``window_size``, so a sliding window that starts in one period ends in the
    next. Its count is the period's total, minus the adds before its offset, plus the next period's adds before the
    same offset. This limits each window partition to two periods of one session.
    """
    status = col("order_status")
    timestamp_counts = (
        events.filter(
            (col("session_id") != GUEST_SESSION) & status.isin(PENDING, ABANDONED)
        )
        .select(*CART.names)
        .distinct()
        .groupBy("session_id", "order_date")
        .agg(
            count_if(status == PENDING).alias("adds"),
            count_if(status == ABANDONED).alias("abandoned"),
        )
    )
    in_current_period = col("periods_back") == 0
    adds = col("adds")
    bucketed = timestamp_counts.withColumn(
        "periods_back", explode(array(lit(0), lit(1)))
    ).withColumns(
        {
            "period": period_number("order_date", window_size) - col("periods_back"),
            "offset": pmod(
                unix_micros("order_date"), lit(to_microseconds(window_size))
            ),
        }
    )
    period_window = Window.partitionBy("session_id", "period").orderBy("offset")
    period_total = F.sum(when(in_current_period, adds)).over(
        period_window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    adjustment = F.sum(when(in_current_period, -adds).otherwise(adds)).over(
        period_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    sliding_counts = bucketed.withColumn(
        "in_span", when(adds > 0, period_total + zeroifnull(adjustment)).otherwise(0)
    ).filter(in_current_period)
    return (
        sliding_counts.groupBy("session_id")
        .agg(
            F.max("in_span").alias("peak_adds"),
            min_by("order_date", struct(-col("in_span"), "order_date")).alias(
                "burst_at"
            ),
            F.sum("abandoned").alias("abandoned_count"),
        )
        .filter(col("peak_adds") >= min_adds)
        .withColumn("session_id", key.digest("session_id"))
    )


def resolve_identities(
    events: DataFrame, export: DataFrame, key: MaskingKey
) -> DataFrame:
    """Resolve sessions to shoppers using connected components over shared order IDs and email addresses.

    ``shopper_id`` is the smallest masked session ID in the component. Sessions that share an identifier are linked to
    a single hub session, so the edge count is linear in the number of sessions even for widely shared addresses.
    """
    order_key = when(
        col("order_id") != PLACEHOLDER_ORDER, col("order_id").cast("string")
    )
    links = materialize(
        events.select("session_id", order_key.alias("link"))
        .union(
            export.select(
                "session_id",
                explode(array(order_key, concat(lit("@"), _normalized_address()))),
            )
        )
        .filter(own_session("session_id").isNotNull())
        .distinct()
    )
    non_null_links = links.dropna()
    hubs = (
        non_null_links.groupBy("link")
        .agg(F.min("session_id").alias("b"), count("*").alias("size"))
        .filter("size > 1")
    )
    components = connected_components(
        lookup_join(non_null_links, hubs, ["link"]).select(
            col("session_id").alias("a"), "b"
        )
    )
    session_components = materialize(
        links.select(col("session_id").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            key.digest("node").alias("session_id"),
            coalesce("component", "node").alias("component"),
        )
    )
    shoppers = session_components.groupBy("component").agg(
        F.min("session_id").alias("shopper_id"), count("*").alias("sessions")
    )
    return lookup_join(session_components, shoppers, ["component"]).drop("component")


def win_back_candidates(
    export: DataFrame, requests: DataFrame, key: MaskingKey
) -> DataFrame:
    """Return each shopper's latest abandoned cart, unless they have purchased since, opted out or requested erasure."""
    suppressed_sessions = requested_sessions(requests, ERASE, OPT_OUT).selectExpr(
        "session AS session_id", "true AS objected"
    )
    order_items = lookup_join(
        export.withColumn("shopper", _normalized_address()).dropna(subset="shopper"),
        suppressed_sessions,
        ["session_id"],
        "left",
    )
    status = col("order_status")
    timestamp = col("order_timestamp")
    orders = order_items.groupBy("shopper", "order_id").agg(
        F.max(when(status == ABANDONED, struct(timestamp, "row_id"))).alias("left"),
        count_distinct(when(status == ABANDONED, col("product_id"))).alias("products"),
        F.max(when(status == COMPLETED, timestamp)).alias("bought_at"),
        F.max("objected").alias("objected"),
    )
    cart = struct(
        "order_id", col("left.order_timestamp").alias("abandoned_at"), "products"
    )
    return (
        orders.groupBy("shopper")
        .agg(
            max_by(cart, "left").alias("cart"),
            F.max("bought_at").alias("bought_at"),
            F.max("objected").alias("objected"),
        )
        .filter(
            "cart IS NOT NULL AND objected IS NULL AND (bought_at IS NULL OR bought_at < cart.abandoned_at)"
        )
        .select(key.digest("shopper").alias("shopper"), "cart.*")
    )
