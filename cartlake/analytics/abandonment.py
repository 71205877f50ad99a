"""Cart abandonment metrics by department, referrer, device, product and date."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    trunc,
    unix_date,
    when,
)

from cartlake.declarations import ABANDONED, CART, COMPLETED, PENDING
from cartlake.functions.numbers import finite_or_null, safe_divide, total
from cartlake.functions.text import ascii_lower, blank_as_null, trimmed
from cartlake.functions.times import utc_day
from cartlake.operators.dedup import keep_first_per_key, top_n_per_key


def abandonment_by_department(events: DataFrame) -> DataFrame:
    """Compute abandoned and completed order counts, abandonment rate and lost value per department.

    An order's outcome is its latest status. ``lost_value`` sums the prices of distinct items added to abandoned orders.
    """
    status = col("order_status")
    order_departments = (
        events.groupBy(*CART.names)
        .agg(F.max("row_id").alias("row_id"))
        .groupBy("order_id", "product_department")
        .agg(
            F.max(struct("order_date", "row_id", "order_status")).alias("last"),
            F.sum(when(status == PENDING, finite_or_null("item_price"))).alias(
                "added_value"
            ),
        )
    )
    # Window partitions stay small: each order is already aggregated to one row per department.
    with_outcome = order_departments.withColumn(
        "outcome", F.max("last").over(Window.partitionBy("order_id"))["order_status"]
    )
    lost_value = total(when(col("outcome") == ABANDONED, col("added_value")))
    return with_outcome.groupBy("product_department").agg(
        *_outcome_counts(), lost_value.alias("lost_value")
    )


def abandonment_by_referrer(events: DataFrame) -> DataFrame:
    """Compute order counts by outcome and the abandonment rate per referrer host (null if there is no referrer).

    Uses first-touch attribution: each order is attributed to the earliest non-null host among its events.
    """
    raw_host = regexp_extract(
        trimmed("referrer"), r"^\w+://(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]+)", 1
    )
    host = blank_as_null(ascii_lower(raw_host))
    orders = (
        events.withColumn("host", host)
        .groupBy("order_id")
        .agg(
            min_by(
                "host", when(isnotnull("host"), struct("order_date", "row_id"))
            ).alias("referrer_host"),
            max_by("order_status", struct("order_date", "row_id")).alias("outcome"),
        )
    )
    return orders.groupBy("referrer_host").agg(*_outcome_counts())


def _outcome_counts() -> list[Column]:
    abandoned, completed = (
        count_if(col("outcome") == status) for status in (ABANDONED, COMPLETED)
    )
    return [
        count("*").alias("orders"),
        abandoned.alias("abandoned_orders"),
        completed.alias("completed_orders"),
        safe_divide(abandoned, abandoned + completed).alias("abandonment_rate"),
    ]


def cube(events: DataFrame) -> DataFrame:
    """Count events, abandoned items and abandoning sessions by department, month and device, with all subtotals.

    Grouping flags such as ``all_months`` distinguish subtotals from null values. Rows are pre-aggregated before the
    cube expands them.
    """
    abandoning_session = when(
        col("order_status") == ABANDONED, col("session_id")
    ).alias("abandoner")
    month = trunc(utc_day("order_date"), "month").alias("month")
    grouping_flags = {
        "all_departments": "product_department",
        "all_months": "month",
        "all_devices": "device",
    }
    return (
        events.groupBy("product_department", month, "device", abandoning_session)
        .count()
        .cube(*grouping_flags.values())
        .agg(
            *(
                (grouping(dimension) == 1).alias(flag)
                for flag, dimension in grouping_flags.items()
            ),
            F.sum("count").alias("event_rows"),
            total(when(isnotnull("abandoner"), col("count"))).alias("abandoned_count"),
            count_distinct("abandoner").alias("abandoning_sessions"),
        )
        .select(
            *grouping_flags,
            *grouping_flags.values(),
            "event_rows",
            "abandoned_count",
            "abandoning_sessions",
        )
    )


def daily_trend(
    events: DataFrame, baseline_days: int = 28, spike_factor: Fraction = Fraction(5, 4)
) -> DataFrame:
    """Compute daily abandonment rates per department, flagging those above ``spike_factor`` times the trailing baseline.

    Windows run over daily aggregates, so partition size is bounded by the number of days. Rates are compared exactly
    by cross-multiplication.
    """
    status = col("order_status")
    daily_counts = (
        events.filter(status.isin(ABANDONED, COMPLETED))
        .groupBy("product_department", utc_day("order_date").alias("day"))
        .agg(
            count_if(status == ABANDONED).alias("abandoned"), count("*").alias("closed")
        )
    )
    day_window = Window.partitionBy("product_department").orderBy(unix_date("day"))
    abandoned = col("abandoned")
    closed = col("closed")
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    baseline_abandoned = F.sum(abandoned).over(baseline_window)
    baseline_closed = F.sum(closed).over(baseline_window)
    scaled_rate = (
        abandoned.cast("decimal(19,0)") * baseline_closed * spike_factor.denominator
    )
    scaled_threshold = (
        closed.cast("decimal(19,0)") * baseline_abandoned * spike_factor.numerator
    )
    return daily_counts.select(
        "product_department",
        "day",
        abandoned.alias("abandoned_count"),
        (closed - abandoned).alias("completed_count"),
        safe_divide(abandoned, closed).alias("abandonment_rate"),
        F.sum(abandoned).over(day_window.rangeBetween(-6, 0)).alias("abandoned_7d"),
        safe_divide(baseline_abandoned, baseline_closed).alias("baseline_rate"),
        coalesce(scaled_rate > scaled_threshold, lit(False)).alias("is_spike"),
    )


def top_products(export: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by abandoned value in each department, after deduplicating exported items."""
    columns = [
        "row_id",
        "order_id",
        "product_id",
        "order_timestamp",
        "product_department",
        "quantity",
        "unit_price",
    ]
    abandoned = export.filter(col("order_status") == ABANDONED).select(*columns)
    product_totals = (
        keep_first_per_key(
            abandoned, ["order_id", "product_id", "order_timestamp"], ["row_id"]
        )
        .groupBy("product_department", "product_id")
        .agg(
            count("*").alias("abandoned_count"),
            count_distinct("order_id").alias("orders"),
            total(col("quantity") * col("unit_price"))
            .cast("decimal(38,2)")
            .alias("abandoned_value"),
        )
    )
    order_by = [desc("abandoned_value"), desc("abandoned_count"), "product_id"]
    return top_n_per_key(
        product_totals, ["product_department"], order_by, top_n
    ).select(
        "product_department",
        "rank",
        "product_id",
        "abandoned_count",
        "orders",
        "abandoned_value",
    )
