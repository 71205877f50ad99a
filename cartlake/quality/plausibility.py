"""Plausibility checks on valid rows: misspelled departments, price outliers, and order status mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from cartlake.declarations import ABANDONED, COMPLETED
from cartlake.functions.numbers import finite_or_null
from cartlake.operators.dedup import keep_first_per_key, keep_last_per_key
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordered import lower_median
from cartlake.operators.similarity import edit_distance_join
from cartlake.storage.scratch import materialize


def find_spelling_variants(
    events: DataFrame, min_frequency_ratio: int = 10
) -> DataFrame:
    """Match departments to the closest name within two edits that is at least ``min_frequency_ratio`` times as frequent."""
    with_department = events.filter(isnotnull("product_department"))
    counts = materialize(
        with_department.groupBy("product_department").agg(
            count("*").alias("variant_rows")
        )
    )
    frequent_departments = counts.filter(
        col("variant_rows") >= min_frequency_ratio
    ).toDF("suggested_department", "suggested_rows")
    candidates = (
        edit_distance_join(
            counts, "product_department", frequent_departments, "suggested_department"
        )
        .filter(
            f"distance > 0 AND suggested_rows >= {min_frequency_ratio} * variant_rows"
        )
        .withColumn("rarity", -col("suggested_rows"))
    )
    best_matches = keep_first_per_key(
        candidates,
        ["product_department"],
        ["distance", "rarity", "suggested_department"],
    )
    return best_matches.select(
        "product_department",
        "suggested_department",
        "distance",
        "variant_rows",
        "suggested_rows",
    )


def find_price_outliers(events: DataFrame, factor: float = 16.0) -> DataFrame:
    """Find prices more than ``factor`` times above or below the exact median of their department's positive prices."""
    price = col("item_price")
    median = col("median_price")
    prices = materialize(
        events.filter(price.isNotNull()).select(
            "row_id", "product_department", "item_price"
        )
    )
    frequencies = materialize(
        prices.filter(finite_or_null(price) > 0)
        .groupBy("product_department", "item_price")
        .count()
    )
    medians = lower_median(
        frequencies, ["product_department"], "item_price", "count", "median_price"
    )
    direction = when(
        (price > factor * median) | finite_or_null(price).isNull(), "high"
    ).when(factor * price < median, "low")
    return (
        lookup_join(prices, medians, ["product_department"])
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def reconcile_orders(events: DataFrame, export: DataFrame) -> DataFrame:
    """Reconcile each cart's latest status with the order export, flagging abandoned carts that were actually completed."""

    def get_latest_status(df: DataFrame, time_column: str, side: str) -> DataFrame:
        latest = keep_last_per_key(
            df.select("order_id", time_column, "row_id", "order_status"),
            ["order_id"],
            [time_column, "row_id"],
        )
        return latest.select(
            "order_id",
            col("order_status").alias(f"{side}_status"),
            lit(True).alias(f"in_{side}"),
        )

    cart_status = col("cart_status")
    export_status = col("export_status")
    match_status = (
        when(isnull("in_export"), "cart_only")
        .when(isnull("in_cart"), "export_only")
        .when(cart_status.eqNullSafe(export_status), "match")
        .otherwise("mismatch")
    )
    is_false_abandonment = cart_status.eqNullSafe(ABANDONED) & export_status.eqNullSafe(
        COMPLETED
    )
    return (
        get_latest_status(events, "order_date", "cart")
        .join(
            get_latest_status(export, "order_timestamp", "export"), "order_id", "full"
        )
        .select("order_id", cart_status, export_status, match_status.alias("verdict"))
        .withColumn("false_abandonment", is_false_abandonment)
    )
