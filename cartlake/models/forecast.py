"""Forecast each department's daily abandoned items."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    median,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from cartlake.declarations import ABANDONED
from cartlake.functions.numbers import safe_divide, total
from cartlake.functions.times import utc_day
from cartlake.storage.scratch import materialize

_BASELINE_DAYS = 28


def _explode_date_range(first_day: date, last_day: date) -> Column:
    return explode(sequence(lit(first_day), lit(last_day))).alias("day")


def forecast_abandonment(
    events: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and return forecasts and actuals for the next ``horizon_days``.

    The shop-wide total for each weekday is its median, which is robust to promotions and outages. It is allocated to
    departments by their share of items, since small departments have too little data to estimate weekly seasonality.
    Daily counts are skewed, so each department's forecast is adjusted by its median training residual, which minimises
    absolute error. ``baseline``, the benchmark forecast, is the department's mean over the last four training weeks.
    """
    day = col("day")
    count = col("count")
    department = "product_department"
    horizon_end = last_day + timedelta(days=horizon_days)
    daily_counts = materialize(
        events.filter((col("order_status") == ABANDONED) & isnotnull(department))
        .groupBy(department, utc_day("order_date").alias("day"))
        .count()
        .filter(day.between(first_day, horizon_end))
    )
    train_counts = daily_counts.filter(day <= last_day)
    calendar = events.sparkSession.range(1).select(
        _explode_date_range(first_day, last_day)
    )
    weekday_medians = (
        train_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy(day)
        .agg(total(count).alias("count"))
        .groupBy(weekday(day).alias("weekday"))
        .agg(median(count).alias("shop_total"))
    )
    department_stats = train_counts.groupBy(department).agg(
        (
            total(when(day > last_day - timedelta(days=_BASELINE_DAYS), count))
            / _BASELINE_DAYS
        ).alias("baseline"),
        total(count).alias("items"),
    )
    expected = safe_divide("items", train_counts.agg(F.sum(count)).scalar()) * col(
        "shop_total"
    )
    # Build one row per department and day. The weekday medians have at most seven rows, so broadcast them.
    department_days = (
        department_stats.select("*", _explode_date_range(first_day, horizon_end))
        .join(broadcast(weekday_medians), weekday(day) == col("weekday"), "left")
        .join(daily_counts, [department, "day"], "left")
        .withColumns(
            {"actual": zeroifnull(count), "expected": coalesce(expected, "baseline")}
        )
    )
    median_residual = median(when(day <= last_day, expr("actual - expected"))).over(
        Window.partitionBy(department)
    )
    forecast = greatest(col("expected") + median_residual, lit(0.0))
    return department_days.select(
        department, "day", "actual", "baseline", forecast.alias("forecast")
    ).filter(day > last_day)
