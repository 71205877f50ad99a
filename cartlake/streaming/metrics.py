"""Real-time metrics maintained by Spark streaming aggregations."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import ABANDONED, CART, COMPLETED
from cartlake.functions.numbers import finite_or_null, safe_divide, total
from cartlake.functions.times import to_microseconds, period_start
from cartlake.operators.validation import (
    MISSING,
    NEGATIVE,
    REASON,
    UNREADABLE,
    filter_valid_rows,
    validate,
)
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import StreamJob, foreach_batch_writer, upsert_writer
from cartlake.streaming.tables import IdempotentAppender, UpsertTable


class AbandonedValue(StreamJob):
    """Aggregates the count and value of abandoned items per department, including arbitrarily late events."""

    @cached_property
    def metrics(self) -> Dataset:
        schema = "product_department string, abandoned_count bigint, abandoned_value double, last_arrived_at timestamp"
        return self.dataset("abandoned_value", schema)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        abandoned_df = filter_valid_rows(stream_df, CART).filter(
            col("order_status") == ABANDONED
        )
        totals_df = (
            self.once(
                abandoned_df.select(
                    "event_id", "arrived_at", "product_department", "item_price"
                )
            )
            .groupBy("product_department")
            .agg(
                count("*").alias("abandoned_count"),
                total(finite_or_null("item_price")).alias("abandoned_value"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )
        return {
            "metrics": foreach_batch_writer(
                totals_df, lambda batch_df, batch_id: self.metrics.replace(batch_df)
            ).outputMode("complete")
        }

    def result(self) -> DataFrame:
        return self.metrics.read()


class HourlyAbandonment(StreamJob):
    """Counts events, abandonments and payments per event-time hour and department.

    An event is on time if its event time is within ``tolerance`` of its arrival time; the rest go to the ``set_aside``
    side output. There is no event-time watermark, since a single event dated 2099 would close every window.
    """

    tolerance = timedelta(hours=2)

    @cached_property
    def hours(self) -> UpsertTable:
        schema = (
            "hour_start timestamp, product_department string, events bigint, abandoned_count bigint, "
            "completed_count bigint"
        )
        return UpsertTable(
            self.spark,
            f"{self.root}/hours",
            schema,
            ["hour_start", "product_department"],
        )

    @cached_property
    def set_aside(self) -> Dataset:
        schema = (
            "event_id bigint, delivery_id bigint, arrived_at timestamp, order_id bigint, product_department string, "
            "item_price double, cart_action_count bigint, order_status string, order_date timestamp"
        )
        return self.dataset("set_aside", schema)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = filter_valid_rows(stream_df, CART).select(
            *self.set_aside.schema.names
        )
        is_on_time = F.abs(
            unix_micros("order_date") - unix_micros("arrived_at")
        ) <= to_microseconds(self.tolerance)
        hourly_df = (
            self.once(events_df.filter(is_on_time))
            .groupBy(
                period_start("order_date", timedelta(hours=1)).alias("hour_start"),
                "product_department",
            )
            .agg(
                count("*").alias("events"),
                count_if(col("order_status") == ABANDONED).alias("abandoned_count"),
                count_if(col("order_status") == COMPLETED).alias("completed_count"),
            )
        )
        side_output = IdempotentAppender(self.set_aside, "event_id")
        out_of_tolerance_df = self.once(events_df.filter(~is_on_time))
        return {
            "hours": upsert_writer(hourly_df, self.hours),
            "set_aside": foreach_batch_writer(
                out_of_tolerance_df,
                lambda batch_df, batch_id: side_output.append(materialize(batch_df)),
            ),
        }

    def result(self) -> DataFrame:
        return self.hours.read()


class QualityAlerts(StreamJob):
    """Computes the reject rate over one-hour sliding windows of arrival time, and alerts when it exceeds 25%."""

    @cached_property
    def periods(self) -> UpsertTable:
        schema = (
            "period_start timestamp, events bigint, type_rejects bigint, missing_rejects bigint, "
            "negative_rejects bigint, reject_rate double, alert boolean"
        )
        return UpsertTable(self.spark, f"{self.root}/periods", schema, ["period_start"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        checks = {
            "type_rejects": UNREADABLE,
            "missing_rejects": MISSING,
            "negative_rejects": NEGATIVE,
        }
        reject_count = sum(col(name) for name in checks)
        windowed_df = (
            self.once(
                validate(stream_df, CART).select("event_id", "arrived_at", REASON)
            )
            .groupBy(window("arrived_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("events"),
                *(
                    count_if(col(REASON) == check.reason).alias(name)
                    for name, check in checks.items()
                ),
            )
            .withColumns(
                {
                    "period_start": col("window.start"),
                    "reject_rate": safe_divide(reject_count, "events"),
                    "alert": 4 * reject_count > col("events"),
                }
            )
        )
        return {"periods": upsert_writer(windowed_df, self.periods)}

    def result(self) -> DataFrame:
        return self.periods.read()
