"""Detect abandonment in real time using an inactivity timeout on open carts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import CART, OPEN_STATUSES
from cartlake.functions.times import to_microseconds, period_number
from cartlake.operators.validation import filter_valid_rows
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import StreamJob, foreach_batch_writer
from cartlake.streaming.tables import LARGE_TABLE_BUCKETS, UpsertTable

_ALERT_COLUMNS = (
    "event_id bigint, order_id bigint, order_status string, alert_at timestamp"
)
_BEFORE_ANY_TIME = -(2**62)
_AFTER_ANY_TIME = 2**62


class IdleCarts(StreamJob):
    """Raises an alert when an open cart is inactive for ``idle_timeout``, and retracts it if late data invalidates it.

    The job's clock is the maximum arrival time seen. Event time is split into tumbling windows of ``idle_timeout``,
    so only an order's last event in a window can trigger a timeout. The job therefore stores one row per order and
    window, regardless of event volume, and each micro-batch reprocesses only the orders it contains and those whose
    ``timers`` expire during it.

    ``notices`` logs ``raised`` and ``withdrawn`` alerts for downstream consumers that send reminders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        idle_timeout: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, root)
        self.silence = idle_timeout
        activity_schema = (
            "order_id bigint, period bigint, first_at timestamp, "
            "last struct<order_date: timestamp, event_id: bigint, order_status: string>, resumed_at timestamp"
        )
        self.activity = UpsertTable(
            spark,
            f"{root}/activity",
            activity_schema,
            ["order_id", "period"],
            LARGE_TABLE_BUCKETS,
        )
        self.timers = UpsertTable(
            spark, f"{root}/timers", "due bigint, order_id bigint", ["due", "order_id"]
        )
        self.arrivals = UpsertTable(
            spark, f"{root}/arrivals", "latest_micros bigint", ["latest_micros"]
        )
        notice_schema = f"sequence bigint, {_ALERT_COLUMNS}, notice string"
        self.notices = UpsertTable(
            spark,
            f"{root}/notices",
            notice_schema,
            ["sequence", "event_id"],
            LARGE_TABLE_BUCKETS,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": foreach_batch_writer(
                stream_df,
                self._update,
                self.activity,
                self.timers,
                self.arrivals,
                self.notices,
            )
        }

    def result(self) -> DataFrame:
        """Return the alerts that have been raised and not retracted."""
        return self._alerts(self.activity.read(), self._clock())

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.write(
            batch_id,
            batch_df.agg(F.max(unix_micros("arrived_at")).alias("latest_micros")),
        )
        previous_micros = self._clock(before=batch_id)
        current_micros = self._clock(before=batch_id + 1)
        events_df = filter_valid_rows(batch_df, CART).select(
            "order_id",
            period_number("order_date", self.silence).alias("period"),
            col("order_date").alias("first_at"),
            struct("order_date", "event_id", "order_status").alias("last"),
        )
        updates_df = materialize(self._per_period(events_df))
        existing_df = materialize(self.activity.rows_of(updates_df, before=batch_id))
        resumed_at = lead("first_at").over(
            Window.partitionBy("order_id").orderBy("period")
        )
        merged_df = self._per_period(
            existing_df.drop("resumed_at").unionByName(updates_df)
        ).withColumn("resumed_at", resumed_at)
        self.activity.write(batch_id, merged_df.exceptAll(existing_df))

        candidate_alerts_df = self._alerts(merged_df, _AFTER_ANY_TIME).withColumn(
            "due", unix_micros("alert_at")
        )
        self.timers.write(
            batch_id, candidate_alerts_df.filter(col("due") > current_micros)
        )
        expired_timers_df = self.timers.read(before=batch_id).filter(
            col("due").between(previous_micros + 1, current_micros)
        )
        timer_activity_df = self.activity.rows_of(
            materialize(expired_timers_df.join(updates_df, "order_id", "left_anti")),
            before=batch_id,
        )
        old_alerts_df = self._alerts(
            existing_df.unionByName(timer_activity_df), previous_micros
        )
        new_alerts_df = self._alerts(
            merged_df.unionByName(timer_activity_df), current_micros
        )
        self.notices.write(
            batch_id,
            self._differences(old_alerts_df, new_alerts_df).withColumn(
                "sequence", lit(batch_id)
            ),
        )

    def _clock(self, before: int | None = None) -> int:
        (latest_micros,) = (
            self.arrivals.read(before).agg(F.max("latest_micros")).first()
        )
        return _BEFORE_ANY_TIME if latest_micros is None else latest_micros

    def _alerts(self, activity_df: DataFrame, as_of_micros: int) -> DataFrame:
        deadline = unix_micros("last.order_date") + to_microseconds(self.silence)
        is_idle = coalesce(unix_micros("resumed_at") > deadline, lit(True))
        return activity_df.filter(
            col("last.order_status").isin(*OPEN_STATUSES)
            & is_idle
            & (deadline <= as_of_micros)
        ).select(
            "last.event_id",
            "order_id",
            "last.order_status",
            timestamp_micros(deadline).alias("alert_at"),
            "resumed_at",
        )

    @staticmethod
    def _per_period(activity_df: DataFrame) -> DataFrame:
        return activity_df.groupBy("order_id", "period").agg(
            F.min("first_at").alias("first_at"), F.max("last").alias("last")
        )

    @staticmethod
    def _differences(old_alerts_df: DataFrame, new_alerts_df: DataFrame) -> DataFrame:
        return (
            old_alerts_df.withColumn("notice", lit("withdrawn"))
            .unionByName(new_alerts_df.withColumn("notice", lit("raised")))
            .groupBy("event_id", "order_id", "order_status", "alert_at")
            .agg(F.min("notice").alias("notice"), count("*").alias("sides"))
            .filter("sides = 1")
        )
