"""Report payments that recover an abandoned cart."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import ABANDONED, CART, COMPLETED
from cartlake.functions.times import to_microseconds
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordered import running_max
from cartlake.operators.validation import filter_valid_rows
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import StreamJob, foreach_batch_writer
from cartlake.streaming.tables import LARGE_TABLE_BUCKETS, UpsertTable

# Terminal event types, in tie-break order for equal timestamps. Payments sort first, so they only match strictly
# earlier abandonments. History sorts last, so it takes precedence when both sources contain the abandonment.
_PAID, _LEFT_IN_FEED, _LEFT_IN_HISTORY = range(3)


class RecoveredCarts(StreamJob):
    """Matches each payment in the feed to its order's latest abandonment at most ``within`` before it.

    The abandonment may come from the static ``history`` of valid events or from the feed, and may arrive after the
    payment. Each micro-batch re-evaluates the payments that its events could affect. Matching uses a running maximum
    to avoid a many-to-many join between payments and abandonments on orders with many events.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        within: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, root)
        self.history = history
        self.reach = to_microseconds(within)
        endings_schema = "order_id bigint, at bigint, kind int, event_id bigint"
        keys = ["order_id", "at", "kind", "event_id"]
        self.endings = UpsertTable(
            spark, f"{root}/endings", endings_schema, keys, LARGE_TABLE_BUCKETS
        )
        recoveries_schema = "event_id bigint, order_id bigint, completed_at timestamp, abandoned_at timestamp, abandoned_in string"
        self.recoveries = UpsertTable(
            spark,
            f"{root}/recoveries",
            recoveries_schema,
            ["event_id"],
            LARGE_TABLE_BUCKETS,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        status = col("order_status")
        self.endings.seed(
            self._endings(
                self.history.filter(status == ABANDONED), _LEFT_IN_HISTORY
            ).distinct()
        )
        events_df = self._endings(
            filter_valid_rows(stream, CART).filter(status.isin(ABANDONED, COMPLETED)),
            _LEFT_IN_FEED,
        )
        return {
            "recoveries": foreach_batch_writer(
                events_df, self._update, self.endings, self.recoveries
            )
        }

    def result(self) -> DataFrame:
        return self.recoveries.read()

    @staticmethod
    def _endings(events_df: DataFrame, abandoned_kind: int) -> DataFrame:
        is_paid = col("order_status") == COMPLETED
        event_id = col("event_id") if "event_id" in events_df.columns else lit(0)
        return events_df.select(
            "order_id",
            unix_micros("order_date").alias("at"),
            when(is_paid, _PAID).otherwise(abandoned_kind).alias("kind"),
            when(is_paid, event_id).otherwise(0).alias("event_id"),
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct())
        self.endings.write(batch_id, new_df)
        bounds_df = new_df.groupBy("order_id").agg(
            F.min("at").alias("earliest_new"), F.max("at").alias("latest_new")
        )
        candidates_df = lookup_join(
            self.endings.rows_of(new_df), bounds_df, ["order_id"]
        ).filter(
            col("at").between(
                col("earliest_new") - self.reach, col("latest_new") + self.reach
            )
        )
        abandonment = when(col("kind") != _PAID, struct("at", "kind"))
        tagged_df = materialize(candidates_df.withColumn("abandonment", abandonment))
        matched_df = running_max(
            tagged_df, ["order_id"], ["at", "kind", "event_id"], latest="abandonment"
        )
        recovered_df = matched_df.filter(
            f"kind = {_PAID} AND at >= earliest_new AND at - latest.at <= {self.reach}"
        )
        self.recoveries.write(
            batch_id,
            recovered_df.withColumns(
                {
                    "completed_at": timestamp_micros("at"),
                    "abandoned_at": timestamp_micros("latest.at"),
                    "abandoned_in": when(
                        col("latest.kind") == _LEFT_IN_HISTORY, "history"
                    ).otherwise("feed"),
                }
            ),
        )
