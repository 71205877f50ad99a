"""Streaming jobs that track the current state of each cart and the stock reserved by open carts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import ABANDONED, CART, OPEN_STATUSES, PENDING
from cartlake.functions.masking import MaskingKey
from cartlake.functions.numbers import decompose_double, finite_or_null, total
from cartlake.operators.dedup import deduplicate_within_arrow_batches
from cartlake.operators.validation import filter_valid_rows
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import StreamJob, foreach_batch_writer, upsert_writer
from cartlake.streaming.tables import (
    LARGE_TABLE_BUCKETS,
    DoubleBufferedTable,
    UpsertTable,
)


class OrderState(StreamJob):
    """Maintains one row per order from its latest event by event time, so late events never overwrite newer state."""

    def __init__(self, spark: SparkSession, root: str, key: MaskingKey):
        super().__init__(spark, root)
        self.key = key

    @cached_property
    def orders(self) -> UpsertTable:
        schema = (
            "order_id bigint, last_event_id bigint, session_id string, order_status string, is_abandoned boolean, "
            "ever_abandoned boolean, opened_at timestamp, updated_at timestamp"
        )
        return UpsertTable(
            self.spark, f"{self.root}/orders", schema, ["order_id"], LARGE_TABLE_BUCKETS
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the writers. Duplicates don't affect min or max, so redelivered events need no deduplication."""
        events_df = filter_valid_rows(stream_df, CART).withColumns(
            {
                "session_id": self.key.digest("session_id"),
                "is_abandoned": col("order_status").eqNullSafe(ABANDONED),
            }
        )
        event_struct = struct(
            col("order_date").alias("updated_at"),
            col("event_id").alias("last_event_id"),
            "session_id",
            "order_status",
            "is_abandoned",
        )
        orders_df = events_df.groupBy("order_id").agg(
            F.max(event_struct).alias("deciding"),
            F.max("is_abandoned").alias("ever_abandoned"),
            F.min("order_date").alias("opened_at"),
        )
        return {
            "orders": upsert_writer(orders_df.select("*", "deciding.*"), self.orders),
            "quarantine": self.quarantine_writer(stream_df),
        }

    def result(self) -> DataFrame:
        return self.orders.read()


class HeldStock(StreamJob):
    """Tracks stock reserved by open carts per department. Closing a cart releases it and resuming reserves it again.

    The contents of all carts are stored, but each micro-batch reads only the orders it affects and applies the delta
    to the totals. Values are summed exactly, as integer multiples of powers of two, to avoid floating-point drift.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        base_schema = (
            "order_id bigint, product_department string, items bigint, value double"
        )
        latest_field = "latest struct<order_date: timestamp, event_id: bigint, order_status: string>"
        keys = ["order_id", "product_department"]
        self.contents = UpsertTable(
            spark,
            f"{root}/contents",
            f"{base_schema}, {latest_field}",
            keys,
            LARGE_TABLE_BUCKETS,
        )
        totals_schema = "product_department string, power int, orders bigint, items bigint, multiple decimal(38,0)"
        self.totals = DoubleBufferedTable(spark, f"{root}/totals", totals_schema)
        self.view = self.dataset(
            "held_stock",
            "product_department string, open_orders bigint, held_items bigint, held_value double",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = filter_valid_rows(stream_df, CART)
        item_key = ["order_id", "product_department", "item_price", "order_date"]
        new_items_df = (
            deduplicate_within_arrow_batches(
                events_df.filter(col("order_status") == PENDING).select(*item_key),
                item_key,
            )
            .dropDuplicates()
            .select(
                "order_id",
                "product_department",
                lit(1).alias("items"),
                finite_or_null("item_price").alias("value"),
            )
        )
        event_struct = struct("order_date", "event_id", "order_status").alias("latest")
        updates_df = new_items_df.unionByName(
            events_df.select("order_id", "product_department", event_struct),
            allowMissingColumns=True,
        )
        return {
            "held_stock": foreach_batch_writer(updates_df, self._update, self.contents)
        }

    def result(self) -> DataFrame:
        return self.view.read()

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(self._summed(updates_df))
        existing_df = materialize(self.contents.rows_of(updates_df, before=batch_id))
        merged_df = materialize(self._summed(existing_df.unionByName(updates_df)))
        self.contents.write(batch_id, merged_df)
        combined_df = (
            self.totals.before(batch_id)
            .union(self._held(merged_df, 1))
            .union(self._held(existing_df, -1))
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("orders", "items", "multiple")
        )
        totals_df = (
            combined_df.groupBy("product_department", "power")
            .agg(*sum_exprs)
            .filter("orders > 0")
        )
        by_department = self.totals.write(batch_id, totals_df).groupBy(
            "product_department"
        )
        self.view.replace(
            by_department.agg(
                F.sum("orders").alias("open_orders"),
                F.sum("items").alias("held_items"),
                F.sum(expr("double(multiple) * pow(2, power)")).alias("held_value"),
            )
        )

    @staticmethod
    def _held(contents_df: DataFrame, sign: int) -> DataFrame:
        """Return the signed contributions of open carts to the totals. Expects one row per order and department."""
        latest_status = F.max("latest").over(Window.partitionBy("order_id"))[
            "order_status"
        ]
        open_carts_df = contents_df.withColumn(
            "is_open", latest_status.isin(*OPEN_STATUSES)
        ).filter("is_open AND items > 0")
        exponent, mantissa = decompose_double(zeroifnull("value"))
        return open_carts_df.select(
            "product_department",
            exponent,
            lit(sign),
            sign * col("items"),
            sign * mantissa,
        )

    @staticmethod
    def _summed(contents_df: DataFrame) -> DataFrame:
        return contents_df.groupBy("order_id", "product_department").agg(
            total("items").alias("items"),
            F.sum("value").alias("value"),
            F.max("latest").alias("latest"),
        )
