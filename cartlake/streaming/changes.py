"""Incrementally maintain abandonment counts from a CDC stream of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import ABANDONED, CART
from cartlake.functions.numbers import total
from cartlake.operators.dedup import keep_last_per_key
from cartlake.operators.validation import REASON, validate
from cartlake.plans.changes import DELETE, row_changes
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import StreamJob, foreach_batch_writer
from cartlake.streaming.tables import LARGE_TABLE_BUCKETS, UpsertTable

_COUNTS = ("initial_count", "abandoned_count")


class ChangeMetrics(StreamJob):
    """Counts abandoned items per department, seeded once from ``initial``, a snapshot of the source's valid events.

    For each row, the job stores the last applied change and the department it is counted in. A newer change retracts
    the row's previous contribution and adds its current one. Stale changes are ignored, however late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        super().__init__(spark, root)
        self.initial = initial
        row_schema = (
            "row_id bigint, change_id bigint, counts boolean, product_department string"
        )
        self.rows = UpsertTable(
            spark, f"{root}/rows", row_schema, ["row_id"], LARGE_TABLE_BUCKETS
        )
        metrics_schema = (
            "product_department string, initial_count bigint, abandoned_count bigint"
        )
        self.metrics = UpsertTable(
            spark, f"{root}/metrics", metrics_schema, ["product_department"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_abandoned = col("order_status").eqNullSafe(ABANDONED)
        self.rows.seed(
            self.initial.filter(is_abandoned).withColumns(
                {"change_id": lit(None), "counts": lit(True)}
            )
        )
        initial_by_department = self.rows.read(before=0).groupBy("product_department")
        self.metrics.seed(
            initial_by_department.agg(*(count("*").alias(name) for name in _COUNTS))
        )
        is_counted = (col("change_type") != DELETE) & isnull(REASON) & is_abandoned
        changes_df = (
            validate(row_changes(stream_df), CART)
            .withColumn("counts", is_counted)
            .select(*self.rows.schema.names)
        )
        return {
            "metrics": foreach_batch_writer(
                changes_df, self._update, self.rows, self.metrics
            )
        }

    def result(self) -> DataFrame:
        return self.metrics.read().filter("initial_count > 0 OR abandoned_count > 0")

    def _update(self, changes_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(
            keep_last_per_key(changes_df, ["row_id"], ["change_id"])
        )
        existing_df = self.rows.rows_of(latest_df, before=batch_id).select(
            "row_id", struct("*").alias("old")
        )
        joined_df = latest_df.join(existing_df, "row_id", "left")
        updates_df = materialize(
            joined_df.filter("old.change_id IS NULL OR change_id > old.change_id")
        )
        self.rows.write(batch_id, updates_df)
        increments_df = updates_df.filter("counts").selectExpr(
            "product_department", "1 AS abandoned_count"
        )
        decrements_df = updates_df.filter("old.counts").selectExpr(
            "old.product_department", "-1 AS abandoned_count"
        )
        combined_df = self.metrics.read(before=batch_id).unionByName(
            increments_df.union(decrements_df), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy("product_department").agg(
            *(total(name).alias(name) for name in _COUNTS)
        )
        self.metrics.write(batch_id, totals_df)
