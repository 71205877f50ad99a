"""Compare how the deduplication key and scope affect which rows a load keeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, pmod, struct, when

from cartlake.declarations import ABANDONED
from cartlake.functions.numbers import total
from cartlake.operators.batches import BATCH_GROUP, BATCH_ID
from cartlake.operators.sizing import compute_num_tasks

_SHORT_KEY = ("order_status", "order_date")
_LONG_KEY = (*_SHORT_KEY, "session_id")


def compare_dedup_policies(
    events: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Count the rows kept and dropped for each dedup scope and key, given valid rows from ``assign_batch_ids``.

    ``dropped_other_session`` counts rows dropped as duplicates of another shopper's action, which happens when the key
    omits the session.

    Args:
        row_count: Approximate number of events, to avoid counting them. Used only to set the number of tasks.
    """
    num_tasks = compute_num_tasks(
        events.sparkSession, events.count() if row_count is None else row_count
    )
    actions = events.withColumns({"size": lit(1), "first_row_id": col("row_id")})
    batch_columns = [BATCH_GROUP, BATCH_ID]
    batch_aggregates = _aggregate_by_short_key(
        _aggregate_by_long_key(actions, batch_columns), batch_columns
    )
    return _summarize_both_keys(batch_aggregates, "batch").union(
        _summarize_both_keys(_aggregate_globally(actions, num_tasks), "global")
    )


def _aggregate_globally(actions: DataFrame, num_tasks: int) -> DataFrame:
    """Aggregate by dedup key across all batches.

    Keys are nearly unique, so the number of tasks must scale with the source. Each task pre-aggregates before the
    shuffle, so it emits only one row for a hot key.
    """
    partition_id = pmod(F.hash(*_LONG_KEY), lit(num_tasks))
    repartitioned = (
        _aggregate_by_long_key(actions, [BATCH_GROUP])
        .withColumn("_task", partition_id)
        .repartitionById(num_tasks, "_task")
    )
    partial_aggregates = _aggregate_by_short_key(
        _aggregate_by_long_key(repartitioned, ["_task"]), ["_task"]
    )
    return _aggregate_by_short_key(
        partial_aggregates.repartition(num_tasks, *_SHORT_KEY), []
    )


def _aggregate_by_long_key(
    groups: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    aggregated = groups.groupBy(*scope_columns, *_LONG_KEY).agg(
        F.sum("size").alias("size"), F.min("first_row_id").alias("first_row_id")
    )
    return aggregated.withColumns({"sessions": lit(1), "of_first_session": col("size")})


def _aggregate_by_short_key(
    groups: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    return groups.groupBy(*scope_columns, *_SHORT_KEY).agg(
        F.sum("size").alias("size"),
        F.min("first_row_id").alias("first_row_id"),
        F.sum("sessions").alias("sessions"),
        min_by("of_first_session", "first_row_id").alias("of_first_session"),
    )


def _summarize_both_keys(groups: DataFrame, scope: str) -> DataFrame:
    """Summarize both dedup keys. Long-key groups roll up into short-key groups, so they share one aggregation chain."""

    def build_policy_metrics(
        dedup_key: str, kept_count: Column, dropped_other_session: Column
    ) -> Column:
        return struct(
            lit(scope).alias("scope"),
            lit(dedup_key).alias("dedup_key"),
            total(kept_count).alias("kept_rows"),
            total(col("size") - kept_count).alias("dropped_rows"),
            total(dropped_other_session).alias("dropped_other_session"),
            total(when(col("order_status") == ABANDONED, kept_count)).alias(
                "abandoned_count"
            ),
        )

    policies = array(
        build_policy_metrics(
            "status_date", lit(1), col("size") - col("of_first_session")
        ),
        build_policy_metrics("session_status_date", col("sessions"), lit(0)),
    )
    return groups.agg(policies.alias("policies")).select(inline("policies"))
