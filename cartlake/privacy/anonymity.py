"""Measure the risk of re-identifying shoppers from unmasked columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from cartlake.functions.numbers import total

QUASI_IDENTIFIERS = ("item_price", "cart_action_count", "order_status")


def compute_reidentification_risk(
    events: DataFrame, quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS, k: int = 5
) -> DataFrame:
    """Count events per department whose quasi-identifiers are shared by fewer than ``k`` sessions (k-anonymity).

    An equivalence class is one combination of department and quasi-identifier values. Results are the same for masked
    and unmasked events.
    """
    equivalence_classes = events.groupBy("product_department", *quasi_identifiers).agg(
        count("*").alias("rows"), count_distinct("session_id").alias("sessions")
    )
    row_count = col("rows")
    session_count = col("sessions")
    return equivalence_classes.groupBy("product_department").agg(
        count("*").alias("classes"),
        F.sum(row_count).alias("event_rows"),
        count_if(session_count < k).alias("risky_classes"),
        total(when(session_count < k, row_count)).alias("risky_rows"),
        total(when(session_count == 1, row_count)).alias("single_session_rows"),
        F.min(session_count).alias("smallest_class"),
    )
