"""Sketch-based analytics that avoid storing or sorting every value."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from cartlake.declarations import ABANDONED, ACTION_KEY
from cartlake.functions.numbers import finite_or_null
from cartlake.functions.times import utc_day
from cartlake.operators.bloom import (
    FILTER_COLUMNS,
    build_filter,
    probe_filter,
    add_fingerprint,
)
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import cached, materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


class SessionSketches:
    """Stored HyperLogLog sketches of abandoning sessions, one per day and department."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "day date, product_department string, abandoned_count bigint, sketch binary"
        )
        self.dataset = Dataset(spark, path, schema)

    def write(self, events: DataFrame) -> None:
        self.dataset.replace(
            events.filter(col("order_status") == ABANDONED)
            .groupBy(utc_day("order_date").alias("day"), "product_department")
            .agg(
                count("*").alias("abandoned_count"),
                hll_sketch_agg("session_id", _SKETCH_BITS).alias("sketch"),
            )
        )

    def rolling(self) -> DataFrame:
        """Merge the stored sketches to estimate daily and trailing 7-day distinct sessions, per department and overall."""
        is_same_day = col("days_later") == 0
        return (
            self.dataset.read()
            .withColumn("days_later", explode(sequence(lit(0), lit(6))))
            .withColumn("day", date_add("day", "days_later"))
            .groupingSets(
                [["day", "product_department"], ["day"]], "day", "product_department"
            )
            .agg(
                (grouping("product_department") == 1).alias("all_departments"),
                F.sum(when(is_same_day, col("abandoned_count"))).alias(
                    "abandoned_count"
                ),
                hll_sketch_estimate(
                    hll_union_agg(when(is_same_day, col("sketch")))
                ).alias("sessions_1d"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("sessions_7d"),
            )
            .dropna(subset="abandoned_count")
            .select(
                "day",
                "all_departments",
                "product_department",
                "abandoned_count",
                "sessions_1d",
                "sessions_7d",
            )
        )


class ActionFilter:
    """A stored Bloom filter of historical actions. Uses a few bytes per action and holds no plaintext values."""

    def __init__(self, spark: SparkSession, path: str):
        self.dataset = Dataset(spark, path, FILTER_COLUMNS)

    def write(self, history: DataFrame) -> None:
        with cached(
            add_fingerprint(history, ACTION_KEY).drop(*history.columns)
        ) as fingerprints:
            self.dataset.replace(build_filter(fingerprints))

    def screen(self, events: DataFrame) -> DataFrame:
        """Add a ``maybe_seen`` flag. There are no false negatives, so unflagged actions need no exact check."""
        return probe_filter(events, ACTION_KEY, self.dataset.read(), "maybe_seen")


def price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of finite prices per department, for abandoned and non-abandoned items, in one pass."""
    quantiles = percentile_approx("item_price", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        events.filter(finite_or_null("item_price").isNotNull())
        .groupBy(
            "product_department",
            col("order_status").eqNullSafe(ABANDONED).alias("is_abandoned"),
        )
        .agg(
            count("*").alias("prices"),
            F.min("item_price").alias("min_price"),
            F.max("item_price").alias("max_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def heavy_hitter_products(
    export: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of all abandoned items.

    A fixed-size Misra-Gries summary selects the candidates, and only those are counted. Shuffle size is therefore
    independent of catalogue size, and the reported counts are exact.
    """
    items = materialize(
        export.filter(col("order_status") == ABANDONED).select("product_id")
    )
    total_rows = items.count()
    summary = items.freqItems(["product_id"], float(min_share) / 2).toDF("candidates")
    # Safe to broadcast: the summary holds at most 2 / min_share products.
    candidates = broadcast(summary.select(explode("candidates").alias("product_id")))
    return (
        items.join(candidates, "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(
            col("estimated_rows") * min_share.denominator
            >= total_rows * min_share.numerator
        )
    )
