"""Cluster sessions into segments by shopping behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    zeroifnull,
)

from cartlake.declarations import ABANDONED, GUEST_SESSION
from cartlake.functions.numbers import finite_or_null
from cartlake.operators.sizing import rebalanced
from cartlake.sources.inline import inline_table
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import cached

# SQL expressions over the output of build_session_features. The mean price can overflow to infinity, so its log is
# capped at 710, which exceeds the log of any finite double.
_FEATURES = (
    "log1p(orders)",
    "least(log1p(mean_price), 710)",
    "log1p(mean_actions)",
    "abandoned_share",
)
_MODEL_COLUMNS = (
    "segment int, centre array<double>, means array<double>, scales array<double>"
)
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute order count, mean price, mean clicks and abandoned share per session, excluding the shared guest session."""
    return (
        events.filter(col("session_id") != GUEST_SESSION)
        .groupBy("session_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            zeroifnull(avg(finite_or_null("item_price"))).alias("mean_price"),
            zeroifnull(avg("cart_action_count")).alias("mean_actions"),
            avg(col("order_status").eqNullSafe(ABANDONED).cast("int")).alias(
                "abandoned_share"
            ),
        )
    )


def _standardized_feature_exprs(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"(({feature}) - ({mean!r}D)) * {scale!r}D"
        for feature, mean, scale in zip(_FEATURES, means, scales)
    ]


class SegmentationModel:
    """A k-means model, stored as centroids with the means and scales used to standardize session features."""

    def __init__(self, spark: SparkSession, path: str):
        self.centres = Dataset(spark, path, _MODEL_COLUMNS)

    def train(
        self, sessions: DataFrame, num_clusters: int = 4, num_runs: int = 3
    ) -> None:
        """Fit and store the centroids. K-means can converge to a poor local optimum, so keep the best of several runs."""
        statistics = (
            array(*(F.expr(f"{agg_name}({feature})") for feature in _FEATURES))
            for agg_name in ("avg", "stddev_pop")
        )
        session_count, means, stddevs = sessions.agg(count("*"), *statistics).first()
        centroid_rows = []
        if session_count:
            scales = [
                1 / stddev if stddev > _CONSTANT_FEATURE_THRESHOLD else 0.0
                for stddev in stddevs
            ]
            features = array_to_vector(
                array(*map(F.expr, _standardized_feature_exprs(means, scales)))
            ).alias("features")
            with cached(sessions.select(features)) as training_df:
                models = [
                    KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02).fit(
                        training_df
                    )
                    for seed in range(num_runs)
                ]
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            centroids = sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
            centroid_rows = [
                (segment, centroid, means, scales)
                for segment, centroid in enumerate(centroids)
            ]
        self.centres.replace(
            inline_table(sessions.sparkSession, centroid_rows, _MODEL_COLUMNS),
            rebalanced,
        )

    def assign(self, sessions: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest stored centroid."""

        def squared_distance(
            centroid: list[float], means: list[float], scales: list[float]
        ) -> Column:
            feature_exprs = _standardized_feature_exprs(means, scales)
            return F.expr(
                " + ".join(
                    f"pow({expr} - ({coordinate!r}D), 2)"
                    for expr, coordinate in zip(feature_exprs, centroid)
                )
            )

        distances = array(
            *(
                squared_distance(*params)
                for _, *params in sorted(self.centres.read().collect())
            )
        )
        distances = distances.cast("array<double>")
        return sessions.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )
