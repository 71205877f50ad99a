"""Predict cart abandonment from add-to-cart events."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    exp,
    expr,
    hour,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from cartlake.declarations import ABANDONED, COMPLETED, PENDING
from cartlake.functions.numbers import finite_or_null
from cartlake.functions.times import to_utc_ntz
from cartlake.models.reports import report_model_metrics
from cartlake.operators.joins import lookup_join
from cartlake.operators.sizing import rebalanced
from cartlake.sources.inline import inline_table
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import materialize, scratch_scope

# SQL expressions over the output of build_order_features. Missing values are imputed as 0 and flagged by an indicator.
_FEATURES = {
    "price": "coalesce(log_price, 0)",
    "price_unknown": "log_price IS NULL",
    "clicks": "coalesce(log_clicks, 0)",
    "clicks_squared": "coalesce(least(log_clicks, 4) * log_clicks, 0)",
    "clicks_unknown": "log_clicks IS NULL",
    "items": "ln(items)",
    "many_items": "items >= 15",
    "night": "hour < 6",
}
_DEPARTMENT = "department"
_INTERCEPT = "intercept"
_MODEL_COLUMNS = "feature string, product_department string, weight double"

# Pseudo-count that smooths each department's abandonment rate toward the overall rate, stabilizing small departments.
_PRIOR_ORDERS = 20
# Floating-point sums vary slightly with task completion order. Rounding the weights makes reruns reproducible.
_WEIGHT_DIGITS = 6


def build_order_features(events: DataFrame) -> DataFrame:
    """Build features from add-to-cart events only, for orders that have any. ``label`` is null for open orders."""
    status = col("order_status")

    def when_add_to_cart(value: Column) -> Column:
        return when(status == PENDING, value)

    def mean_log(value: Column) -> Column:
        return avg(when_add_to_cart(log1p(value).cast("decimal(12,8)"))).cast("double")

    orders = events.filter(status.isin(PENDING, ABANDONED, COMPLETED)).groupBy(
        "order_id"
    )
    first_add = F.min(
        when_add_to_cart(struct("order_date", "row_id", "product_department"))
    )
    return orders.agg(
        when(bool_or(status == ABANDONED), True)
        .when(bool_or(status == COMPLETED), False)
        .alias("label"),
        first_add["order_date"].alias("started_at"),
        first_add["product_department"].alias("product_department"),
        hour(to_utc_ntz(first_add["order_date"])).alias("hour"),
        count_if(status == PENDING).alias("items"),
        mean_log(finite_or_null("item_price")).alias("log_price"),
        mean_log(col("cart_action_count")).alias("log_clicks"),
    ).filter("items > 0")


def _feature_expr(feature: str) -> Column:
    return expr("1D" if feature == _INTERCEPT else f"double({_FEATURES[feature]})")


class RiskModel:
    """A logistic regression model, stored as a human-readable table of weights.

    Each department's weight is its log odds ratio against the whole shop, times a single coefficient that is fitted
    with the other features.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.weights = Dataset(spark, f"{root}/weights", _MODEL_COLUMNS)

    @scratch_scope()
    def train(self, orders: DataFrame) -> None:
        """Fit the model on labelled orders and store it. Fall back to the base rate if either class is missing."""
        labelled_df = orders.dropna(subset="label")
        abandoned_count, completed_count = labelled_df.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        if abandoned_count and completed_count:
            weights = self._fit(
                labelled_df, abandoned_count / (abandoned_count + completed_count)
            )
        else:
            intercept_rows = [
                (
                    _INTERCEPT,
                    None,
                    math.log((abandoned_count + 1) / (completed_count + 1)),
                )
            ]
            weights = inline_table(orders.sparkSession, intercept_rows, _MODEL_COLUMNS)
        self.weights.replace(weights, rebalanced)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the abandonment probability predicted by the stored model."""
        weights = self.weights.read()
        is_department = col("feature") == _DEPARTMENT
        global_weights = sorted(
            weights.filter(~is_department).select("feature", "weight").collect()
        )
        joined_df = lookup_join(
            orders,
            weights.filter(is_department).drop("feature"),
            ["product_department"],
            "left",
        )
        log_odds = zeroifnull("weight") + sum(
            weight * _feature_expr(feature) for feature, weight in global_weights
        )
        return joined_df.withColumn("risk", 1 / (1 + exp(-log_odds))).drop("weight")

    @staticmethod
    def _fit(labelled_df: DataFrame, base_rate: float) -> DataFrame:
        scaled_abandoned = count_if("label") / base_rate
        scaled_completed = count_if(~col("label")) / (1 - base_rate)
        log_odds = log(
            (scaled_abandoned + _PRIOR_ORDERS) / (scaled_completed + _PRIOR_ORDERS)
        )
        departments = materialize(
            labelled_df.groupBy("product_department").agg(log_odds.alias("log_odds"))
        )
        features = array_to_vector(
            array(*map(_feature_expr, _FEATURES), "log_odds")
        ).alias("features")
        training_df = lookup_join(
            labelled_df, departments, ["product_department"]
        ).select(col("label").cast("double"), features)
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(training_df)
        *global_weights, department_coef = (
            round(float(weight), _WEIGHT_DIGITS)
            for weight in [model.intercept, *model.coefficients]
        )
        rows = [
            (feature, None, weight)
            for feature, weight in zip([_INTERCEPT, *_FEATURES], global_weights)
        ]
        department_weights = departments.select(
            lit(_DEPARTMENT), "product_department", department_coef * col("log_odds")
        )
        return inline_table(labelled_df.sparkSession, rows, _MODEL_COLUMNS).union(
            department_weights
        )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that an abandoned order scores higher than a completed one."""
    labelled_df = predictions.dropna(subset="label").select(
        "risk", col("label").cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)


def train_and_evaluate_risk_model(
    orders: DataFrame, model: RiskModel, cutoff: datetime
) -> DataFrame:
    """Train on the features of orders started before ``cutoff``, score the holdout set and report its ROC AUC."""
    model.train(orders.filter(col("started_at") < cutoff))
    predictions = model.score(orders.filter(col("started_at") >= cutoff)).select(
        "order_id", "label", "risk"
    )
    report_model_metrics(
        orders.sparkSession,
        model.root,
        cutoff,
        area_under_roc=area_under_roc(predictions),
    )
    return predictions
