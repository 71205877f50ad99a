"""Predefined model queries over the shop's tables, which cover November 2023 to January 2024."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.masking import MaskingKey
from cartlake.models.forecast import forecast_abandonment
from cartlake.models.recommendations import Recommender, train_and_evaluate_recommender
from cartlake.models.risk import (
    RiskModel,
    build_order_features,
    train_and_evaluate_risk_model,
)
from cartlake.models.segments import SegmentationModel, build_session_features
from cartlake.sources.shop import SAMPLE_KEY, valid_cart_events, valid_order_export
from cartlake.storage.scratch import materialize, new_folder

HOLDOUT_START = datetime(2024, 1, 1, tzinfo=UTC)
FORECAST_TRAINING_RANGE = date(2023, 11, 1), date(2024, 1, 17)


def abandonment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict abandonment risk for orders from January onward, using a model trained on earlier orders."""
    orders = materialize(build_order_features(valid_cart_events(spark, data_dir)))
    return train_and_evaluate_risk_model(
        orders, RiskModel(spark, f"{new_folder(spark)}/risk_model"), HOLDOUT_START
    )


def session_segments(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Cluster sessions into four segments and return each session's masked ID, features and segment."""
    session_features = build_session_features(valid_cart_events(spark, data_dir))
    sessions = materialize(
        session_features.withColumn(
            "session_id", MaskingKey(secret).digest("session_id")
        )
    )
    model = SegmentationModel(spark, f"{new_folder(spark)}/segment_centres")
    model.train(sessions)
    return model.assign(sessions)


def abandonment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, baseline and actual abandoned item counts per department for the last two weeks of January."""
    return forecast_abandonment(
        valid_cart_events(spark, data_dir), *FORECAST_TRAINING_RANGE
    )


def cart_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products for each order from January onward, using a model trained on earlier orders."""
    model = Recommender(spark, f"{new_folder(spark)}/companion_lists")
    return train_and_evaluate_recommender(
        valid_order_export(spark, data_dir), model, HOLDOUT_START
    )
