"""Evaluate the models on holdout data and check for data leakage."""

import json
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from cartlake.models import queries
from cartlake.models.risk import (
    RiskModel,
    build_order_features,
    train_and_evaluate_risk_model,
)
from cartlake.quality.queries import quarantine_repair_suggestions, reject_root_causes
from cartlake.quality.repairs import suggest_repairs
from cartlake.quality.root_causes import explain_surges
from cartlake.sources.shop import read_table, valid_cart_events
from cartlake.storage.scratch import materialize
from tests.comparison import normalize_table, run_sql
from tests.helpers import collect_records, rows_of

FIX_SCHEMA = "fix_id bigint, row_id bigint, column_name string, new_value string, fixed_at timestamp"


def fetch_pandas_df(data_dir: str, sql: str) -> pd.DataFrame:
    return normalize_table(run_sql(data_dir, sql)).to_pandas()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.60), ("sf0.1", 0.65)])
def test_risk_model_meets_minimum_auc(spark, samples, scale, least_area):
    scored_df = (
        queries.abandonment_risk_model(spark, f"{samples}/{scale}")
        .toArrow()
        .to_pandas()
    )
    sql = """
        SELECT order_id, CASE WHEN bool_or(order_status = 'ABANDONED') THEN true
                              WHEN bool_or(order_status = 'COMPLETED') THEN false END AS label
        FROM valid_events GROUP BY order_id HAVING min(order_date) FILTER (order_status = 'PENDING') >= '2024-01-01'"""
    expected_df = fetch_pandas_df(f"{samples}/{scale}", sql)
    assert dict(zip(scored_df.order_id, scored_df.label)) == dict(
        zip(expected_df.order_id, expected_df.label)
    )
    assert scored_df.risk.between(0, 1).all()
    labelled_df = scored_df.dropna()
    is_abandoned = labelled_df.label.astype(bool)
    auc = (
        labelled_df.risk.rank()[is_abandoned].mean() - (is_abandoned.sum() + 1) / 2
    ) / (~is_abandoned).sum()
    assert auc >= least_area


def test_risk_scores_are_deterministic_without_label_leakage(spark, shop, tmp_path):
    def train_and_score(events_df):
        model = RiskModel(spark, str(tmp_path))
        return rows_of(
            train_and_evaluate_risk_model(
                build_order_features(events_df), model, queries.HOLDOUT_START
            ),
            "order_id",
            "risk",
        )

    events_df = materialize(valid_cart_events(spark, shop))
    scores = train_and_score(events_df)
    is_scored = col("order_id").isin([order_id for order_id, _ in scores])
    censored_df = events_df.where(~is_scored | (col("order_status") == "PENDING"))
    assert 0 < json.loads((tmp_path / "quality.json").read_text())["area_under_roc"] < 1
    assert len(scores) > 100 and train_and_score(censored_df.repartition(5)) == scores


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, samples, scale):
    sessions_df = (
        queries.session_segments(spark, f"{samples}/{scale}")
        .toArrow()
        .to_pandas()
        .sort_values("session_id")
    )
    sql = """
        SELECT ${digest:session_id} AS masked, count(DISTINCT order_id) AS orders,
               coalesce(avg(item_price) FILTER (isfinite(item_price)), 0) AS mean_price,
               coalesce(avg(cart_action_count), 0) AS mean_actions,
               count(*) FILTER (order_status = 'ABANDONED') / count(*) AS abandoned_share
        FROM valid_events WHERE session_id <> 's-guest' GROUP BY session_id"""
    expected_df = fetch_pandas_df(f"{samples}/{scale}", sql).sort_values("masked")
    assert list(sessions_df.session_id) == list(expected_df.pop("masked"))
    np.testing.assert_allclose(sessions_df[expected_df.columns], expected_df)
    features = np.column_stack(
        [np.log1p(expected_df.iloc[:, :3]), expected_df.abandoned_share]
    )
    features, segments = (features - features.mean(0)) / features.std(
        0
    ), sessions_df.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    squared_distances = np.column_stack(
        [((features - features[segments == n].mean(0)) ** 2).sum(1) for n in range(4)]
    )
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.58 * (features**2).sum()
    )
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95


def test_forecast_outperforms_recent_mean_baseline(spark, samples):
    daily_df = (
        queries.abandonment_forecast(spark, f"{samples}/sf0.1").toArrow().to_pandas()
    )
    assert daily_df.actual.sum() >= 2000 and (daily_df.forecast >= 0).all()
    assert (daily_df.forecast - daily_df.actual).abs().sum() <= 0.9 * (
        daily_df.baseline - daily_df.actual
    ).abs().sum()


@pytest.mark.parametrize(("scale", "least_gain"), [("sf0.001", 0), ("sf0.1", 1.25)])
def test_recommendations_outperform_bestseller_baseline(
    spark, samples, scale, least_gain
):
    sql = """
        SELECT order_id, first(product_id ORDER BY order_timestamp, row_id) AS first_product,
               list(DISTINCT product_id) AS products, min(order_timestamp) < '2024-01-01' AS learned
        FROM valid_export GROUP BY order_id"""
    orders_df = fetch_pandas_df(f"{samples}/{scale}", sql).set_index("order_id")
    popularity = Counter(
        product
        for products in orders_df.products[orders_df.learned]
        for product in products
    )
    bestsellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )[:6]
    actual = rows_of(queries.cart_product_recommendations(spark, f"{samples}/{scale}"))
    assert {
        order_id: first_product for order_id, first_product, _ in actual
    } == orders_df.first_product[~orders_df.learned].to_dict()
    hits = baseline_hits = 0
    for order_id, first_product, recommendations in actual:
        assert (
            len(set(recommendations) - {first_product}) == len(recommendations) == 5
            and set(recommendations) <= popularity.keys()
        )
        hits += bool(set(recommendations) & set(orders_df.products[order_id]))
        baseline_hits += bool(
            set([p for p in bestsellers if p != first_product][:5])
            & set(orders_df.products[order_id])
        )
    assert hits >= least_gain * baseline_hits


@pytest.mark.parametrize(
    "query",
    [
        queries.abandonment_risk_model,
        queries.session_segments,
        queries.abandonment_forecast,
        queries.cart_product_recommendations,
        quarantine_repair_suggestions,
        reject_root_causes,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()


def test_repair_confidence_is_calibrated_on_holdout_fixes(spark, samples):
    backlog_df = read_table(spark, f"{samples}/sf0.1", "quarantine_backlog")
    fixes_df = read_table(spark, f"{samples}/sf0.1", "quarantine_fixes")
    is_holdout = pmod(F.hash("row_id"), lit(3)) == 0
    holdout_values = {}
    for fix in collect_records(fixes_df.where(is_holdout).dropna(subset="new_value")):
        holdout_values.setdefault((fix["row_id"], fix["column_name"]), set()).add(
            fix["new_value"].strip()
        )
    evaluation_df = pd.DataFrame(
        (
            row["confidence"],
            row["suggested_value"] in holdout_values[row["row_id"], row["column_name"]],
        )
        for row in collect_records(
            suggest_repairs(backlog_df, fixes_df.where(~is_holdout))
        )
        if (row["row_id"], row["column_name"]) in holdout_values
    ).set_axis(["confidence", "right"], axis=1)
    high_confidence_df = evaluation_df[evaluation_df.confidence > 0.5]
    assert len(high_confidence_df) >= 50 and high_confidence_df.right.mean() >= 0.7
    assert evaluation_df.right.mean() == pytest.approx(
        evaluation_df.confidence.mean(), abs=0.07
    )


def test_detects_single_invalid_price_surge_in_sample_feed(spark, samples):
    (cause,) = collect_records(reject_root_causes(spark, f"{samples}/sf0.1"))
    assert cause["column_name"] == "item_price" and cause["share_of_rejects"] > 0.8
    assert cause["ended_at"] - cause["started_at"] < timedelta(days=1)
