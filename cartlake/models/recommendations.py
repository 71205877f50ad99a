"""Recommend additional products for a cart based on its first item.

A product's score is its co-occurrence count (the number of carts in which it followed that first item) plus a
department-level prior: the affinity between the two departments, times the product's share of its department. Most
products are too rare to have co-occurrence data, so the prior determines their recommendations. Only the first item
is paired with the others, so the cost is linear in cart size rather than quadratic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    struct,
)

from cartlake.models.reports import report_model_metrics
from cartlake.operators.dedup import (
    keep_first_per_key,
    keep_last_per_key,
    top_n_per_key,
)
from cartlake.operators.events import union_sources
from cartlake.operators.joins import lookup_join
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import materialize, scratch_scope

NUM_RECOMMENDATIONS = 5
# Keep one extra candidate, because a list may contain the cart's own first item.
_NUM_CANDIDATES = NUM_RECOMMENDATIONS + 1
# Weight of the prior, as a pseudo-count of carts that start with the product.
_PRIOR_CARTS = 500

_PRODUCT = "product"
_DEPARTMENT = "department"
_SHOP = "shop"
_LIST_COLUMNS = "level string, start string, products array<string>"


def build_cart_items(order_export: DataFrame) -> DataFrame:
    """Return each order's distinct products and their departments, joined with its first item and start time."""
    columns = [
        "order_id",
        "product_id",
        "product_department",
        "order_timestamp",
        "row_id",
    ]
    items = materialize(
        keep_first_per_key(
            order_export.select(*columns),
            ["order_id", "product_id"],
            ["order_timestamp", "row_id"],
        )
    )
    first_items = keep_first_per_key(
        items, ["order_id"], ["order_timestamp", "row_id"]
    ).drop("row_id")
    first_items = first_items.toDF(
        "order_id", "first_product", "first_department", "started_at"
    )
    return lookup_join(items, first_items, ["order_id"]).drop(
        "order_timestamp", "row_id"
    )


class Recommender:
    """A co-occurrence recommender, stored as ranked candidate lists at product, department and shop level."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.lists = Dataset(spark, f"{root}/lists", _LIST_COLUMNS)

    @scratch_scope()
    def train(self, items: DataFrame) -> None:
        """Build and store the candidate lists from the output of ``build_cart_items``, which is read several times."""
        product_stats = materialize(_compute_product_stats(items))
        affinity = materialize(_compute_department_affinity(items))
        top_products = top_n_per_key(
            product_stats,
            ["product_department"],
            [desc("share"), "product_id"],
            _NUM_CANDIDATES,
        )
        priors = affinity.join(top_products, "product_department").selectExpr(
            "first_department AS start", "product_id", "flow * share AS score"
        )
        department_scores = materialize(_top_candidates(priors))
        scores = {
            _PRODUCT: _top_candidates(
                _score_products(items, product_stats, affinity, department_scores)
            ),
            _DEPARTMENT: department_scores,
            _SHOP: product_stats.orderBy(desc("carts"), "product_id")
            .limit(_NUM_CANDIDATES)
            .selectExpr("'' AS start", "product_id", "double(carts) AS score"),
        }
        ranked_products = array_sort(collect_list(struct(-col("score"), "product_id")))[
            "product_id"
        ]
        candidate_lists = (
            union_sources(scores)
            .groupBy(col("source").alias("level"), "start")
            .agg(ranked_products.alias("products"))
        )
        self.lists.replace(candidate_lists)

    def suggest(self, carts: DataFrame) -> DataFrame:
        """Add ``suggestions`` for ``first_product``, and ``bestsellers`` as a baseline."""
        candidate_lists = self.lists.read()
        for level, join_key in (
            (_PRODUCT, "first_product"),
            (_DEPARTMENT, "first_department"),
        ):
            lookup_df = (
                candidate_lists.filter(col("level") == level)
                .select("start", "products")
                .toDF(join_key, f"{level}_list")
            )
            carts = lookup_join(carts, lookup_df, [join_key], "left")
        shop_list = (
            candidate_lists.filter(col("level") == _SHOP).select("products").scalar()
        )

        def merge_candidates(*candidates: Column | str) -> Column:
            merged = array_distinct(
                concat(*(coalesce(products, array()) for products in candidates))
            )
            return F.slice(
                array_remove(merged, col("first_product")), 1, NUM_RECOMMENDATIONS
            )

        output_columns = {
            "suggestions": merge_candidates(
                "product_list", "department_list", shop_list
            ),
            "bestsellers": merge_candidates(shop_list),
        }
        return carts.withColumns(output_columns).drop("product_list", "department_list")


def _top_candidates(scores: DataFrame) -> DataFrame:
    return top_n_per_key(
        scores, ["start"], [desc("score"), "product_id"], _NUM_CANDIDATES
    ).drop("rank")


def _compute_product_stats(items: DataFrame) -> DataFrame:
    """Return each product's cart count, most frequent department and share of that department."""
    products = (
        items.groupBy("product_id", "product_department")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("carts"),
            F.max(struct("count", "product_department"))["product_department"].alias(
                "product_department"
            ),
        )
    )
    department_counts = items.groupBy("product_department").count()
    return (
        lookup_join(products, department_counts, ["product_department"])
        .withColumn("share", expr("carts / count"))
        .drop("count")
    )


def _compute_department_affinity(items: DataFrame) -> DataFrame:
    """Return the mean number of subsequent items per cart in each department, by the first item's department."""
    is_first = col("product_id") == col("first_product")
    cart_counts = (
        items.filter(is_first)
        .groupBy("first_department")
        .agg(count("*").alias("starts"))
    )
    pair_counts = (
        items.filter(~is_first)
        .groupBy("first_department", "product_department")
        .count()
    )
    return lookup_join(pair_counts, cart_counts, ["first_department"]).selectExpr(
        "first_department", "product_department", "count / starts AS flow"
    )


def _score_products(
    items: DataFrame,
    product_stats: DataFrame,
    affinity: DataFrame,
    department_scores: DataFrame,
) -> DataFrame:
    """Score the products that co-occur with each first item, plus the top candidates from the prior alone."""
    product_departments = product_stats.selectExpr(
        "product_id AS start", "product_department AS first_department"
    )
    pairs = items.filter("product_id != first_product").groupBy(
        col("first_product").alias("start"), "product_id"
    )
    cooccurrences = materialize(
        lookup_join(pairs.count(), product_departments, ["start"])
    )
    enriched_df = lookup_join(
        lookup_join(cooccurrences, product_stats, ["product_id"]),
        affinity,
        ["first_department", "product_department"],
        "left",
    )
    observed_scores = enriched_df.selectExpr(
        "start",
        "product_id",
        f"count + {_PRIOR_CARTS} * coalesce(flow * share, 0) AS score",
    )
    department_lists = department_scores.groupBy(
        col("start").alias("first_department")
    ).agg(
        collect_list(
            struct("product_id", (_PRIOR_CARTS * col("score")).alias("score"))
        ).alias("likely")
    )
    first_products = cooccurrences.select("start", "first_department").distinct()
    prior_scores = lookup_join(
        first_products, department_lists, ["first_department"]
    ).select("start", inline("likely"))
    return keep_last_per_key(
        observed_scores.unionByName(prior_scores), ["start", "product_id"], ["score"]
    )


def count_hits(recommendations: DataFrame, items: DataFrame) -> dict[str, int]:
    """Count the orders that contain a recommended product and, as a baseline, those that contain a bestseller."""
    joined_df = lookup_join(
        items,
        recommendations.select("order_id", "suggestions", "bestsellers"),
        ["order_id"],
    )
    hits = joined_df.selectExpr(
        "count(DISTINCT order_id) FILTER (WHERE array_contains(suggestions, product_id)) AS hits",
        "count(DISTINCT order_id) FILTER (WHERE array_contains(bestsellers, product_id)) AS baseline_hits",
    )
    return hits.first().asDict()


def train_and_evaluate_recommender(
    order_export: DataFrame, model: Recommender, cutoff: datetime
) -> DataFrame:
    """Train on orders started before ``cutoff``, recommend products for the holdout set and report hit counts."""
    items = materialize(build_cart_items(order_export))
    model.train(items.filter(col("started_at") < cutoff))
    holdout_items = items.filter(col("started_at") >= cutoff)
    first_items = holdout_items.filter("product_id = first_product").select(
        "order_id", "first_product", "first_department"
    )
    recommendations = materialize(model.suggest(first_items))
    report_model_metrics(
        order_export.sparkSession,
        model.root,
        cutoff,
        **count_hits(recommendations, holdout_items),
    )
    return recommendations.select("order_id", "first_product", "suggestions")
