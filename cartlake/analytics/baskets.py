"""Market basket analysis of the departments in abandoned carts."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    product,
    when,
)

from cartlake.declarations import ABANDONED, PLACEHOLDER_ORDER
from cartlake.operators.joins import lookup_join
from cartlake.storage.scratch import materialize


def frequent_department_sets(
    events: DataFrame, min_support: Fraction = Fraction(2, 1000), min_carts: int = 3
) -> DataFrame:
    """Find frequent itemsets of departments in abandoned carts, with their support and lift.

    Infrequent departments can't appear in a frequent itemset, so they are pruned before baskets are built. This
    bounds basket size by the number of frequent departments.
    """
    abandoned = events.filter(
        (col("order_status") == ABANDONED) & (col("order_id") != PLACEHOLDER_ORDER)
    )
    items = materialize(
        abandoned.select("order_id", "product_department").dropna().distinct()
    )
    cart_count = max(1, items.select("order_id").distinct().count())
    min_count = max(min_carts, math.ceil(min_support * cart_count))
    department_counts = (
        items.groupBy("product_department")
        .agg(count("*").alias("alone"))
        .filter(col("alone") >= min_count)
    )
    frequent_department = when(isnotnull("alone"), col("product_department"))
    baskets = lookup_join(
        items, department_counts, ["product_department"], "left"
    ).groupBy("order_id")
    baskets = baskets.agg(collect_list(frequent_department).alias("items"))
    # FP-growth uses ceil(minSupport * cart_count); subtract 0.5 so floating-point error can't shift the threshold.
    frequent_itemsets = (
        FPGrowth(minSupport=min(1.0, (min_count - 0.5) / cart_count))
        .fit(baskets)
        .freqItemsets
    )
    department_sets = frequent_itemsets.filter(col("freq") >= min_count).selectExpr(
        "array_sort(items) AS departments", "freq AS carts"
    )
    exploded_sets = department_sets.withColumn(
        "product_department", explode("departments")
    )
    support = col("carts") / cart_count
    return (
        lookup_join(exploded_sets, department_counts, ["product_department"])
        .groupBy("departments", "carts")
        .agg(product(col("alone") / cart_count).alias("expected"))
        .select(
            "departments",
            "carts",
            support.alias("support"),
            (support / col("expected")).alias("lift"),
        )
    )
