"""Predefined data quality reports over the shop's tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake.declarations import CART
from cartlake.operators.batches import assign_batch_ids
from cartlake.operators.dedup import find_near_duplicates
from cartlake.operators.validation import filter_valid_rows
from cartlake.quality import (
    duplicates,
    plausibility,
    profiles,
    rejects,
    repairs,
    root_causes,
    timeliness,
)
from cartlake.settings import DEFAULT_SETTINGS
from cartlake.sources.shop import (
    read_feed,
    read_for_parsing,
    read_table,
    valid_cart_events,
    valid_order_export,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each declared column of the raw cart events."""
    return profiles.profile_columns(
        read_for_parsing(spark, data_dir, "cart_events"), CART
    )


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the order export's column types from its values, ignoring its declared schema."""
    export = read_for_parsing(spark, data_dir, "order_export").drop("row_id")
    return profiles.infer_types(export, export.columns)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns of the cart events, cart archive and order export with the declared cart schema."""
    table_names = ("cart_events", "cart_archive", "order_export")
    return profiles.detect_schema_drift(
        {
            name: read_table(spark, data_dir, name).drop("row_id")
            for name in table_names
        },
        CART,
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live feed's drift from the historical distributions of validation outcome, department and status."""
    history = read_for_parsing(spark, data_dir, "cart_events")
    feed = read_feed(spark, data_dir).dropDuplicates(["event_id"])
    return profiles.measure_distribution_drift(
        history, feed, CART, ["product_department", "order_status"]
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live feed's lag between event time and arrival time, per day."""
    return timeliness.compute_arrival_lag(
        filter_valid_rows(read_feed(spark, data_dir), CART)
    )


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected cart events per stage and reason."""
    return rejects.count_rejects(read_for_parsing(spark, data_dir, "cart_events"), CART)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule, and those that violate only that rule."""
    return rejects.count_rule_violations(
        read_for_parsing(spark, data_dir, "cart_events"), CART
    )


def top_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common patterns of unparseable values in each typed column."""
    return rejects.top_unreadable_patterns(
        read_for_parsing(spark, data_dir, "cart_events"), CART
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty rejected rows per reason and department for manual review."""
    return rejects.sample_rejects_for_review(
        read_for_parsing(spark, data_dir, "cart_events"), CART, "product_department"
    )


def quarantine_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for invalid values in the quarantine backlog that have not been manually corrected yet."""
    backlog, fixes = (
        read_table(spark, data_dir, name)
        for name in ("quarantine_backlog", "quarantine_fixes")
    )
    return repairs.suggest_repairs(backlog, fixes)


def quarantine_repairs_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for the quarantine backlog, also using non-rejected rows from the same carts and sessions."""
    table_names = "quarantine_backlog", "quarantine_fixes", "backlog_context"
    return repairs.suggest_repairs(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def reject_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the fault types, time ranges and deliveries behind surges of rejected rows in the live feed."""
    return root_causes.explain_surges(read_feed(spark, data_dir), CART)


def dedup_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many source rows each deduplication key and scope would retain."""
    source = read_table(spark, data_dir, "cart_events").select("row_id", *CART.names)
    batched = assign_batch_ids(source, "row_id", DEFAULT_SETTINGS.batch_size)
    return duplicates.compare_dedup_policies(
        filter_valid_rows(batched, CART), source.count()
    )


def near_duplicate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions repeated within a minute, which exact deduplication misses."""
    action_keys = [
        "order_id",
        "session_id",
        "product_department",
        "item_price",
        "order_status",
    ]
    return find_near_duplicates(
        valid_cart_events(spark, data_dir),
        action_keys,
        "order_date",
        "row_id",
        timedelta(minutes=1),
    )


def department_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled departments and suggest the most likely correction for each."""
    return plausibility.find_spelling_variants(valid_cart_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that pass validation but are outliers for their department."""
    return plausibility.find_price_outliers(valid_cart_events(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's latest status between the cart events and the order export."""
    return plausibility.reconcile_orders(
        valid_cart_events(spark, data_dir), valid_order_export(spark, data_dir)
    )
