"""Queries that run each load step in isolation on the shop tables, so that its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cartlake.declarations import ACTION_KEY, CART, ORDER_EXPORT, Declaration
from cartlake.functions.masking import MaskingKey
from cartlake.functions.text import trimmed
from cartlake.operators.batches import BATCH_ID, assign_batch_ids
from cartlake.operators.dedup import keep_first_per_key
from cartlake.operators.events import (
    flag_abandoned,
    mask_raw_rows,
    select_declared_columns,
    standardize_text,
    to_events,
)
from cartlake.operators.validation import (
    FAILED_COLUMNS,
    MISSING,
    NEGATIVE,
    STAGE,
    UNREADABLE,
    Check,
    coerce,
    select_rejects,
    validate,
)
from cartlake.operators.verdicts import classify, filter_clean_rows
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.sources.shop import (
    SAMPLE_KEY,
    SAMPLE_RUN_TIME,
    read_for_parsing,
    read_table,
    valid_cart_events,
)
from cartlake.storage.dataset import Dataset
from cartlake.storage.quarantine import Quarantine, add_run_timestamp
from cartlake.storage.scratch import new_folder


def _read_cart_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, Declaration]:
    return read_for_parsing(spark, data_dir, "cart_events").select(
        "row_id", *names
    ), CART.only(names)


def _read_export_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, Declaration]:
    return read_for_parsing(spark, data_dir, "order_export").select(
        "row_id", *names
    ), ORDER_EXPORT.only(names)


def _get_rejects_for_check(
    spark: SparkSession, data_dir: str, check: Check
) -> DataFrame:
    validated_df = validate(*_read_cart_columns(spark, data_dir, *CART.names))
    return validated_df.filter(col(STAGE) == check.stage).select(
        "row_id", FAILED_COLUMNS
    )


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch ID to each source row."""
    ids_df = read_table(spark, data_dir, "cart_events").select("row_id")
    return assign_batch_ids(ids_df, "row_id", DEFAULT_SETTINGS.batch_size).select(
        "row_id", BATCH_ID
    )


def schema_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop undeclared columns from the source."""
    source_df = read_table(spark, data_dir, "cart_events")
    return select_declared_columns(
        source_df, DEFAULT_SETTINGS.fitted_to(source_df.columns)
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three numeric cart columns, listing those that fail in each row."""
    return coerce(
        *_read_cart_columns(
            spark, data_dir, "order_id", "item_price", "cart_action_count"
        )
    )


def coerce_timestamp_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``order_date``, detecting the format of each value."""
    parsed_df = coerce(*_read_cart_columns(spark, data_dir, "order_date"))
    return parsed_df.select(
        "row_id", "order_date", (size(FAILED_COLUMNS) > 0).alias("failed")
    )


def coerce_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``order_timestamp`` strictly using its configured format."""
    parsed_df = coerce(*_read_export_columns(spark, data_dir, "order_timestamp"))
    return parsed_df.select(
        "row_id", "order_timestamp", (size(FAILED_COLUMNS) > 0).alias("failed")
    )


def coerce_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a decimal, a boolean and a date column, listing those that fail in each row."""
    return coerce(
        *_read_export_columns(spark, data_dir, "unit_price", "is_gift", "ship_date")
    )


def text_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the text columns, uppercase the labels and derive the abandonment flag from the result."""
    names = ("session_id", "product_department", "order_status")
    df = read_table(spark, data_dir, "cart_events").select("row_id", *names)
    return flag_abandoned(standardize_text(df, CART.only(names)), DEFAULT_SETTINGS)


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected for an unparseable value, with their failed columns."""
    return _get_rejects_for_check(spark, data_dir, UNREADABLE)


def required_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected for a missing required value, with their failed columns."""
    return _get_rejects_for_check(spark, data_dir, MISSING)


def negative_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected for a negative value, with their failed columns."""
    return _get_rejects_for_check(spark, data_dir, NEGATIVE)


def quarantine_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows with their raw text, tagged with reason, stage and run timestamp."""
    validated_df = validate(*_read_cart_columns(spark, data_dir, *CART.names))
    return add_run_timestamp(
        select_rejects(validated_df, CART, ["row_id"]), SAMPLE_RUN_TIME
    )


def hmac_sha256(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Compute the HMAC digest of each trimmed customer email in the order export."""
    df, _ = _read_export_columns(spark, data_dir, "customer_email")
    return df.withColumn(
        "customer_email", MaskingKey(secret).digest(trimmed("customer_email"))
    )


def pii_mask(spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY) -> DataFrame:
    """Replace the PII columns of every row, valid or not, with digests. Rows that can't be masked are quarantined."""
    masking_key = MaskingKey(secret)
    df, pii_declaration = _read_cart_columns(
        spark, data_dir, "session_id", "order_date"
    )
    masked_df, unmaskable_df = mask_raw_rows(df, pii_declaration, masking_key)
    Quarantine(spark, new_folder(spark), payload=pii_declaration.names).write(
        unmaskable_df, SAMPLE_RUN_TIME
    )
    return masked_df


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows, deduplicated within each batch."""
    classified_df = classify(
        read_table(spark, data_dir, "cart_events"), DEFAULT_SETTINGS
    )
    return filter_clean_rows(classified_df, DEFAULT_SETTINGS).select(
        "row_id", BATCH_ID, *CART.names
    )


def dedup_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate actions across the whole table, keeping the first row of each with its occurrence count."""
    events_df = valid_cart_events(spark, data_dir).select("row_id", *CART.names)
    return keep_first_per_key(events_df, ACTION_KEY, ["row_id"], count_as="copies")


def output_type_enforce(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Convert all valid rows to the lake's output format and types."""
    return to_events(
        valid_cart_events(spark, data_dir),
        LoadSettings(id_columns=("row_id",)),
        MaskingKey(secret),
    )


def partitioned_parquet_write(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Write all valid rows to Parquet, partitioned by department, and read them back."""
    events_df = output_type_enforce(spark, data_dir, secret)
    dataset = Dataset(
        spark,
        f"{new_folder(spark)}/events",
        events_df.schema,
        DEFAULT_SETTINGS.partition_by,
    )
    dataset.replace(events_df)
    return dataset.read()
