"""Readers for the shop's raw tables, stored as ``<data_dir>/<name>.parquet`` and used by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.declarations import CART, ORDER_EXPORT
from cartlake.operators.sizing import repartition_if_small
from cartlake.operators.validation import filter_valid_rows

# Defaults that make the built-in queries deterministic. The key is public and provides no security; the jobs
# themselves and the CLI have no default key.
SAMPLE_KEY = "fixture-salt"
SAMPLE_RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)

# Schemas of the live feed and the change log. Their timezone-naive timestamps are in UTC and are read as instants.
_CART_TEXT = ", ".join(f"{name} string" for name in CART.names)
FEED_COLUMNS = (
    f"event_id bigint, delivery_id bigint, arrived_at timestamp_ltz, {_CART_TEXT}"
)
CHANGE_COLUMNS = f"change_id bigint, row_id bigint, change_type string, changed_at timestamp_ltz, {_CART_TEXT}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current contents of ``cart_feed`` as a batch."""
    return spark.read.schema(FEED_COLUMNS).parquet(f"{data_dir}/cart_feed.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, **options: str
) -> DataFrame:
    """Read a raw table as a file stream. The glob pattern allows either a single file or a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with enough partitions to parse it on all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, by=df.columns[0])


def valid_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of ``cart_events``, without deduplication or masking."""
    return filter_valid_rows(read_for_parsing(spark, data_dir, "cart_events"), CART)


def valid_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of ``order_export``, without deduplication or masking."""
    return filter_valid_rows(
        read_for_parsing(spark, data_dir, "order_export"), ORDER_EXPORT
    )
