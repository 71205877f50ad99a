"""A small synthetic source that simulates a large one by failing any task that reads too many rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when

from cartlake.sources.shop import read_table
from tests.helpers import make_cart_row

ROWS, ROWS_PER_TASK = 1200, 100


def write_skewed_source(
    folder: Path, name: str, common_dept: str = "Toys", rare_dept: str = "Electronic"
) -> None:
    """Write one file per ``ROWS_PER_TASK`` rows, with 1% of rows in the rare department."""
    table = pa.Table.from_pylist(
        [
            make_cart_row(n, product_department=common_dept if n % 100 else rare_dept)
            for n in range(1, ROWS + 1)
        ]
    )
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir()
    for offset in range(0, ROWS, ROWS_PER_TASK):
        pq.write_table(
            table.slice(offset, ROWS_PER_TASK), table_dir / f"part-{offset}.parquet"
        )


def read_guarded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fail any task that reads more than ``ROWS_PER_TASK`` values of ``order_id``."""
    row_index = monotonically_increasing_id() % (1 << 33)
    guarded_id = when(row_index < ROWS_PER_TASK, col("order_id")).otherwise(
        raise_error("too many rows")
    )
    return read_table(spark, data_dir, name).withColumn("order_id", guarded_id)
