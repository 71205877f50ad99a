"""A synthetic source with a single Parquet row group, which one task must read regardless of the split size."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, raise_error, when

from tests.helpers import make_cart_row

ROWS = 60_000
ROWS_PER_TASK = 5_000
WIDEST_UNSORTED = 6


def write_row_group(
    folder: Path, name: str, common_dept: str = "Toys", rare_dept: str = "Electronic"
) -> None:
    """Write twelve batches as one row group, with shuffled ids and 1% of rows in the rare department."""
    row_ids = (i * 7919 % ROWS + 1 for i in range(ROWS))
    table = pa.Table.from_pylist(
        [
            make_cart_row(n, product_department=common_dept if n % 100 else rare_dept)
            for n in row_ids
        ]
    )
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=ROWS)


def enforce_max_rows_per_task(df: DataFrame, max_rows: int) -> DataFrame:
    """Pass rows through unchanged, but fail any task that processes more than ``max_rows``."""
    row_index = monotonically_increasing_id() % (1 << 33)
    return df.filter(
        when(row_index < max_rows, True).otherwise(raise_error("too many rows"))
    )
