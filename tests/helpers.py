"""Data builders and readers shared across test modules."""

import hashlib
import hmac
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from cartlake.declarations import CART
from cartlake.sources.shop import SAMPLE_KEY
from tests.comparison import normalize_table, sorted_rows

RAW_CART_COLUMNS = ", ".join(f"{name} string" for name in CART.names)


def make_cart_row(number: int, **values) -> dict:
    """Build a valid raw cart row unique to ``number``, with field overrides from ``values``."""
    row = {
        "row_id": number,
        "order_id": str(number),
        "session_id": f"S{number}",
        "product_department": "Toys",
        "item_price": "9.99",
        "cart_action_count": "1",
        "order_status": "Abandoned",
        "order_date": f"2024-01-01 10:00:00.{number % 10**6:06}",
    }
    return row | values


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    return sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    return normalize_table(df.toArrow()).to_pylist()


def digest(text: str, secret: str = SAMPLE_KEY) -> str:
    return hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all data files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def list_partition_values(dataset_path: str) -> set[str]:
    """Return a dataset's partition values, parsed from its directory names."""
    return {
        path.name.partition("=")[2]
        for path in Path(dataset_path).iterdir()
        if path.is_dir()
    }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def unreadable(folder: str | Path, file_names: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the data pages of the given Parquet files so that any job scanning them fails."""
    originals = {
        path: path.read_bytes() for path in (Path(folder, name) for name in file_names)
    }
    for path, content in originals.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    yield
    for path, content in originals.items():
        path.write_bytes(content)
