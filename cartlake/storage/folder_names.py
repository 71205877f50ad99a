"""Encode arbitrary strings as Hive-style partition directory names.

Some values can't be used as directory names: the file system rejects them, or Spark reads them back as null or skips
them. A single such value, e.g. a department name, would fail a load or be altered by it. These rows are partitioned by
a hash-based surrogate instead, and the original value is stored in an extra column that is null for all other rows.
"""

import hashlib
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

_NULL_NAME = "__HIVE_DEFAULT_PARTITION__"
_SURROGATE_PREFIX = "~sha256~"
_MAX_NAME_BYTES = 255
# Characters that Spark percent-encodes as three bytes, such as %2F.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def full_value_column(column: str) -> str:
    return f"_{column}_in_full"


def encode_partition_column(
    df: DataFrame, column: str, ascii_only: Column
) -> DataFrame:
    """Replace unsafe values in a string partition column with surrogates, keeping the originals in an extra column."""
    value = col(column)
    num_bytes = octet_length(column)
    max_bytes = _MAX_NAME_BYTES - len(f"{column}=".encode())
    too_long = (num_bytes > max_bytes // 3) & (
        octet_length(regexp_replace(value, _ESCAPED_CHARS_PATTERN, "%%%")) > max_bytes
    )
    reserved = (
        value.isin("", _NULL_NAME)
        | value.startswith(_SURROGATE_PREFIX)
        | value.endswith("._COPYING_")
    )
    has_invalid_chars = value.contains("\0") | (
        ascii_only & value.rlike(r"[^\x01-\x7f]")
    )
    full_value = when(too_long | reserved | has_invalid_chars, value)
    surrogate = concat(lit(_SURROGATE_PREFIX), sha2(full_value, 256))
    return df.withColumns(
        {column: coalesce(surrogate, value), full_value_column(column): full_value}
    )


def is_surrogate_folder(folder: Column) -> Column:
    """Return whether a partition directory name contains a surrogate value."""
    return folder.contains(f"={_SURROGATE_PREFIX}")


def decode_partition_column(column: str) -> Column:
    """Restore the original values of an encoded string partition column."""
    return coalesce(full_value_column(column), column).alias(column)


def parsed(folder: str) -> tuple[str, str | None]:
    """Parse a partition directory name into its column name and value."""
    column, _, value = (unquote(part) for part in folder.partition("="))
    return column, None if value == _NULL_NAME else value


def find_partition_folders(
    values: Collection[str | None], column: str, folder_names: Iterable[str]
) -> list[str]:
    """Return the directory names that match the given values of a partition column."""
    encoded_values = {
        value
        for value in values
        if value is None or not value.startswith(_SURROGATE_PREFIX)
    }
    encoded_values |= {
        _SURROGATE_PREFIX + hashlib.sha256(value.encode()).hexdigest()
        for value in values
        if value is not None
    }
    partition_specs = {(column, value) for value in encoded_values}
    return [folder for folder in folder_names if parsed(folder) in partition_specs]
