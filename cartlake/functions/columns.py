"""Helpers for composing column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: Column | None = None
) -> Column:
    """Build a CASE WHEN from zero or more (condition, value) pairs. ``otherwise`` defaults to a string-typed null."""
    expr = when(lit(False), None)
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr.otherwise(lit(None).cast("string") if otherwise is None else otherwise)
