"""Strict numeric and boolean parsers for trimmed strings. Invalid input returns null.

Spark's casts are both too lenient (``1d`` and ``NaN`` are valid doubles) and too strict (``3.0`` is not a valid
integer). Failed casts also incur exception overhead, so every string cast here is guarded by a regex check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    lit,
    log2,
    rint,
    try_divide,
    when,
)

from cartlake.functions.columns import as_column
from cartlake.functions.text import matches

_FINITE = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INFINITE = r"[+-]?(?i:inf|infinity)"
_SHORT_INTEGER = r"[+-]?\d{1,18}"
_ZERO = r"[+-]?[0.]++(?:[eE].*)?"
_AT_MOST_19_SIGNIFICANT_DIGITS = r"[+-]?[0.]*+(?:\d\.?){0,19}+[0.]*+(?:[eE].*)?"


def read_number(text: Column) -> Column:
    """Parse a string to the nearest double, accepting infinity but not NaN. Adding zero normalises -0.0 to 0.0."""
    return when(matches(text, f"{_FINITE}|{_INFINITE}"), text.cast("double") + 0.0)


def read_integer(text: Column) -> Column:
    """Parse a string that represents an exact 64-bit integer, such as ``7``, ``3.0`` or ``1e2``.

    A bigint has at most 19 significant digits, so decimal(38,19) holds every candidate without precision loss.
    """
    decimal_value = text.try_cast("decimal(38,19)")
    is_candidate = matches(text, _AT_MOST_19_SIGNIFICANT_DIGITS) & F.abs(
        text.try_cast("double")
    ).between(1, 1e19)
    return (
        when(matches(text, _SHORT_INTEGER), text.cast("bigint"))
        .when(~matches(text, _FINITE), None)
        .when(matches(text, _ZERO), 0)
        .when(is_candidate & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a finite decimal, rounding half away from zero to ``scale`` places. Return null on overflow.

    The magnitude is checked first because rescaling a value like ``1e-999999999`` would stall a task.
    """
    decimal_type = f"decimal({precision},{scale})"
    magnitude = when(matches(text, _FINITE), F.abs(text.cast("double")))
    return when(magnitude < 10.0 ** -(scale + 1), lit(0).cast(decimal_type)).when(
        magnitude <= 10.0 ** (precision - scale), text.try_cast(decimal_type)
    )


def read_boolean(text: Column) -> Column:
    """Parse ``true``, ``false``, ``1`` or ``0`` as a boolean, ignoring ASCII case."""
    return when(matches(text, "(?i:true)|1"), True).when(
        matches(text, "(?i:false)|0"), False
    )


def to_exact_long(number: Column) -> Column:
    """Cast a double to bigint, returning null if it has a fractional part or is out of range."""
    return when(
        (number == rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63),
        number.try_cast("bigint"),
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace infinity and NaN with null. One comparison covers both because Spark orders NaN above infinity."""
    return when(F.abs(number) < float("inf"), as_column(number))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator, denominator)


def total(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def decompose_double(number: Column) -> tuple[Column, Column]:
    """Split a non-negative double into integers ``(exponent, mantissa)``, exactly ``mantissa * 2**exponent``."""
    is_infinite = number == float("inf")
    exponent = greatest(floor(log2(number)) - 54, lit(-1074))
    mantissa = (number / F.pow(lit(2), exponent)).cast("bigint")
    return when(is_infinite, 1024).otherwise(exponent).cast("int"), when(
        is_infinite, 1
    ).otherwise(mantissa)
