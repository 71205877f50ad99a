"""Timestamp parsing and date arithmetic in UTC.

These functions are independent of the session time zone, so jobs produce the same results in any session.
"""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from cartlake.functions.text import matches

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d?:\d\d(?::\d\d)?"
_OFFSET = r"(?:Z|[+-]\d\d:?\d\d)"
_ISO_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_ISO_SECONDS = rf"{_ISO_DAY}[ T]\d\d?:\d\d:\d\d(?:\.\d{{1,9}})?"

# Supported date formats as (regex, Spark pattern), in order of precedence. Slash-separated dates are
# parsed month-first unless the first number is not a valid month.
DATE_FORMATS = (
    (rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}", "M/d/yyyy"),
    (rf"\d\d/\d\d?/{_YEAR}", "d/M/yyyy"),
    (rf"{_YEAR}/\d\d?/\d\d?", "yyyy/M/d"),
    (_ISO_DAY, "yyyy-M-d"),
    (rf"[A-Za-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy"),
    (rf"[A-Za-z]{{4,9}} \d\d?, {_YEAR}", "MMMM d, yyyy"),
    (rf"{_YEAR}\d{{4}}", "yyyyMMdd"),
)

# Maps each strftime directive to (regex, Spark pattern).
_DIRECTIVES = {
    "%Y": (_YEAR, "yyyy"),
    "%m": (r"\d\d", "MM"),
    "%b": ("[A-Za-z]{3}", "MMM"),
    "%B": ("[A-Za-z]{3,9}", "MMMM"),
    "%d": (r"\d\d", "dd"),
    "%j": (r"\d{3}", "DDD"),
    "%H": (r"\d\d", "HH"),
    "%I": (r"\d\d", "hh"),
    "%M": (r"\d\d", "mm"),
    "%S": (r"\d\d", "ss"),
    "%f": (r"\d{1,9}", "SSSSSSSSS"),
    "%p": ("[AaPp][Mm]", "a"),
    "%z": (_OFFSET, "[XXX][XX]"),
    "%%": ("%", "'%'"),
}

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_time(text: Column) -> Column:
    """Parse a trimmed string as a timestamp in any supported format, returning null if it is invalid.

    ISO timestamps may include an offset; all other input is treated as UTC. Precision is truncated to microseconds.
    """
    utc_text = concat(text, lit("Z"))
    with_seconds = regexp_replace(utc_text, rf"^([^:]+:\d\d)({_OFFSET})Z?", "$1:00$2")
    iso_text = (
        when(matches(text, _ISO_SECONDS), utc_text)
        .when(matches(text, _ISO_SECONDS + _OFFSET), text)
        .when(matches(text, rf"{_ISO_DAY}[ T]\d\d?:\d\d{_OFFSET}?"), with_seconds)
    )
    fallbacks = [
        when(
            matches(text, f"{regex}(?: {_TIME_OF_DAY})?"),
            try_to_timestamp(utc_text, lit(f"{pattern}[ H:mm[:ss]]X")),
        )
        for regex, pattern in DATE_FORMATS
    ]
    return coalesce(iso_text.try_cast("timestamp_ltz"), *fallbacks)


def translate_format(time_format: str) -> tuple[str, str]:
    """Convert a strftime format to a regex and a Spark datetime pattern that accept exactly its output."""
    parts = []
    for token in re.findall(r"%.?|[^%]+", time_format, flags=re.DOTALL):
        if token in _DIRECTIVES:
            parts.append(_DIRECTIVES[token])
        elif token.startswith("%"):
            raise ValueError(
                f"Unsupported directive {token!r} in time format {time_format!r}"
            )
        else:
            parts.append((re.escape(token), "'" + token.replace("'", "''") + "'"))
    return "".join(regex for regex, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def parse_timestamp_with_format(text: Column, time_format: str) -> Column:
    """Parse a trimmed string using a strftime format, returning null if it is invalid. Fields must be zero-padded."""
    regex, pattern = translate_format(time_format)
    if "%z" in time_format:
        return when(matches(text, regex), try_to_timestamp(text, lit(pattern)))
    return when(
        matches(text, regex),
        try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X")),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(matches(text, rf"{_YEAR}-\d\d-\d\d"), text.try_cast("date"))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    interval_micros = lit(to_microseconds(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to a multiple of ``interval``."""
    return timestamp_micros(
        period_number(timestamp, interval) * to_microseconds(interval)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH_NTZ))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH_NTZ)).cast("decimal(18,6)"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, appending ``.SSSSSS`` for non-zero fractional seconds."""
    text = to_utc_ntz(timestamp).cast("string")
    return when(unix_micros(timestamp) % 1_000_000 == 0, text).otherwise(
        rpad(text, 26, "0")
    )
