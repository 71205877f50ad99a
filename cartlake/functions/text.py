"""String trimming, case normalisation and regex matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

from cartlake.functions.columns import as_column

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes the space character.

    Most values start and end with visible ASCII, and checking for this fast path is three times cheaper than trimming.
    """
    text = as_column(text)
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def label(text: Column | str) -> Column:
    """Normalise a categorical value by trimming it and converting it to uppercase."""
    return upper(trimmed(text))


def blank_as_null(trimmed_text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(trimmed_text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shape(text: Column | str) -> Column:
    """Derive a format pattern by trimming and replacing each run of digits with ``9``: ``$12.50`` becomes ``$9.9``."""
    return regexp_replace(trimmed(text), "[0-9]+", "9")


def matches(text: Column, pattern: str) -> Column:
    """Whether the whole text matches a Java regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")
