"""Test the value parsers against Python's built-in parsers and known results."""

import hashlib
import hmac
import random
import re
import sys

import pytest
from pyspark.sql.functions import col

from cartlake import MaskingKey
from cartlake.analytics.abandonment import abandonment_by_referrer
from cartlake.functions import numbers, text, times
from tests.helpers import get_query_plan, rows_of

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def generate_number_like_strings() -> list[str]:
    """Generate synthetic strings that are valid or slightly malformed numbers."""
    rng = random.Random(1)
    digits = [
        "",
        "0",
        "00",
        "1",
        "5",
        "25",
        "005",
        "9" * 10,
        str(2**63 - 1),
        str(2**63),
        "0" * 30 + "1",
    ]
    suffixes = ["", "", "e0", "E+2", "e-1", "e19", "e31", "e", "d"]
    parts = [["", "", "+", "-", "$"], digits, ["", ".", ".", ","], digits, suffixes]
    edge_cases = {"１２", "0x10", "1_000", "NaN", "1\n", "\x011"}
    return sorted({"".join(map(rng.choice, parts)) for _ in range(6000)} | edge_cases)


def test_rejects_unknown_format_directive():
    with pytest.raises(ValueError, match="%Q"):
        times.translate_format("%Y %Q")


def test_masking_key_does_not_leak_in_plans_or_repr(spark):
    secret = b"made-up-for-this-test"
    key = MaskingKey(secret)
    masked_df = spark.range(3).select(key.digest(col("id").cast("string")))
    masked_df.collect()
    output = (
        repr(key)
        + get_query_plan(masked_df, "extended")
        + get_query_plan(masked_df, "codegen")
    ).lower()
    for key_bytes in (
        secret,
        *(bytes(byte ^ hmac_pad for byte in secret) for hmac_pad in (0x36, 0x5C)),
    ):
        assert (
            key_bytes.hex() not in output and key_bytes.decode().lower() not in output
        )


@pytest.mark.parametrize("environ", [{}, {"PII_SALT": ""}])
def test_rejects_empty_masking_key(environ):
    with pytest.raises(ValueError, match="PII_SALT"):
        MaskingKey.from_environment(environ)
    with pytest.raises(ValueError, match="empty"):
        MaskingKey("")
