"""PII masking with HMAC-SHA256 (RFC 2104), built from Spark's native hash functions."""

import hashlib
import os
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

from cartlake.functions.columns import as_column

KEY_VARIABLE = "PII_SALT"
_BLOCK_BYTES = 64


class MaskingKey:
    """The secret HMAC key used to mask PII.

    The key never appears in a query plan. A literal would leak into ``explain``, event logs and error messages,
    so the padded key is passed to tasks through a scalar subquery instead.
    """

    def __init__(self, secret: str | bytes):
        if not secret:
            raise ValueError("The masking key must not be empty")
        key = secret.encode() if isinstance(secret, str) else secret
        self._block = (
            hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
        ).ljust(_BLOCK_BYTES, b"\0")

    @classmethod
    def from_environment(
        cls, environ: Mapping[str, str] = os.environ, variable: str = KEY_VARIABLE
    ) -> "MaskingKey":
        """Load the key from an environment variable, keeping it out of command lines and config files."""
        if not environ.get(variable):
            raise ValueError(
                f"Set the masking key in the environment variable {variable}"
            )
        return cls(environ[variable])

    def __repr__(self) -> str:
        return "MaskingKey(<hidden>)"

    def digest(self, text: Column | str) -> Column:
        """Return the HMAC-SHA256 of a UTF-8 string as lowercase hex. Nulls are preserved."""
        inner_pad, outer_pad = self._pads
        inner_hash = unhex(sha2(concat(inner_pad, as_column(text).cast("binary")), 256))
        return sha2(concat(outer_pad, inner_hash), 256)

    @cached_property
    def _pads(self) -> list[Column]:
        spark = SparkSession.active()
        pads = (
            bytes(byte ^ pad_byte for byte in self._block) for pad_byte in (0x36, 0x5C)
        )
        return [
            spark.createDataFrame(pa.table({"pad": [pad]})).scalar() for pad in pads
        ]
