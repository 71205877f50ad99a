"""A blocked Bloom filter stored as a table, so that it can exceed the memory of a single machine.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, 2007), so building the filter is an
aggregation and probing it is a single join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from cartlake.operators.joins import lookup_join

FILTER_COLUMNS = "words bigint, word bigint, bits bigint"

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def add_fingerprint(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add two independent hashes of the key. Spark's hash functions skip nulls, so null indicators are hashed too."""
    hash_inputs = [*keys, *(isnull(key) for key in keys)]
    return df.withColumns(
        {
            "_word_hash": xxhash64(lit(1), *hash_inputs),
            "_bit_hash": xxhash64(lit(2), *hash_inputs),
        }
    )


def _add_word_and_mask(fingerprints: DataFrame, num_words: int) -> DataFrame:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_bit_hash, {6 * index}) & 63))"
        for index in range(_BITS_PER_KEY)
    )
    return fingerprints.withColumns(
        {"word": pmod("_word_hash", lit(num_words)), "_mask": expr(mask_sql)}
    )


def build_filter(fingerprints: DataFrame) -> DataFrame:
    """Build a Bloom filter sized to the distinct keys in the output of ``add_fingerprint``, which is read twice."""
    (distinct_count,) = fingerprints.agg(approx_count_distinct("_word_hash")).first()
    num_words = max(1, math.ceil(distinct_count / _KEYS_PER_WORD))
    filter_df = (
        _add_word_and_mask(fingerprints, num_words)
        .groupBy("word")
        .agg(bit_or("_mask").alias("bits"))
    )
    return filter_df.select(lit(num_words).alias("words"), "word", "bits")


def probe_filter(
    df: DataFrame, keys: Sequence[str], filter_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a column that is true for every key in the filter and, apart from rare false positives, false otherwise."""
    metadata = filter_df.select("words").first()
    probe_df = _add_word_and_mask(
        add_fingerprint(df, keys), metadata.words if metadata else 1
    )
    joined_df = lookup_join(
        probe_df, filter_df.select("word", "bits"), ["word"], "left"
    )
    return joined_df.select(
        *df.columns, expr("(bits & _mask) <=> _mask").alias(output_column)
    )
