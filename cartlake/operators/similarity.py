"""Fuzzy-match names by edit distance, using an equi-join on blocking keys to avoid comparing all pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    explode,
    flatten,
    floor,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

MAX_DISTANCE = 2

# Targets up to this length are matched on deletion variants, whose count grows quadratically with length.
_SHORT_NAME_LENGTH = 32
_NUM_SEGMENTS = 10


def edit_distance_join(
    names_df: DataFrame, name_column: str, targets_df: DataFrame, target_column: str
) -> DataFrame:
    """Return every name-target pair within ``MAX_DISTANCE`` single code point edits, with its ``distance``."""
    candidates_df = (
        _explode_blocking_keys(names_df, name_column, slack=MAX_DISTANCE)
        .join(_explode_blocking_keys(targets_df, target_column, slack=0), "_key")
        .drop("_key")
    )
    distance = levenshtein(name_column, target_column, MAX_DISTANCE)
    return (
        candidates_df.withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _explode_blocking_keys(df: DataFrame, name_column: str, slack: int) -> DataFrame:
    """Return one row per blocking key: a target's own keys if ``slack`` is 0, else those a close match could have."""
    text = col(name_column)
    empty_array = array().cast("array<string>")
    short_name_keys = when(
        F.length(text) <= _SHORT_NAME_LENGTH + slack,
        _deletion_variants(text, MAX_DISTANCE),
    ).otherwise(empty_array)
    long_name_keys = when(
        F.length(text) > _SHORT_NAME_LENGTH - slack, _remainder_hashes(text, slack)
    ).otherwise(empty_array)
    return df.withColumn("_key", explode(array_union(short_name_keys, long_name_keys)))


def _flat_map_range(
    first: Column | int, last: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each integer from ``first`` to ``last`` inclusive and flatten the resulting arrays."""
    return flatten(transform(sequence(lit(first), lit(last)), func))


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return variants with up to ``max_deletions`` characters deleted. Names within that many edits share a variant."""
    if not max_deletions:
        return array(text)

    def delete_at(index: Column) -> Column:
        return _deletion_variants(
            concat(left(text, index), substr(text, index + 2)), max_deletions - 1
        )

    return _flat_map_range(0, F.length(text), delete_at)


def _remainder_hashes(text: Column, slack: int) -> Column:
    """Hash the text with each pair of segments removed. Two edits leave at least one such remainder unchanged.

    The prefix before the two segments keeps its offset from the start, and the suffix after them its offset from the
    end. The middle shifts by at most two characters. Each key covers most of a name, so a common prefix alone does
    not produce a candidate pair.
    """

    def hash_without_segments(length: Column, first: Column, second: Column) -> Column:
        offsets = [
            floor(length * segment / _NUM_SEGMENTS).cast("int")
            for segment in (first, first + 1, second, second + 1)
        ]
        prefix_suffix_hash = xxhash64(
            length,
            first,
            second,
            left(text, offsets[0]),
            right(text, length - offsets[3]),
        )

        def hash_with_shift(shift: Column) -> Column:
            middle = substr(text, offsets[1] + shift + 1, offsets[2] - offsets[1])
            return array(xxhash64(prefix_suffix_hash, middle).cast("string"))

        return _flat_map_range(-slack, slack, hash_with_shift)

    def hash_for_length(length: Column) -> Column:
        return _flat_map_range(
            1,
            _NUM_SEGMENTS - 1,
            lambda second: _flat_map_range(
                0,
                second - 1,
                lambda first: hash_without_segments(length, first, second),
            ),
        )

    return _flat_map_range(
        F.length(text) - slack, F.length(text) + slack, hash_for_length
    )
