"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.operators.sizing import (
    fits_broadcast,
    is_simple_scan,
    is_estimated_small,
    compute_num_tasks,
)
from cartlake.operators.slices import (
    compute_hot_key_boundaries,
    literal_array,
    add_slice_number,
)
from cartlake.storage.scratch import materialize

_ID_BLOCK_BITS = range(4, 64, 4)
_MAX_ID_BLOCKS = 16_384
_MAX_ID_RANGES = 128
# Wide ranges pass many rows to the filter, which the JVM only JIT-compiles if the predicate is short.
_MAX_WIDE_ID_RANGES = 16
# Ranges closer than this are merged, since they usually fall in the same Parquet pages anyway.
_LEAST_ID_GAP = 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key, using null-safe equality.

    The lookup table is broadcast if its measured size is small enough. Otherwise the join is salted: each hot key is
    spread across tasks in proportion to its row count, and only its lookup row is replicated. Spark's built-in skew
    handling isn't relied on, as it skips joins that have an aggregate on the join key below or above them in the plan.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: A DataFrame with the same keys that is cheaper to read than ``df``, used to detect hot keys.
        row_count: Approximate row count of ``df``. If given, it determines the number of tasks in a salted join,
            instead of the session's number of shuffle partitions.
    """
    if not is_estimated_small(lookup_df) and not is_simple_scan(lookup_df):
        lookup_df = materialize(lookup_df)
    lookup_df = lookup_df.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_table_{key}")) for key in keys]
    if fits_broadcast(lookup_df):
        joined_df = df.join(broadcast(lookup_df), conditions, how)
    elif row_count:
        joined_df = _salted_join(
            df, lookup_df, keys, how, df if like is None else like, row_count
        )
    else:
        df, lookup_df = _add_salt(df, lookup_df, keys, df if like is None else like)
        joined_df = df.join(
            lookup_df.hint("merge"),
            [*conditions, col("_salt") == col("_table_salt")],
            how,
        )
    return joined_df.drop("_salt", "_table_salt", *(f"_table_{key}" for key in keys))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    like: DataFrame,
    row_count: int,
) -> DataFrame:
    """Run a salted join with both sides co-partitioned by an explicit partition ID.

    Catalyst would push a semi or anti join below that shuffle, so those are written as filtered outer joins.
    """
    num_tasks = compute_num_tasks(df.sparkSession, row_count)
    dtypes = dict(df.dtypes)

    def hash_partition(side_df: DataFrame, name: str, *by: Column | str) -> DataFrame:
        return side_df.withColumn(
            name, pmod(F.hash(*by), lit(num_tasks))
        ).repartitionById(num_tasks, name)

    salted_df, replicated_df = _add_salt(
        df, lookup_df, keys, like, most_rows=math.ceil(row_count / num_tasks / 4)
    )
    lookup_keys = [col(f"_table_{key}").cast(dtypes[key]) for key in keys]
    left_df = hash_partition(salted_df, "_share", *keys, "_salt")
    right_df = hash_partition(
        replicated_df, "_table_share", *lookup_keys, "_table_salt"
    )
    conditions = [col(key).eqNullSafe(col(f"_table_{key}")) for key in keys]
    conditions += [col(name) == col(f"_table{name}") for name in ("_salt", "_share")]
    if how in ("left_semi", "left_anti"):
        predicate = (
            isnull("_table_share") if how == "left_anti" else isnotnull("_table_share")
        )
        return (
            left_df.join(right_df.hint("merge"), conditions, "left")
            .filter(predicate)
            .drop("_share", *right_df.columns)
        )
    return left_df.join(right_df.hint("merge"), conditions, how).drop(
        "_share", "_table_share"
    )


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame,
    most_rows: float = math.inf,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to ``df`` and replicate each lookup row once per salt value of its key.

    A key gets one extra salt per slice boundary within its rows, so the lookup table grows by at most ``MAX_SLICES``
    rows. The salt is derived from the input partition ID, which spreads even identical rows and, unlike a random
    salt, is deterministic across task retries.
    """
    boundary_counts = Counter(
        key_hash
        for key_hash, _ in compute_hot_key_boundaries(
            like, keys, [monotonically_increasing_id()], most_rows
        )
    )
    hashes = literal_array(boundary_counts, "bigint")
    salt_counts = literal_array(
        (count + 1 for count in boundary_counts.values()), "int"
    )

    def with_salt_count(
        side_df: DataFrame, key_columns: Sequence[Column | str]
    ) -> DataFrame:
        hashed_df = side_df.withColumn("_key_hash", xxhash64(*key_columns))
        index = col("_place") - 1
        num_salts = when(
            get(hashes, index) == col("_key_hash"), get(salt_counts, index)
        ).otherwise(1)
        indexed_df = add_slice_number(
            hashed_df, "_key_hash", list(boundary_counts), "_place"
        )
        return indexed_df.withColumn("_salts", num_salts).drop("_key_hash", "_place")

    dtypes = dict(df.dtypes)
    lookup_keys = [col(f"_table_{key}").cast(dtypes[key]) for key in keys]
    salted_df = with_salt_count(df, keys).withColumn(
        "_salt", pmod(spark_partition_id(), "_salts")
    )
    replicated_df = with_salt_count(lookup_df, lookup_keys).withColumn(
        "_table_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted_df.drop("_salts"), replicated_df.drop("_salts")


def prune_by_id_ranges(
    stored_df: DataFrame, requested_df: DataFrame, id_column: str
) -> DataFrame:
    """Filter a large stored table to a few integer ID ranges that cover all of the requested IDs.

    The range predicates are pushed down to the Parquet scan, which skips the row groups and pages outside them. The
    result must still be joined to the requested IDs. Small ID sets are collected individually; larger ones are
    bucketed using the smallest block size that keeps the estimated block count within ``_MAX_ID_BLOCKS``.
    """
    ids_df, bits = (
        requested_df.select(col(id_column).cast("bigint").alias("id")).dropna(),
        0,
    )
    blocks = ids_df.distinct().limit(_MAX_ID_BLOCKS + 1).toArrow()
    if len(blocks) > _MAX_ID_BLOCKS:
        block_counts = ids_df.selectExpr(
            *(f"approx_count_distinct(id >> {bits}, 0.2)" for bits in _ID_BLOCK_BITS)
        ).first()
        bits = next(
            bits
            for bits, count in zip(_ID_BLOCK_BITS, block_counts)
            if count <= _MAX_ID_BLOCKS
        )
        blocks = ids_df.select(shiftright("id", bits)).distinct().toArrow()
    blocks = sorted(blocks[0].to_pylist())
    if not blocks:
        return stored_df.limit(0)
    gaps = [
        (low, high)
        for low, high in zip(blocks, blocks[1:])
        if (high - low - 1) << bits >= _LEAST_ID_GAP
    ]
    max_ranges = (
        _MAX_ID_RANGES
        if not bits and len(gaps) < _MAX_ID_RANGES
        else _MAX_WIDE_ID_RANGES
    )
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    block_ranges = zip(
        [blocks[0], *(high for _, high in widest_gaps)],
        [*(low for low, _ in widest_gaps), blocks[-1]],
    )
    id_ranges = ((low << bits, ((high + 1) << bits) - 1) for low, high in block_ranges)
    return stored_df.filter(
        " OR ".join(
            f"(`{id_column}` >= {low}L AND `{id_column}` <= {high}L)"
            for low, high in id_ranges
        )
    )


def exclude_existing_keys(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in a much larger stored table.

    A plain anti join would shuffle every stored key. Instead, the incoming keys are looked up in the stored table,
    which avoids shuffling it if they can be broadcast. String keys too numerous to broadcast are first prefiltered
    against the stored key hashes, so that only eight bytes per stored row are shuffled.
    """
    stored_df = stored_df.select(*keys)
    incoming_keys_df = df.select(
        *(col(key).cast(dtype) for key, dtype in stored_df.dtypes)
    ).distinct()
    if "string" in dict(stored_df.dtypes).values() and not is_estimated_small(
        incoming_keys_df
    ):
        stored_hashes_df = stored_df.select(
            xxhash64(*keys).alias("_stored_hash")
        ).distinct()
        incoming_keys_df = incoming_keys_df.join(
            stored_hashes_df, xxhash64(*keys) == col("_stored_hash"), "left_semi"
        )
    return lookup_join(
        df,
        lookup_join(stored_df, incoming_keys_df, keys, "left_semi").distinct(),
        keys,
        "left_anti",
    )
