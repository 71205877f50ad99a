"""Idempotent table sinks for ``foreachBatch``.

Spark replays the last micro-batch after a failure, so each sink makes repeated writes safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cartlake.operators.dedup import keep_last_per_key
from cartlake.operators.joins import (
    lookup_join,
    prune_by_id_ranges,
    exclude_existing_keys,
)
from cartlake.operators.sizing import rebalanced
from cartlake.storage import files
from cartlake.storage.dataset import Dataset

_MICROBATCH, _BUCKET = "microbatch", "bucket"
_SEED_BATCH_ID = -1
FOLD_EVERY = 100
# Bucket count for tables with one row per order or per source row. Must not change for an existing job.
LARGE_TABLE_BUCKETS = 16


class IdempotentAppender:
    """Appends rows with a unique integer id to a dataset, skipping replayed rows.

    Only the first micro-batch after startup can be a replay, so only that one is deduplicated against stored rows.
    """

    def __init__(self, dataset: Dataset, id_column: str):
        self.dataset = dataset
        self.id_column = id_column
        self._may_repeat = True

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the micro-batch rows not written by an earlier attempt. The caller must then write them."""
        may_be_replay, self._may_repeat = self._may_repeat, False
        self.dataset.recover()
        if may_be_replay and self.dataset.exists():
            return exclude_existing_keys(
                df,
                prune_by_id_ranges(self.dataset.read(), df, self.id_column),
                [self.id_column],
            )
        return df

    def append(self, df: DataFrame) -> None:
        self.dataset.append(
            self.unstored(df), None if self.dataset.partition_by else rebalanced
        )


class UpsertTable:
    """A merge-on-read upsert table that resolves each key to its row from the latest micro-batch.

    Writes are append-only. Rows are hashed into ``num_buckets`` buckets and sorted by the first column, which must be
    one of the keys, so a lookup reads only the buckets containing its ids and skips most pages in them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        num_buckets: int = 1,
    ):
        self.schema = StructType.fromDDL(columns)
        self.keys = keys
        self._buckets = num_buckets
        self._first = self.schema.names[0]
        self._stored = Dataset(
            spark, path, f"{columns}, {_MICROBATCH} bigint, {_BUCKET} int", [_BUCKET]
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        self._stored.append(
            self._with_buckets(df).withColumn(_MICROBATCH, lit(batch_id)), self._sorted
        )

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows before the first micro-batch, unless an earlier run already seeded the table."""
        marker_path = f"{self._stored.path}.seeded"
        if not files.exists(self._stored.spark, marker_path):
            self.write(_SEED_BATCH_ID, df)
            files.write_text(self._stored.spark, marker_path, "")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the one preceding micro-batch ``before``. Key filters are pushed down."""
        return self._latest(self._stored.read(), before).select(*self.schema.names)

    def rows_of(self, ids: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows whose first column, which must be an integer, appears in ``ids``."""
        versions_df = self._stored.empty()
        ids = ids.select(self._first)
        if self._stored.exists():
            buckets_df = self._stored.read(
                self._stored.folders_of(self._with_buckets(ids))
            )
            versions_df = lookup_join(
                prune_by_id_ranges(buckets_df, ids, self._first),
                ids.distinct(),
                [self._first],
                "left_semi",
            )
        return self._latest(versions_df, before).select(*self.schema.names)

    def begin(self, batch_id: int) -> None:
        """Start a micro-batch. Buckets are compacted in rotation, each once every ``FOLD_EVERY`` micro-batches."""
        self._stored.recover()
        due_partitions = [
            f"{_BUCKET}={bucket}"
            for bucket in range(-(batch_id + 1) % FOLD_EVERY, self._buckets, FOLD_EVERY)
        ]
        partitions = [
            name
            for name in due_partitions
            if files.exists(self._stored.spark, f"{self._stored.path}/{name}")
        ]
        self._stored.revise(
            partitions,
            lambda versions_df: self._latest(versions_df, batch_id),
            self._sorted,
        )

    def _latest(self, versions_df: DataFrame, before: int | None) -> DataFrame:
        visible_df = (
            versions_df
            if before is None
            else versions_df.filter(col(_MICROBATCH) < before)
        )
        return keep_last_per_key(visible_df, self.keys, [_MICROBATCH])

    def _with_buckets(self, df: DataFrame) -> DataFrame:
        bucket_key = col(self._first).cast(self.schema[self._first].dataType)
        return df.withColumn(_BUCKET, pmod(xxhash64(bucket_key), lit(self._buckets)))

    def _sorted(self, df: DataFrame) -> DataFrame:
        balanced_df = self._stored.balanced(df) if self._buckets > 1 else rebalanced(df)
        return balanced_df.sortWithinPartitions(_BUCKET, self._first)


class DoubleBufferedTable:
    """A small state table with two alternating copies, so a micro-batch never overwrites the prior state it reads."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.copies = [
            Dataset(spark, f"{path}/{name}", columns) for name in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        return self.copies[(batch_id - 1) % 2].read()

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the snapshot for this micro-batch and read it back."""
        self.copies[batch_id % 2].replace(df, rebalanced)
        return self.before(batch_id + 1)
