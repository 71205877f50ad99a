"""Base class and helpers for streaming jobs: storage root, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.declarations import CART
from cartlake.operators.dedup import deduplicate_within_arrow_batches
from cartlake.operators.validation import select_rejects, validate
from cartlake.settings import USUAL_IDS_PER_FOLDER, LoadSettings
from cartlake.storage.dataset import Dataset
from cartlake.storage.quarantine import Quarantine, add_run_timestamp
from cartlake.storage.scratch import materialize, scratch_scope
from cartlake.streaming.tables import IdempotentAppender, UpsertTable

# Settings for a lake or quarantine populated from the live feed.
FEED_SETTINGS = LoadSettings(
    row_id="event_id",
    id_columns=("event_id", "delivery_id"),
    ids_per_folder=USUAL_IDS_PER_FOLDER,
    quarantine_format="parquet",
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoints under ``root`` and resume from them on restart.

    Jobs use no watermark. Event IDs are retained indefinitely, so files can arrive out of order or arbitrarily late.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``; by default it runs as data arrives."""
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return [
                writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result. A failure stops all queries."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def dataset(self, name: str, schema: str) -> Dataset:
        return Dataset(self.spark, f"{self.root}/{name}", schema)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, f"{self.root}/quarantine", FEED_SETTINGS)

    def once(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate the stream by ``event_id`` to drop redelivered events."""
        return deduplicate_within_arrow_batches(stream_df, ["event_id"]).dropDuplicates(
            ["event_id"]
        )

    def quarantine_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each invalid event to the job's quarantine exactly once."""
        sink = IdempotentAppender(self.quarantine.growing, "event_id")
        rejects_df = self.once(
            select_rejects(
                validate(stream_df, CART), CART, [*self.quarantine.ids, "arrived_at"]
            )
        )
        return foreach_batch_writer(
            rejects_df,
            lambda batch_df, batch_id: sink.append(
                add_run_timestamp(materialize(batch_df), None)
            ),
        )


def foreach_batch_writer(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    *tables: UpsertTable,
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``, which may write to ``tables`` and scratch tables."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.begin(batch_id)
        handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_writer(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""
    return foreach_batch_writer(
        aggregated_df, lambda batch_df, batch_id: table.write(batch_id, batch_df), table
    ).outputMode("update")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in the block, unless a provider is already set."""
    has_provider = spark.conf.get(_STATE_STORE_SETTING, None) is not None
    unset_keys = (
        []
        if has_provider
        else [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    )
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
