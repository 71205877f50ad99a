"""Ingest the live feed, either into a lake with one batch per delivery or as a dataset of deduplicated actions."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, isnull, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from cartlake.declarations import ACTION_KEY, CART
from cartlake.functions.masking import MaskingKey
from cartlake.operators.batches import (
    BATCH_ERROR,
    BatchStep,
    find_failed_batches,
    length_error,
)
from cartlake.operators.dedup import (
    keep_first_per_key,
    deduplicate_within_arrow_batches,
)
from cartlake.operators.events import select_declared_columns, to_events
from cartlake.operators.joins import (
    lookup_join,
    prune_by_id_ranges,
    exclude_existing_keys,
)
from cartlake.operators.sizing import rebalanced
from cartlake.operators.validation import (
    REASON,
    raw_column_name,
    select_rejects,
    filter_valid_rows,
    validate,
)
from cartlake.operators.verdicts import reject_batches
from cartlake.settings import LoadSettings
from cartlake.storage.dataset import Dataset
from cartlake.storage.lake import Lake
from cartlake.storage.quarantine import Quarantine, add_run_timestamp
from cartlake.storage.scratch import materialize
from cartlake.streaming.job import FEED_SETTINGS, StreamJob, foreach_batch_writer
from cartlake.streaming.tables import IdempotentAppender

_DELIVERY = "delivery_id"


class DeliveryIngest(StreamJob):
    """Runs the load as a streaming job, treating each delivery as one batch.

    If a delivery violates ``max_length`` or one of the ``steps`` raises on it, the entire delivery is quarantined and
    the stream continues. Write errors stop the stream. Steps must evaluate rows independently, because each call may
    receive any subset of a delivery.

    A delivery can span micro-batches without data loss. Later rows are deduplicated by key against earlier ones, and
    are quarantined if the delivery has failed by then. Events that were already written are not rolled back.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: MaskingKey,
        steps: Sequence[BatchStep] = (),
        settings: LoadSettings = FEED_SETTINGS,
    ):
        super().__init__(spark, root)
        self.key = key
        self.steps = steps
        self.settings = settings
        self.lake = Lake(spark, f"{root}/lake", settings)
        schema = f"{_DELIVERY} bigint, `{settings.row_id}` bigint, {BATCH_ERROR} string"
        self.received = self.lake.bookkeeping("received", schema)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, f"{self.root}/quarantine", self.settings)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        sinks = (
            IdempotentAppender(dataset, self.settings.row_id)
            for dataset in (self.lake.events, self.quarantine.growing)
        )
        return {
            "lake": foreach_batch_writer(
                select_declared_columns(stream_df, self.settings),
                partial(self._ingest, *sinks),
            )
        }

    def result(self) -> DataFrame:
        return self.lake.events.read()

    def _ingest(
        self,
        event_sink: IdempotentAppender,
        reject_sink: IdempotentAppender,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Ingest a micro-batch. Events are marked as received last, so a retry reprocesses a partial write."""
        settings = self.settings
        received_df = self.received.empty()
        incoming_df = materialize(
            validate(batch_df.dropDuplicates([settings.row_id]), settings.declaration)
        )
        if self.received.exists():
            pruned_df = prune_by_id_ranges(self.received.read(), incoming_df, _DELIVERY)
            delivery_ids_df = incoming_df.select(_DELIVERY).distinct()
            received_df = materialize(
                lookup_join(pruned_df, delivery_ids_df, [_DELIVERY], "left_semi")
            )
        if has_prior_rows := not received_df.isEmpty():
            incoming_df = materialize(
                incoming_df.join(received_df, settings.row_id, "left_anti")
            )
        failures_df = self._failures(incoming_df, received_df)
        validated_df = reject_batches(incoming_df, failures_df, _DELIVERY)
        reject_sink.append(
            add_run_timestamp(
                select_rejects(validated_df, settings.declaration, settings.source_ids),
                None,
            )
        )
        valid_df = select_declared_columns(
            validated_df.filter(isnull(REASON)), settings
        )
        dedup_key = [_DELIVERY, *settings.dedup_key]
        if settings.dedup_key:
            valid_df = materialize(
                keep_first_per_key(valid_df, dedup_key, [settings.row_id])
            )
        events_df = event_sink.unstored(to_events(valid_df, settings, self.key))
        if settings.dedup_key and has_prior_rows:
            events_df = exclude_existing_keys(
                materialize(events_df),
                prune_by_id_ranges(self.lake.events.read(), received_df, _DELIVERY),
                dedup_key,
            )
        with self.lake.changing(gained=events_df):
            self.lake.events.append(events_df)
        self.received.append(
            lookup_join(incoming_df, failures_df, [_DELIVERY], "left"), rebalanced
        )

    def _failures(self, validated_df: DataFrame, received_df: DataFrame) -> DataFrame:
        """Return one error per delivery that failed in this or an earlier micro-batch."""
        settings = self.settings
        columns = self.settings.declaration.names
        raw_df = validated_df.select(
            _DELIVERY,
            settings.row_id,
            *(col(raw_column_name(name)).alias(name) for name in columns),
        )
        errors_df = received_df.select(_DELIVERY, BATCH_ERROR)
        if settings.max_length is not None:
            errors_df = errors_df.union(
                raw_df.select(_DELIVERY, length_error(columns, settings.max_length))
            )
        if self.steps:
            sizes_df = raw_df.groupBy(_DELIVERY).agg(count("*").alias("_size"))
            chunk_id = pmod(
                xxhash64(settings.row_id), ceil(col("_size") / settings.batch_size)
            )
            chunked_df = lookup_join(raw_df, sizes_df, [_DELIVERY]).withColumn(
                "_part", chunk_id
            )
            errors_df = errors_df.union(
                find_failed_batches(
                    chunked_df, _DELIVERY, columns, self.steps, part="_part"
                )
            )
        errors_by_delivery = errors_df.filter(isnotnull(BATCH_ERROR)).groupBy(_DELIVERY)
        return materialize(
            errors_by_delivery.agg(F.min(BATCH_ERROR).alias(BATCH_ERROR))
        )


class DistinctActions(StreamJob):
    """Deduplicates actions with no time limit on retries, keeping the first to arrive. Invalid events are quarantined.

    Session IDs are masked before they reach the state store, so checkpoints never contain them in plaintext.
    """

    def __init__(self, spark: SparkSession, root: str, key: MaskingKey):
        super().__init__(spark, root)
        self.key = key

    @cached_property
    def actions(self) -> Dataset:
        schema = (
            "session_id string, order_status string, order_date timestamp, event_id bigint, order_id bigint, "
            "product_department string, item_price double"
        )
        return self.dataset("actions", schema)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = deduplicate_within_arrow_batches(
            filter_valid_rows(stream_df, CART), ACTION_KEY
        )
        deduplicated_df = events_df.withColumn(
            "session_id", self.key.digest("session_id")
        ).dropDuplicates(list(ACTION_KEY))
        sink = IdempotentAppender(self.actions, "event_id")
        return {
            "actions": foreach_batch_writer(
                deduplicated_df,
                lambda batch_df, batch_id: sink.append(materialize(batch_df)),
            ),
            "quarantine": self.quarantine_writer(stream_df),
        }

    def result(self) -> DataFrame:
        return self.actions.read()
