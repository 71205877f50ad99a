"""Quarantine storage for rejected rows, with their raw values, rejection reason, stage and run timestamp.

Values are stored unmasked so that they can be repaired. Restrict access to the directory accordingly. Older
rejects can be masked and moved to a companion dataset.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartlake.operators.joins import exclude_existing_keys
from cartlake.operators.sizing import rebalanced
from cartlake.operators.validation import REASON, STAGE
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.storage import files
from cartlake.storage.dataset import Dataset
from cartlake.storage.journal import dataset_names
from cartlake.storage.scratch import cached

log = logging.getLogger(__name__)

RUN_TIME = "_quarantine_ts"
_MASKED_PREFIX = "masked_"


def utc_time(run_time: datetime | None = None) -> datetime:
    """Convert ``run_time`` to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def add_run_timestamp(rejects_df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Add the run timestamp as an ISO 8601 string column."""
    return rejects_df.withColumn(RUN_TIME, lit(utc_time(run_time).isoformat()))


class Quarantine:
    """Stores rejected rows under a root directory, as one snapshot per run or a single append-mode dataset.

    All datasets share a schema: the ID columns as longs, then the payload and three metadata columns as strings.
    The ID and payload columns default to those in the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: LoadSettings = DEFAULT_SETTINGS,
        ids: Sequence[str] | None = None,
        payload: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.ids = list(settings.source_ids if ids is None else ids)
        string_columns = [
            *(settings.declaration.names if payload is None else payload),
            REASON,
            STAGE,
            RUN_TIME,
        ]
        self._schema = StructType(
            [StructField(name, LongType()) for name in self.ids]
            + [StructField(name, StringType()) for name in string_columns]
        )
        self.growing = self._dataset(settings.quarantine_name)

    def snapshot(self, run_time: datetime) -> Dataset:
        return self._dataset(
            f"{self.settings.quarantine_name}_{utc_time(run_time):%Y%m%dT%H%M%S}"
        )

    def datasets(self) -> list[Dataset]:
        """Return all quarantine datasets under the root, completing any interrupted rewrites first.

        Each dataset uses the format and schema it was written with, which may differ from the current settings.
        """
        stored_datasets = [
            self._as_stored(name) for name in dataset_names(self.spark, self.root)
        ]
        return [dataset for dataset in stored_datasets if dataset]

    def is_masked(self, dataset: Dataset) -> bool:
        return dataset.path.startswith(f"{self.root}/{_MASKED_PREFIX}")

    def masked_twin(self, dataset: Dataset) -> Dataset:
        """Return the companion dataset that receives the rows of ``dataset`` after PII masking."""
        path = f"{self.root}/{_MASKED_PREFIX}{dataset.path.rpartition('/')[2]}"
        return Dataset(
            self.spark, path, dataset.schema, file_format=dataset.file_format
        )

    def write(self, rejects_df: DataFrame, run_time: datetime | None = None) -> int:
        """Write one run's rejects to the configured target and return the row count. Empty input writes no files.

        Raises:
            FileExistsError: If a snapshot already exists for the same second.
        """
        if rejects_df.isEmpty():
            return 0
        run_time = utc_time(run_time)
        target = (
            self.growing if self.settings.quarantine_append else self.snapshot(run_time)
        )
        if not self.settings.quarantine_append and target.exists():
            raise FileExistsError(
                f"The quarantine snapshot {target.path} already exists"
            )
        observation = Observation()
        target.append(
            add_run_timestamp(rejects_df, run_time).observe(
                observation, count("*").alias("rows")
            )
        )
        log.info("Quarantined %d rows in %s", observation.get["rows"], target.path)
        return observation.get["rows"]

    def add_once(self, rejects_df: DataFrame, run_time: datetime | None) -> None:
        """Append the rejects whose IDs are not yet in the append-mode dataset, so that reruns are idempotent."""
        self.growing.recover()
        rejects_df = rejects_df.dropDuplicates(self.ids)
        if self.growing.exists():
            rejects_df = exclude_existing_keys(
                rejects_df, self.growing.read(), self.ids
            )
        with cached(rejects_df):
            if not rejects_df.isEmpty():
                self.growing.append(add_run_timestamp(rejects_df, run_time), rebalanced)

    def _as_stored(self, name: str) -> Dataset | None:
        dataset = self._dataset(name)
        dataset.recover()
        extensions = {
            child.rpartition(".")[2]
            for child in files.child_names(self.spark, dataset.path)
        }
        formats = extensions & {"csv", "parquet"}
        if len(formats) > 1:
            raise ValueError(f"{dataset.path} mixes CSV and Parquet files")
        if not formats:
            return None
        (file_format,) = formats
        inferred_schema = (
            self.spark.read.format(file_format)
            .option("header", True)
            .load(dataset.path)
            .schema
        )
        schema = StructType(
            [
                self._schema[field.name] if field.name in self.ids else field
                for field in inferred_schema
            ]
        )
        return Dataset(self.spark, dataset.path, schema, file_format=file_format)

    def _dataset(self, name: str) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.root}/{name}",
            self._schema,
            file_format=self.settings.quarantine_format,
        )
