"""The data lake: masked ``events`` and the ``abandoned_metrics`` aggregated from them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.operators.events import ABANDONED_COUNT, IS_ABANDONED, count_abandoned
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.storage import files
from cartlake.storage.dataset import Dataset, Folders, IdRanges
from cartlake.storage.scratch import materialize

EVENTS = "events"
METRICS = "abandoned_metrics"


class Lake:
    """Two Hive-partitioned Parquet datasets under one root, with schemas defined by the settings.

    The lake keeps a marker for each derived table that is in sync with the events. A job clears the markers before
    writing and restores them for the tables it has updated. After a failure, any table that may be stale is fully
    recomputed; otherwise updates are incremental.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: LoadSettings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        field_types = {field.name: field.stored_type for field in settings.declaration}
        id_types = dict.fromkeys(settings.id_columns, "bigint")
        group_types = {name: field_types[name] for name in settings.group_by}
        ranges = (
            IdRanges(settings.id_columns, settings.ids_per_folder)
            if settings.ids_per_folder
            else None
        )
        self.events = self._dataset(
            EVENTS, {**id_types, **field_types, IS_ABANDONED: "boolean"}, ranges
        )
        self.metrics = self._dataset(
            METRICS, {**group_types, ABANDONED_COUNT: "bigint"}
        )
        self._generation_file = f"{root}/bookkeeping/generation"
        self._in_step_file = f"{root}/bookkeeping/in_step"

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, settings: LoadSettings = DEFAULT_SETTINGS
    ) -> "Lake":
        """Open an existing lake, inferring its columns and id range width from the stored events."""
        default_lake = cls(spark, root, settings)
        default_lake.events.recover()
        stored_columns, width = default_lake._stored_form()
        if not stored_columns:
            raise FileNotFoundError(f"There are no events under {root}")
        id_columns = tuple(
            name
            for name in stored_columns
            if name not in (*settings.declaration.names, IS_ABANDONED)
        )
        declaration = settings.declaration.only(stored_columns)
        return cls(
            spark,
            root,
            replace(
                settings,
                declaration=declaration,
                id_columns=id_columns,
                ids_per_folder=width,
            ),
        )

    def prepare(self) -> None:
        """Recover interrupted rewrites, then check that an update would keep all columns and the id range width."""
        self.events.recover()
        self.metrics.recover()
        stored_columns, width = self._stored_form()
        if unknown := set(stored_columns) - set(self.events.schema.names):
            raise ValueError(
                f"The events under {self.root} have columns that the settings lack: {sorted(unknown)}"
            )
        if stored_columns and width != self.settings.ids_per_folder:
            raise ValueError(
                f"The events under {self.root} were written with ids_per_folder = {width}"
            )

    def start_afresh(self) -> None:
        """Prepare for a full reload by invalidating all sync markers and saved job state."""
        self.mark_in_doubt()
        files.write_text(self.spark, self._generation_file, uuid.uuid4().hex)

    def is_in_step(self, dataset: Dataset) -> bool:
        """Return whether a derived table, with its current columns, is marked as in sync with the events."""
        return self._note_for(dataset) in self._notes()

    @contextmanager
    def changing(
        self, gained: DataFrame | None = None, lost: DataFrame | None = None
    ) -> Iterator[None]:
        """Wrap a write that inserts the ``gained`` events and deletes the ``lost`` ones, then update the metrics.

        The metrics are updated incrementally if they were in sync, and fully recomputed otherwise.
        """
        group_by = self.settings.group_by
        was_in_sync = self.is_in_step(self.metrics)
        metrics_df = None
        if was_in_sync and (gained is not None or lost is not None):
            counts_df = self.metrics.read()
            for delta_df, sign in ((gained, 1), (lost, -1)):
                if delta_df is not None:
                    counts_df = counts_df.union(
                        delta_df.filter(IS_ABANDONED).select(*group_by, lit(sign))
                    )
            totals_df = counts_df.groupBy(*group_by).agg(
                F.sum(ABANDONED_COUNT).alias(ABANDONED_COUNT)
            )
            metrics_df = materialize(totals_df.filter(col(ABANDONED_COUNT) > 0))
        self.mark_in_doubt()
        yield
        if metrics_df is not None:
            self.write_metrics(metrics_df)
        elif was_in_sync:
            self.mark_in_step(self.metrics)
        else:
            self.refresh_metrics()

    def mark_in_step(self, *datasets: Dataset) -> None:
        self._note_in_step(self._notes() | set(map(self._note_for, datasets)))

    def mark_in_doubt(self, dataset: Dataset | None = None) -> None:
        """Clear the sync marker for one derived table, or for all of them by default."""
        self._note_in_step(
            self._notes() - {self._note_for(dataset)} if dataset else set()
        )

    def write_metrics(self, metrics_df: DataFrame) -> None:
        """Overwrite the metrics and mark them as in sync. The counts must match the stored events."""
        self.mark_in_doubt(self.metrics)
        one_row_per_partition = set(self.settings.group_by) == set(
            self.metrics.partition_by
        )
        self.metrics.replace(
            metrics_df, self.metrics.folder_by_folder if one_row_per_partition else None
        )
        self.mark_in_step(self.metrics)

    def refresh_metrics(self, partition_values: Folders = None) -> None:
        """Recompute the metrics from the stored events, for the given partitions or for all of them."""
        if (
            partition_values is None
            or self.metrics.partition_by != self.events.partition_by
        ):
            self.write_metrics(
                count_abandoned(self.events.read(), self.settings.group_by)
            )
        else:
            self.metrics.rewrite(
                count_abandoned(
                    self.events.read(partition_values), self.settings.group_by
                ),
                partition_values,
            )

    def bookkeeping(self, name: str, schema: str) -> Dataset:
        """Return a state table that tracks a job's changes to this lake since the last full load."""
        generation = files.read_text(self.spark, self._generation_file) or "first"
        return Dataset(
            self.spark, f"{self.root}/bookkeeping/{generation}/{name}", schema
        )

    def _note_for(self, dataset: Dataset) -> str:
        return f"{dataset.path.removeprefix(self.root)} {dataset.schema.names}"

    def _notes(self) -> set[str]:
        return set(files.read_text(self.spark, self._in_step_file).splitlines())

    def _note_in_step(self, markers: set[str]) -> None:
        if markers != self._notes():
            files.write_text(self.spark, self._in_step_file, "\n".join(sorted(markers)))

    def _dataset(
        self, name: str, column_types: dict[str, str], ranges: IdRanges | None = None
    ) -> Dataset:
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in column_types.items()
        )
        partition_by = tuple(
            column for column in self.settings.partition_by if column in column_types
        )
        path = f"{self.root}/{name}"
        return Dataset(
            self.spark,
            path,
            schema,
            partition_by,
            compression=self.settings.compression,
            ranges=ranges,
        )

    def _stored_form(self) -> tuple[list[str], int | None]:
        """Return the stored events' column names, excluding internal columns, and their id range width."""
        try:
            columns = (
                self.spark.read.parquet(self.events.path).columns
                if self.events.exists()
                else []
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            columns = []
        data_columns = [
            name
            for name in columns
            if not name.startswith("_") and not IdRanges.width_among([name])
        ]
        return data_columns, IdRanges.width_among(columns)
