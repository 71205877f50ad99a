"""A directory of Parquet or CSV files with a fixed schema and optional Hive-style partitioning."""

import logging
import re
import secrets
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartlake.operators.sizing import estimated_bytes, rebalanced, compute_num_tasks
from cartlake.storage import files, folder_names
from cartlake.storage.journal import Journal, dataset_names

log = logging.getLogger(__name__)

# Partition column values, as strings. None in place of the list selects the whole dataset.
Folders = Sequence[str | None] | None
# Distributes rows across write tasks.
Layout = Callable[[DataFrame], DataFrame]

# RFC 4180 CSV: null is an empty field, an empty string is "", and every character is preserved.
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads any string equal to nullValue as null, even if quoted, so use a sentinel that matches no real value.
_CSV_READ = {
    **_CSV,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": uuid.uuid4().hex,
}

PART = "_part"

_SMALL_WRITE_BYTES = 32 * 1024 * 1024
_SMALL_WRITE_ROWS = 250_000
_RANGE_PREFIX = "id_div_"
_SPARK_STAGING = ".spark-staging"


@dataclass(frozen=True)
class IdRanges:
    """An innermost partition level that groups the first non-null of ``ids`` into ranges of ``width`` values."""

    ids: tuple[str, ...]
    width: int

    @classmethod
    def width_among(cls, columns: Sequence[str]) -> int | None:
        """Parse the width from the name of the range partition column, or return None if there isn't one."""
        return next(
            (
                int(name.removeprefix(_RANGE_PREFIX))
                for name in columns
                if name.startswith(_RANGE_PREFIX)
            ),
            None,
        )

    @property
    def name(self) -> str:
        return f"{_RANGE_PREFIX}{self.width}"

    @property
    def number(self) -> Column:
        return call_function("div", coalesce(*self.ids).cast("bigint"), lit(self.width))


def as_given(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Use this layout when they are already partitioned for writing."""
    return rows


class Dataset:
    """Reads and writes one stored table. All values round-trip unchanged, including partition values.

    Only directories created by this class are overwritten, so a wrong path can't destroy unrelated files. Only one job
    may write to a dataset at a time. Leaf partitions (*parts*) are the smallest unit that Spark can replace.

    Args:
        schema: A ``StructType`` or DDL string. Rows are cast to it, and extra columns are dropped.
        ranges: Subpartitions by id range, which keeps leaf partitions small however large their parent grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: Literal["parquet", "csv"] = "parquet",
        compression: str = "snappy",
        ranges: IdRanges | None = None,
    ):
        self.spark = spark
        self.path = path
        self.ranges = ranges
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.compression = compression
        self._text_partitions = [
            name for name in partition_by if self.schema[name].dataType == StringType()
        ]
        self._levels = [*partition_by, ranges.name] if ranges else list(partition_by)
        self._journal = Journal(spark, path)

    # Reading

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the dataset's schema."""
        return (
            self.spark.range(1)
            .filter("false")
            .select(lit(None).cast(self.schema).alias("row"))
            .select("row.*")
        )

    def read(self, partition_values: Folders = None) -> DataFrame:
        """Read the dataset, returning an empty DataFrame if it was never written.

        If ``partition_values`` is given, other partitions are pruned without listing their files.
        """
        if partition_values is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{name}" for name in self._stored_folders(partition_values)
            ]
        return (
            self._scan(paths).select(self._restored_columns())
            if paths
            else self.empty()
        )

    def located(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the dataset, or only the given relative paths, adding each row's leaf partition path as ``PART``."""
        if paths is None:
            paths = [""] if self.exists() else []
        if not paths:
            return self.empty().withColumn(PART, lit(""))
        stored_df = self._scan([f"{self.path}/{path}" for path in paths])
        return stored_df.select(*self._restored_columns(), self._part())

    def data_files(self) -> DataFrame:
        """Return each file's ``PART``, ``file_name`` and ``file_size`` without opening the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path] if self.exists() else [])
        return files_df.select(
            self._part(), "_metadata.file_name", "_metadata.file_size"
        )

    def leftovers(self) -> list[str]:
        """List temporary directories left by killed writes. Readers ignore them, but they may hold copies of rows."""
        names = files.child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(("_temporary", _SPARK_STAGING))
        ]

    def abandoned_staging(self) -> list[str]:
        """List the staging directory if an interrupted rewrite left it in the staging state."""
        return (
            [self._journal.staging_path]
            if self._journal.is_staging() and self._staging().exists()
            else []
        )

    def folders_of(self, rows: DataFrame) -> Folders:
        """Return the rows' distinct partition values, or None unless there is exactly one partition column.

        This collects one value per partition, which takes less driver memory than Spark's own file listing.
        """
        if len(self.partition_by) != 1:
            return None
        return [
            value
            for (value,) in rows.select(col(*self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    # Layouts

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Apply the default layout: one file per small partition, with large partitions split across tasks."""
        if not self._levels:
            return rows
        if estimated_bytes(rows) <= _SMALL_WRITE_BYTES:
            return self.folder_by_folder(rows)
        return rebalanced(self._ranged(rows), *self._levels).select(*rows.columns)

    def in_even_shares(
        self, rows: DataFrame, row_count: int, split_by: str
    ) -> DataFrame:
        """Repartition by row count, for rows that grow between the shuffle and the write, e.g. through masking.

        Each task sorts everything it writes, and ``balanced`` sizes tasks by compressed shuffle bytes. This layout
        bounds the rows per task instead, splitting large partitions into ranges of ``split_by``. The input is read
        twice, so it should be materialized or cached.
        """
        if not self._levels or row_count <= _SMALL_WRITE_ROWS:
            return self.balanced(rows)
        num_tasks = compute_num_tasks(self.spark, row_count)
        return (
            self._ranged(rows)
            .repartitionByRange(num_tasks, *self._levels, split_by)
            .select(*rows.columns)
        )

    def folder_by_folder(self, rows: DataFrame) -> DataFrame:
        """Hash-partition a small write, where file creation dominates the cost and rebalancing would use one task."""
        num_tasks = self.spark.sparkContext.defaultParallelism
        return (
            self._ranged(rows)
            .repartition(num_tasks, *self._levels)
            .select(*rows.columns)
        )

    # Writing

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows as new files.

        Each append stages under its own attempt id. With the default id, Hadoop's committer would also commit any
        output left by an earlier append that was killed.
        """
        self._journal.claim_if_new()
        self.recover()
        writer = self._writer(rows, layout).option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").save(self.path)

    def replace(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the whole dataset. The rows must not be read from it; use ``rewrite`` for that."""
        self._journal.require_own()
        if self._journal.pending():
            self._end_rewrite()
        self._overwrite(rows, layout, "static")

    def rewrite(
        self,
        rows: DataFrame,
        partition_values: Folders = None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with rows that may be derived from the dataset itself.

        The rows are first staged next to the dataset. If the job fails during staging, the dataset is unchanged; if it
        fails later, ``recover`` completes the rewrite. Call ``recover`` before reading the input rows.
        """
        self._require_settled()
        if partition_values is not None and not partition_values:
            return
        self._journal.require_own()
        self._journal.start_staging()
        self._staging()._overwrite(rows, None, "static")
        options = {
            "partition_by": self.partition_by,
            "file_format": self.file_format,
            "compression": self.compression,
        }
        ranges = self.ranges and [self.ranges.ids, self.ranges.width]
        self._journal.open(
            {
                "folders": partition_values,
                "schema": self.schema.jsonValue(),
                "form": options,
                "ranges": ranges,
            }
        )
        self._move_in(partition_values, layout)

    def revise(
        self, partitions: Sequence[str], transform: Layout, layout: Layout | None = None
    ) -> None:
        """Apply ``transform`` to the given leaf partitions in place. It must not move rows between partitions.

        The rows are written once, and Spark then swaps the partitions one at a time. After a failure and ``recover``,
        each partition is either entirely old or entirely new, so ``transform`` must be idempotent.
        """
        self._require_settled()
        if not partitions:
            return
        self._journal.require_own()
        if not self._levels:
            self.rewrite(transform(self.located()), layout=layout)
            return
        self._journal.open({"parts": list(partitions), "leftovers": self.leftovers()})
        self._swap(
            partitions, transform(self.located(partitions)), layout, in_place=True
        )
        self._journal.close()

    def recover(self) -> None:
        """Complete any interrupted rewrite, using its original schema and write options."""
        if not (intent := self._journal.pending()):
            return
        log.warning("Finishing an interrupted rewrite of %s", self.path)
        if "parts" in intent:
            self._restore(
                intent["parts"], set(self.leftovers()) - set(intent["leftovers"])
            )
        else:
            schema = StructType.fromJson(intent["schema"])
            ranges = intent["ranges"] and IdRanges(*intent["ranges"])
            Dataset(
                self.spark, self.path, schema, **intent["form"], ranges=ranges
            )._move_in(intent["folders"], None)

    def _require_settled(self) -> None:
        if self._journal.pending():
            raise RuntimeError(
                f"An earlier rewrite of {self.path} was interrupted; call recover() first"
            )

    def _restore(self, partitions: Sequence[str], temp_dirs: Collection[str]) -> None:
        """Restore partitions from Spark's staging directories if a swap was killed between the delete and rename."""
        for temp_dir in temp_dirs:
            for partition in partitions:
                if files.exists(
                    self.spark, f"{temp_dir}/{partition}"
                ) and not files.exists(self.spark, f"{self.path}/{partition}"):
                    files.copy(
                        self.spark,
                        f"{temp_dir}/{partition}",
                        f"{self.path}/{partition}",
                    )
        self._journal.close()

    def _staging(self) -> "Dataset":
        return Dataset(self.spark, self._journal.staging_path, self.schema)

    def _move_in(self, partition_values: Folders, layout: Layout | None) -> None:
        if partition_values is None:
            self._overwrite(self._staging().read(), layout, "static")
        else:
            partitions = self._stored_folders(partition_values)
            if self.ranges:
                partitions = [
                    f"{name}/{range_dir}"
                    for name in partitions
                    for range_dir in self._names_in(name)
                ]
            self._swap(partitions, self._staging().read(), layout)
        self._end_rewrite()

    def _swap(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        layout: Layout | None,
        in_place: bool = False,
    ) -> None:
        """Overwrite the partitions, then clear any whose file listing is unchanged, since they received no rows."""
        files_before = {
            partition: self._names_in(partition) for partition in partitions
        }
        self._overwrite(rows, layout, "dynamic", in_place)
        for partition in partitions:
            if self._names_in(partition) == files_before[partition]:
                while (
                    "/" in partition
                    and len(self._names_in(parent := partition.rpartition("/")[0])) == 1
                ):
                    partition = parent
                self._overwrite_with_nothing(partition)

    def _end_rewrite(self) -> None:
        self._journal.start_staging()
        self._staging()._overwrite(self.empty(), None, "static")
        self._journal.close()

    def _overwrite(
        self,
        rows: DataFrame,
        layout: Layout | None,
        mode: Literal["static", "dynamic"],
        in_place: bool = False,
    ) -> None:
        self._writer(rows, layout, in_place).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).save(self.path)

    def _overwrite_with_nothing(self, folder: str) -> None:
        """Clear a partition using an explicit spec, because dynamic overwrite skips partitions with no new rows."""
        partition_spec = dict(map(folder_names.parsed, folder.split("/")))
        stored_df = self._scan([self.path])
        sql_params = {
            f"value{index}": value
            for index, value in enumerate(partition_spec.values())
        }
        partition_exprs = [
            f"`{name}` = :{param}" for name, param in zip(partition_spec, sql_params)
        ]
        partition_exprs += [f"`{name}`" for name in self._levels[len(partition_spec) :]]
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({', '.join(partition_exprs)}) SELECT * FROM {{nothing}}",
            args=sql_params,
            stored=stored_df,
            nothing=self._filed(self.empty()).select(
                *(name for name in stored_df.columns if name not in partition_spec)
            ),
        )

    def _writer(
        self, rows: DataFrame, layout: Layout | None, in_place: bool = False
    ) -> DataFrameWriter:
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        output_df = self._filed(
            (layout or self.balanced)(
                rows.selectExpr([*casts, PART] if in_place else casts)
            )
        )
        options = (
            _CSV if self.file_format == "csv" else {"compression": self.compression}
        )
        return (
            output_df.write.format(self.file_format)
            .options(**options)
            .partitionBy(*self._levels)
        )

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Encode the partition columns for writing.

        Rows with a ``PART`` column stay in that partition, even if its directory was named under another locale.
        """
        for name in self._text_partitions:
            if PART in rows.columns:
                dir_name = substring_index(
                    substring_index(PART, "/", self._levels.index(name) + 1), "/", -1
                )
                ascii_only = folder_names.is_surrogate_folder(dir_name)
            else:
                ascii_only = lit(files.requires_ascii_names(self.spark, self.path))
            rows = folder_names.encode_partition_column(rows, name, ascii_only)
        return self._ranged(rows).drop(PART)

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.ranges.name, self.ranges.number)
            if self.ranges
            else rows
        )

    def _part(self) -> Column:
        """Extract the leaf partition path. This runs per row, so it avoids a split and URL-decodes only if needed."""
        depth = len(self._levels)
        partition_path = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        decoded_path = url_decode(F.replace(partition_path, lit("+"), lit("%2B")))
        return (
            when(partition_path.contains("%"), decoded_path)
            .otherwise(partition_path)
            .alias(PART)
        )

    def _names_in(self, folder: str) -> list[str]:
        return files.child_names(self.spark, f"{self.path}/{folder}")

    def _stored_folders(self, partition_values: Collection[str | None]) -> list[str]:
        (name,) = self.partition_by
        return folder_names.find_partition_folders(
            partition_values, name, files.child_names(self.spark, self.path)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read with an explicit schema to prevent partition type inference, which would turn ``007`` into 7."""
        extra_fields = [
            StructField(folder_names.full_value_column(name), StringType())
            for name in self._text_partitions
        ]
        extra_fields += (
            [StructField(self.ranges.name, LongType())] if self.ranges else []
        )
        reader = self.spark.read.format(self.file_format).schema(
            StructType([*self.schema, *extra_fields])
        )
        options = _CSV_READ if self.file_format == "csv" else {}
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return reader.options(
            basePath=self.path, partitionOverwriteMode="static", **options
        ).load(escaped_paths)

    def _restored_columns(self) -> list[Column | str]:
        return [
            (
                folder_names.decode_partition_column(name)
                if name in self._text_partitions
                else name
            )
            for name in self.schema.names
        ]


def list_parts(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct leaf partition paths in the output of ``located`` or ``data_files``.

    Collecting them takes less driver memory than Spark's own file listing.
    """
    return sorted(partition for (partition,) in rows.select(PART).distinct().collect())


def require_no_orphaned_files(spark: SparkSession, *roots: str) -> None:
    """Raise if a dataset under any root has files orphaned by a killed write, whose rows are invisible to jobs."""
    datasets = [
        Dataset(spark, f"{root}/{name}", StructType())
        for root in roots
        for name in dataset_names(spark, root)
    ]
    if orphans := [
        path
        for dataset in datasets
        for path in [*dataset.leftovers(), *dataset.abandoned_staging()]
    ]:
        raise RuntimeError(
            f"Killed writes left files that may hold personal data. Remove {orphans}, and run again"
        )
