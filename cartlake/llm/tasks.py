"""Run NumPy and Arrow code inside Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cartlake.llm.arrays import run_offsets
from cartlake.storage import files
from cartlake.storage.scratch import shared_root

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited Arrow batches. It must return one array per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_bytes):
            yield _record_batch(func(batch), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to complete groups, batching small groups into one call. The caller must bound group sizes.

    Keys must be non-null integers. ``func`` receives a batch sorted by ``keys`` and ``order``, and the offsets of
    the group boundaries within it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in _slice_batches(batches, slice_bytes):
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if offsets[-1]:
                yield _record_batch(
                    func(batch.slice(0, offsets[-1]), offsets), arrow_schema
                )
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield _record_batch(func(batch, np.array([0, len(batch)])), arrow_schema)

    ship_package(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def map_runs(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each run of consecutive rows with equal keys through ``func``, which yields arrays matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in _slice_batches(batches, SLICE_BYTES)
            for record in batch.to_pylist()
        )
        for _, group in groupby(records, itemgetter(*keys)):
            for arrays in func(group):
                yield _record_batch(arrays, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Catalyst from evaluating it again for a filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = (
            func(*batch_slice.columns)
            for batch_slice in _slice_batches([batch], slice_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    ship_package(spark)
    return arrow_udf(run, spark_type).asNondeterministic()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at twice ``SLICE_BYTES`` so that large rows do not exhaust off-heap memory."""
    previous_value = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, path = files.resolve(
        spark, f"{shared_root(spark)}/cartlake-{sc.applicationId}.zip"
    )
    stream = file_system.create(path, True)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    sc.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_package.add(sc)


def _record_batch(arrays: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(array, dtype)
            for array, dtype in zip(arrays, schema.types, strict=True)
        ],
        schema,
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with an estimated size of at most ``max_bytes``, excluding each slice's last row."""
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        ):
            yield batch.slice(start, stop - start)
