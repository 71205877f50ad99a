"""Materialize the corpus operators' intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.storage.scratch import new_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and clean up its shuffle files, which can be as large as the corpus."""
    return _write_and_reload(rows, new_folder(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes its scratch tables on exit. Yield a function that saves one result outside it."""
    save_result = partial(_write_and_reload, folder=new_folder(spark))
    with scratch_scope():
        yield save_result


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)
