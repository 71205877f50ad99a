"""Scratch storage for intermediate results that must survive executor loss.

Results are stored as Parquet tables in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartlake.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create a scratch directory, deleted when the enclosing ``scratch_scope`` exits or otherwise on shutdown."""
    path = f"{shared_root(spark).rstrip('/')}/cartlake-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    scope = _scope.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Also works as a function decorator."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage and giving it a known size."""
    path = f"{new_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so partitions are recomputed after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
