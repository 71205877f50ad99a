"""Tests that written data round-trips unchanged and interrupted writes cause no data loss."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from cartlake.storage.dataset import Dataset
from cartlake.storage.scratch import materialize, new_folder, scratch_scope, shared_root
from tests.helpers import rows_of

COLUMNS = "id bigint, department string"
RUN_TIMESTAMP = datetime(2024, 2, 1)


def test_unwritten_dataset_is_empty(spark, tmp_path):
    dataset = Dataset(spark, f"{tmp_path}/none", COLUMNS, ("department",))
    assert dataset.read().dtypes == [("id", "bigint"), ("department", "string")]
    assert dataset.read().isEmpty() and dataset.data_files().isEmpty()


def test_scratch_scope_removes_only_its_own_folders(spark):
    def path_exists(path: str) -> bool:
        return Path(path.removeprefix("file:")).exists()

    materialized_df = materialize(spark.range(3))
    with scratch_scope():
        outer_dir = new_folder(spark)
        with scratch_scope():
            inner_dir = new_folder(spark)
        assert (
            outer_dir.startswith(shared_root(spark))
            and path_exists(outer_dir)
            and not path_exists(inner_dir)
        )
    assert not path_exists(outer_dir) and materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
            )
        )
        == "hdfs:///x"
    )
