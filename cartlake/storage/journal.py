"""A journal stored next to each dataset that records this library's ownership and any rewrite in progress."""

import json

from pyspark.sql import SparkSession

from cartlake.storage import files

_FOLDER = "_journal"
_STATE_SUFFIX = ".json"
_STAGING_STATE = "{}"


def dataset_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the datasets created directly under a directory."""
    entries = files.child_names(spark, f"{folder}/{_FOLDER}")
    return [
        name.removesuffix(_STATE_SUFFIX)
        for name in entries
        if name.endswith(_STATE_SUFFIX)
    ]


class Journal:
    """Manages a dataset's state file and the staging path for its rewrites.

    The file's existence marks the dataset as owned by this library. It holds a rewrite's intent record from the end of
    staging until all rows are committed. Just before and after that, it holds only a marker that staged rows may exist.
    """

    def __init__(self, spark: SparkSession, dataset_path: str):
        parent, separator, name = dataset_path.rstrip("/").rpartition("/")
        self.spark = spark
        self.dataset_path = dataset_path
        self.staging_path = f"{parent}{separator}{_FOLDER}/{name}"
        self._state_file = self.staging_path + _STATE_SUFFIX

    def claim_if_new(self) -> bool:
        """Return whether this library owns the dataset, claiming it if its directory is missing or empty."""
        if files.exists(self.spark, self._state_file):
            return True
        if files.has_content(self.spark, self.dataset_path):
            return False
        self.close()
        return True

    def require_own(self) -> None:
        if not self.claim_if_new():
            raise FileExistsError(
                f"{self.dataset_path} holds files that cartlake didn't write; choose another folder"
            )

    def open(self, intent: dict) -> None:
        files.write_text(self.spark, self._state_file, json.dumps(intent))

    def start_staging(self) -> None:
        files.write_text(self.spark, self._state_file, _STAGING_STATE)

    def is_staging(self) -> bool:
        return files.read_text(self.spark, self._state_file) == _STAGING_STATE

    def close(self) -> None:
        files.write_text(self.spark, self._state_file, "")

    def pending(self) -> dict | None:
        """Return the intent record of an unfinished rewrite, if any.

        A partially written record was never acted on, so it is treated as absent.
        """
        try:
            return json.loads(files.read_text(self.spark, self._state_file))
        except json.JSONDecodeError:
            return None
