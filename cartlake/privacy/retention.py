"""Enforce the quarantine's PII retention policy by masking older rejects and deleting expired ones."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from cartlake.declarations import Declaration
from cartlake.functions.masking import MaskingKey
from cartlake.functions.text import trimmed
from cartlake.functions.times import read_time
from cartlake.operators.events import raw_digest
from cartlake.operators.validation import parse_columns
from cartlake.sources.lines import LINE
from cartlake.storage import files
from cartlake.storage.dataset import Dataset, require_no_orphaned_files
from cartlake.storage.quarantine import RUN_TIME, Quarantine, utc_time

log = logging.getLogger(__name__)

_REMOVED = "removed"
_MASKED = "masked"
_IN_CLEAR = "in_clear"


@dataclass(frozen=True)
class RetentionReport:
    """Counts of rows removed, masked and left unmasked by one retention run."""

    removed: int = 0
    masked: int = 0
    in_clear: int = 0


def apply_retention(
    quarantine: Quarantine,
    key: MaskingKey,
    mask_after: timedelta,
    remove_after: timedelta,
    now: datetime | None = None,
) -> RetentionReport:
    """Delete rejects older than ``remove_after`` and mask those older than ``mask_after``.

    Rejects with an unparseable timestamp are masked and retained. Masked rows move to a companion masked dataset, where
    they can still be counted, matched and erased, but are never replayed or masked again. The job is safe to rerun
    after a failure at any point.

    Raises:
        RuntimeError: If an interrupted write left orphaned files that may contain rows past the retention limits.
            Raised only after all other work is complete.
    """
    written_at = read_time(trimmed(RUN_TIME))
    now = utc_time(now)
    total_counts = Counter()
    is_expired = written_at < now - remove_after
    is_recent = written_at >= now - mask_after
    status = when(is_expired, _REMOVED).when(is_recent, _IN_CLEAR).otherwise(_MASKED)
    for dataset in quarantine.datasets():
        status_counts = Counter(dict(dataset.read().groupBy(status).count().collect()))
        if quarantine.is_masked(dataset):
            status_counts = Counter({_REMOVED: status_counts[_REMOVED]})
        if status_counts[_MASKED]:
            _move_to_masked_dataset(dataset, status, quarantine, key)
        elif status_counts[_REMOVED]:
            dataset.rewrite(dataset.read().filter(status != _REMOVED))
        total_counts += status_counts
    report = RetentionReport(**total_counts)
    log.info("Applied the retention limits to %s: %s", quarantine.root, report)
    require_no_orphaned_files(quarantine.spark, quarantine.root)
    return report


def union_with_masked_rows(quarantine: Quarantine, dataset: Dataset) -> DataFrame:
    """Union a dataset with its companion masked dataset, adding an ``is_masked`` flag."""
    masked = quarantine.masked_twin(dataset).read().withColumn("is_masked", lit(True))
    return dataset.read().withColumn("is_masked", lit(False)).union(masked)


def _move_to_masked_dataset(
    dataset: Dataset, status: Column, quarantine: Quarantine, key: MaskingKey
) -> None:
    """Move rows due for masking to the masked dataset, leaving only recent rows in the original.

    The masked dataset is written first. A marker file flags the move as in progress, so a restart doesn't append the
    same rows again.
    """
    masked_dataset = quarantine.masked_twin(dataset)
    spark = quarantine.spark
    masked_rows = _mask_rejects(
        dataset.read().filter(status == _MASKED), quarantine.settings.declaration, key
    )
    marker_path = f"{masked_dataset.path}.note"
    masked_dataset.recover()
    if files.read_text(spark, marker_path):
        masked_rows = masked_rows.exceptAll(masked_dataset.read())
    files.write_text(spark, marker_path, "moving")
    masked_dataset.append(masked_rows)
    dataset.rewrite(dataset.read().filter(status == _IN_CLEAR))
    files.write_text(spark, marker_path, "")


def _mask_rejects(
    rejects: DataFrame, declaration: Declaration, key: MaskingKey
) -> DataFrame:
    """Mask the PII columns. Raw lines from file drops can contain PII anywhere, so they are masked in full."""
    pii_fields = declaration.only(rejects.columns).personal
    digests = {field.name: raw_digest(field, key) for field in pii_fields}
    if LINE in rejects.columns:
        digests[LINE] = key.digest(LINE)
    return (
        parse_columns(rejects, pii_fields).withColumns(digests).select(*rejects.columns)
    )
