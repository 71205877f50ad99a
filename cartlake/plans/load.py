"""Full load of a raw table into events, metrics and a quarantine, with row count reconciliation."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from cartlake.functions.masking import MaskingKey
from cartlake.operators.batches import BatchStep
from cartlake.operators.events import count_abandoned, to_events
from cartlake.operators.sizing import rebalanced
from cartlake.operators.validation import select_rejects, clear_valid_raw_text
from cartlake.operators.verdicts import (
    BATCH_FAILED,
    CLEAN,
    DUPLICATE,
    audit_batches,
    classify,
    filter_clean_rows,
    count_outcomes,
)
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.storage.dataset import Dataset, as_given
from cartlake.storage.lake import EVENTS, METRICS, Lake
from cartlake.storage.quarantine import Quarantine, utc_time
from cartlake.storage.scratch import cached, scratch_scope

log = logging.getLogger(__name__)

# Called with a dataset's name after it is written, for example to notify consumers. An exception fails the run.
Listener = Callable[[str], object]

_AUDIT_COLUMNS = (
    "run_time string, batch_id bigint, first_row_id bigint, last_row_id bigint, "
    "rows_in bigint, rows_out bigint, quarantined bigint, duplicates bigint"
)
_RUN_LOG_COLUMNS = "run_number int, run_time string, batch_id bigint, outcome string, stage string, row_count bigint"


@dataclass(frozen=True)
class Paths:
    """Output paths for a load.

    If ``quarantine`` is None, rejects are counted but not stored. See ``open_audit_log`` and ``open_run_log`` for the
    contents of the two logs.
    """

    lake: str
    quarantine: str | None
    audit: str | None = None
    run_log: str | None = None

    @classmethod
    def under(cls, root: str) -> "Paths":
        return cls(f"{root}/lake", f"{root}/quarantine")


@dataclass(frozen=True)
class RunSummary:
    """Row counts for one run, which must satisfy ``total_in = total_out + quarantined + duplicates``."""

    total_in: int
    total_out: int
    quarantined: int
    duplicates: int

    def __post_init__(self):
        if self.total_in != self.total_out + self.quarantined + self.duplicates:
            raise ValueError(
                f"Some rows are unaccounted for, as happens where a row id is null: {self}"
            )


@dataclass(frozen=True)
class LoadRun:
    """The row counts and outputs of a completed run."""

    summary: RunSummary
    lake: Lake
    quarantine: Quarantine | None


@scratch_scope()
def load(
    source: DataFrame,
    paths: Paths,
    key: MaskingKey,
    settings: LoadSettings = DEFAULT_SETTINGS,
    run_time: datetime | None = None,
    steps: Sequence[BatchStep] = (),
    on_written: Listener | None = None,
) -> LoadRun:
    """Validate, deduplicate and mask a source, and overwrite the lake with the result.

    The lake write is idempotent, so a failed run can be restarted without cleanup.

    Args:
        source: The raw table, including the ``settings.row_id`` column. It must not change during the load.
        run_time: The timestamp used to tag rejects and name their snapshot. Defaults to the current time.
        steps: Custom batch checks. If one raises, the entire batch is quarantined and the run continues.
    """
    settings = settings.fitted_to(source.columns)
    classified = classify(
        source, settings, steps, numbered=bool(paths.audit or paths.run_log)
    )
    return publish(classified, paths, key, settings, run_time, on_written)


def publish(
    classified: DataFrame,
    paths: Paths,
    key: MaskingKey,
    settings: LoadSettings,
    run_time: datetime | None = None,
    on_written: Listener | None = None,
) -> LoadRun:
    """Write the output of ``classify`` to the quarantine, lake and logs.

    Rejects are written first, so they are preserved even if the lake write fails. A dataset is left unchanged if the
    run has no rows for it, so an empty extract can't wipe the lake.
    """
    spark = classified.sparkSession
    run_time = utc_time(run_time)
    lake = Lake(spark, paths.lake, settings)
    quarantine = (
        None
        if paths.quarantine is None
        else Quarantine(spark, paths.quarantine, settings)
    )
    notify = on_written or (lambda dataset: None)
    try:
        with cached(
            clear_valid_raw_text(classified, settings.declaration)
        ) as cached_rows:
            counts = count_outcomes(cached_rows, settings)
            summary = _summarize_run(counts)
            if quarantine:
                quarantine.write(
                    select_rejects(cached_rows, settings.declaration, quarantine.ids),
                    run_time,
                )
            clean_rows = filter_clean_rows(cached_rows, settings)
            if summary.total_out:
                lake.start_afresh()
                # Mask only after the shuffle, because digests are long and don't compress.
                repartitioned = lake.events.in_even_shares(
                    clean_rows, summary.total_out, settings.row_id
                )
                lake.events.replace(to_events(repartitioned, settings, key), as_given)
                log.info("Wrote %d rows to %s", summary.total_out, lake.events.path)
                notify(EVENTS)
            else:
                log.warning("No rows for %s: leaving it as it is", lake.events.path)
            if publish_abandoned_metrics(to_events(clean_rows, settings, key), lake):
                notify(METRICS)
            if paths.audit:
                log_batches(cached_rows, settings, paths.audit, run_time)
            if paths.run_log:
                _log_run(counts, open_run_log(spark, paths.run_log), run_time)
    except Exception:
        log.error("The run of %s failed", run_time.isoformat())
        raise
    log.info("The run of %s is complete: %s", run_time.isoformat(), summary)
    return LoadRun(summary, lake, quarantine)


def publish_abandoned_metrics(events: DataFrame, lake: Lake) -> bool:
    """Overwrite the lake's metrics with abandoned event counts, if any. Return whether the metrics were written."""
    with cached(count_abandoned(events, lake.settings.group_by)) as metrics:
        if not (group_count := metrics.count()):
            log.warning("No rows for %s: leaving it as it is", lake.metrics.path)
            return False
        lake.write_metrics(metrics)
        log.info("Wrote %d rows to %s", group_count, lake.metrics.path)
        return True


def _summarize_run(counts: DataFrame) -> RunSummary:
    """Sum a run's outcome counts and log rejects by stage and reason. Batch failures are grouped under one reason."""
    batch_failed = col("outcome").startswith(BATCH_FAILED)
    group_keys = when(batch_failed, BATCH_FAILED).otherwise(col("outcome")), when(
        batch_failed, "batch"
    ).otherwise(col("stage"))
    totals, quarantined = Counter(), 0
    for outcome, stage, count in sorted(
        counts.groupBy(*group_keys).sum("row_count").collect(), key=str
    ):
        totals[outcome] += count
        if stage:
            quarantined += count
            log.warning("Rejected %d rows at the stage %s: %s", count, stage, outcome)
    return RunSummary(totals.total(), totals[CLEAN], quarantined, totals[DUPLICATE])


def open_run_log(spark: SparkSession, path: str) -> Dataset:
    """Open the run log: row counts by completed run, batch and outcome (clean, duplicate or rejection reason)."""
    return Dataset(spark, path, _RUN_LOG_COLUMNS)


def _log_run(counts: DataFrame, run_log: Dataset, run_time: datetime) -> None:
    (last_run_number,) = run_log.read().agg(zeroifnull(F.max("run_number"))).first()
    run_columns = {
        "run_number": lit(last_run_number + 1),
        "run_time": lit(run_time.isoformat()),
    }
    run_log.append(counts.withColumns(run_columns), rebalanced)


def open_audit_log(spark: SparkSession, path: str) -> Dataset:
    """Open the audit log, which has one row per batch per run."""
    return Dataset(spark, path, _AUDIT_COLUMNS)


def log_batches(
    classified: DataFrame, settings: LoadSettings, path: str, run_time: datetime
) -> None:
    """Append a run's per-batch statistics to the audit log."""
    batch_stats = audit_batches(classified, settings).withColumn(
        "run_time", lit(utc_time(run_time).isoformat())
    )
    open_audit_log(classified.sparkSession, path).append(batch_stats, rebalanced)
