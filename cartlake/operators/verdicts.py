"""Classify each source row as clean, rejected or duplicate.

A single DataFrame holds the classification of every row. Events, rejects and counts are derived from it by filtering
and aggregating, so they always reconcile with the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from cartlake.operators.batches import (
    BATCH_ERROR,
    BATCH_GROUP,
    BATCH_ID,
    BatchStep,
    find_failed_batches,
    length_error,
    assign_batch_ids,
)
from cartlake.operators.events import select_declared_columns
from cartlake.operators.joins import lookup_join
from cartlake.operators.sizing import repartition_if_small
from cartlake.operators.validation import (
    FAILED_COLUMNS,
    REASON,
    STAGE,
    raw_column_name,
    validate,
)
from cartlake.settings import LoadSettings
from cartlake.storage.scratch import materialize

KEPT_ROW_ID = "kept_row_id"
CLEAN = "clean"
DUPLICATE = "duplicate"
BATCH_FAILED = "unhandled_batch_error"


def classify(
    source: DataFrame,
    settings: LoadSettings,
    steps: Sequence[BatchStep] = (),
    numbered: bool = True,
) -> DataFrame:
    """Validate the source rows and flag duplicates.

    Args:
        settings: Load settings already fitted to the source's columns.
        steps: Custom batch checks. If one raises, the entire batch is rejected.
        numbered: If false, ``batch_id`` is assigned only when classification requires it, which avoids a shuffle.

    Returns:
        The output of ``validate`` plus ``batch_id`` and ``kept_row_id``, the id of the row retained by deduplication.
    """
    rows = select_declared_columns(source, settings)
    has_length_limit = settings.max_length is not None
    if (
        numbered
        or steps
        or has_length_limit
        or (settings.dedup_key and settings.dedup_scope == "batch")
    ):
        rows = assign_batch_ids(rows, settings.row_id, settings.batch_size)
    else:
        rows = repartition_if_small(rows, by=settings.row_id)
    validated = validate(rows, settings.declaration)
    if has_length_limit:
        row_error = length_error(
            [raw_column_name(name) for name in settings.declaration.names],
            settings.max_length,
        )
        batch_error = F.max(row_error).over(Window.partitionBy(BATCH_ID, BATCH_GROUP))
        validated = _apply_batch_errors(
            validated.withColumn(BATCH_ERROR, batch_error), BATCH_ID
        )
    if steps:
        failures = find_failed_batches(
            rows, BATCH_ID, settings.declaration.names, steps, part=BATCH_GROUP
        )
        validated = reject_batches(validated, materialize(failures), BATCH_ID)
    return _mark_duplicates(validated, settings)


def reject_batches(
    validated: DataFrame, failures: DataFrame, batch_col: str
) -> DataFrame:
    """Reject every row of a failed batch, valid or not, with the batch error as its only rejection reason."""
    return _apply_batch_errors(
        lookup_join(validated, failures, [batch_col], "left"), batch_col
    )


def _apply_batch_errors(validated: DataFrame, batch_col: str) -> DataFrame:
    error = col(BATCH_ERROR)
    rejection_columns = {
        REASON: coalesce(concat(lit(f"{BATCH_FAILED}:"), error), REASON),
        STAGE: when(error.isNull(), col(STAGE)).otherwise(
            concat(lit("batch_"), col(batch_col).cast("string"))
        ),
    }
    return validated.withColumns(rejection_columns).drop(BATCH_ERROR)


def _mark_duplicates(validated: DataFrame, settings: LoadSettings) -> DataFrame:
    """Set ``kept_row_id`` on valid rows to the lowest row id with the same dedup key.

    Batch scope can safely use a window because batch size is bounded. Global scope needs an aggregate instead.
    """
    is_valid = isnull(REASON)
    dedup_key = settings.dedup_key
    if not dedup_key:
        kept_id = col(settings.row_id)
    elif settings.dedup_scope == "batch":
        kept_id = F.min(settings.row_id).over(
            Window.partitionBy(BATCH_ID, BATCH_GROUP, *dedup_key, REASON)
        )
    else:
        min_ids = (
            validated.filter(is_valid)
            .groupBy(*dedup_key)
            .agg(F.min(settings.row_id).alias(KEPT_ROW_ID))
        )
        validated = lookup_join(validated, min_ids, dedup_key, "left")
        kept_id = col(KEPT_ROW_ID)
    return validated.withColumn(KEPT_ROW_ID, when(is_valid, kept_id))


def filter_clean_rows(classified: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the valid, deduplicated rows to load."""
    return classified.filter(col(KEPT_ROW_ID) == col(settings.row_id))


def get_row_outcomes(classified: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return each source row's outcome (``clean``, ``duplicate`` or a rejection reason) with diagnostic columns."""
    return classified.select(
        settings.row_id,
        BATCH_ID,
        *_outcome_and_stage(settings),
        FAILED_COLUMNS,
        KEPT_ROW_ID,
    )


def count_outcomes(classified: DataFrame, settings: LoadSettings) -> DataFrame:
    """Count rows by ``batch_id``, ``outcome`` and ``stage``. A valid row with a null id has a null outcome."""
    batch_id = (
        col(BATCH_ID)
        if BATCH_ID in classified.columns
        else lit(None).cast("bigint").alias(BATCH_ID)
    )
    return classified.groupBy(batch_id, *_outcome_and_stage(settings)).agg(
        count("*").alias("row_count")
    )


def _outcome_and_stage(settings: LoadSettings) -> tuple[Column, Column]:
    is_kept = col(KEPT_ROW_ID) == col(settings.row_id)
    dedup_status = when(is_kept, CLEAN).when(~is_kept, DUPLICATE)
    return coalesce(REASON, dedup_status).alias("outcome"), col(STAGE).alias("stage")


def row_count_aggregates(settings: LoadSettings) -> list[Column]:
    """Return count aggregates over classified rows, such that ``rows_in = rows_out + quarantined + duplicates``."""
    is_kept = col(KEPT_ROW_ID) == col(settings.row_id)
    return [
        count("*").alias("rows_in"),
        count_if(is_kept).alias("rows_out"),
        count(REASON).alias("quarantined"),
        count_if(~is_kept).alias("duplicates"),
    ]


def audit_batches(classified: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the row id range and outcome counts for each batch."""
    id_range = F.min(settings.row_id).alias("first_row_id"), F.max(
        settings.row_id
    ).alias("last_row_id")
    return (
        classified.groupBy(BATCH_GROUP, BATCH_ID)
        .agg(*id_range, *row_count_aggregates(settings))
        .drop(BATCH_GROUP)
    )
