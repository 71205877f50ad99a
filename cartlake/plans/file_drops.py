"""Ingest CSV and JSON file drops line by line."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from cartlake.operators.validation import (
    REASON,
    STAGE,
    raw_column_name,
    validate,
    values_if_valid,
)
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.sources.lines import LINE, WELL_FORMED, split_csv, split_json
from cartlake.storage.quarantine import Quarantine
from cartlake.storage.scratch import materialize

MALFORMED = "malformed_record"
_SPLITTERS = {"csv": split_csv, "json": split_json}


def ingest_lines(
    lines: DataFrame,
    file_format: Literal["csv", "json"],
    quarantine_path: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Parse and validate lines (``line_id``, ``file_name``, ``line_text``); quarantine rejects with their raw text.

    Returns:
        One row per line, excluding blanks and headers, with its ``outcome`` and, if ``valid``, its parsed values.
    """
    declaration = settings.declaration
    is_well_formed = col(WELL_FORMED)
    validated = validate(
        _SPLITTERS[file_format](lines, declaration), declaration
    ).withColumns(
        {
            REASON: when(is_well_formed, col(REASON)).otherwise(MALFORMED),
            STAGE: when(is_well_formed, col(STAGE)).otherwise(f"parse_{file_format}"),
        }
    )
    rejected_text = when(isnotnull(REASON), col(LINE)).alias(LINE)
    pii_columns = {name: raw_column_name(name) for name in declaration.personal.names}
    raw_pii = [
        when(isnotnull(REASON) & is_well_formed, col(name)).alias(name)
        for name in pii_columns.values()
    ]
    staged = materialize(
        validated.select(
            "line_id",
            "file_name",
            rejected_text,
            *raw_pii,
            REASON,
            STAGE,
            *values_if_valid(declaration),
        )
    )
    rejected = staged.filter(isnotnull(REASON)).withColumns(
        {name: col(raw) for name, raw in pii_columns.items()}
    )
    open_line_quarantine(lines.sparkSession, quarantine_path, settings).write(
        rejected, run_time
    )
    outcome = coalesce(REASON, lit("valid")).alias("outcome")
    return staged.select("line_id", "file_name", outcome, *declaration.names)


def open_line_quarantine(
    spark: SparkSession, path: str, settings: LoadSettings = DEFAULT_SETTINGS
) -> Quarantine:
    """Open a quarantine for raw lines. It also stores the PII columns of well-formed lines to support erasure."""
    payload = ["file_name", LINE, *settings.declaration.personal.names]
    return Quarantine(spark, path, settings, ids=["line_id"], payload=payload)
