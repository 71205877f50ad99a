"""Incrementally load new source rows, or events from another feed, into an existing lake.

Both jobs deduplicate against a lake-wide index of the ``dedup_key``. This also makes them idempotent, so they can be
rerun after a failure at any point.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from cartlake.declarations import ACTION_KEY
from cartlake.functions.masking import MaskingKey
from cartlake.operators.dedup import keep_first_per_key
from cartlake.operators.events import select_declared_columns, to_events
from cartlake.operators.sizing import repartition_if_small
from cartlake.operators.validation import (
    REASON,
    select_rejects,
    validate,
    clear_valid_raw_text,
)
from cartlake.plans.load import Listener
from cartlake.settings import USUAL_IDS_PER_FOLDER, LoadSettings
from cartlake.sources.inline import inline_table
from cartlake.storage.dataset import as_given
from cartlake.storage.indexes import ActionIndex, RejectIndex
from cartlake.storage.lake import EVENTS, METRICS, Lake
from cartlake.storage.quarantine import Quarantine, utc_time
from cartlake.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Settings for a lake that is globally deduplicated to one row per shopper action.
ACTION_LAKE_SETTINGS = LoadSettings(
    id_columns=("row_id",),
    dedup_key=ACTION_KEY,
    dedup_scope="global",
    ids_per_folder=USUAL_IDS_PER_FOLDER,
)

_PROGRESS = "increments"
_PROGRESS_COLUMNS = "run_time string, source_rows bigint, last_row_id bigint"


def get_high_watermark(lake: Lake) -> int | None:
    """Return the highest row id processed by incremental loads since the last full load."""
    return (
        lake.bookkeeping(_PROGRESS, _PROGRESS_COLUMNS)
        .read()
        .agg(F.max("last_row_id"))
        .first()[0]
    )


@scratch_scope()
def load_increment(
    source: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    key: MaskingKey,
    run_time: datetime | None = None,
    on_written: Listener | None = None,
) -> int:
    """Load the source rows above the high watermark and return the number of rows processed.

    The row id filter is pushed down to the source scan. The watermark advances only after all other writes succeed.
    """
    row_id = lake.settings.row_id
    watermark = get_high_watermark(lake)
    new_rows = source if watermark is None else source.filter(col(row_id) > watermark)
    validated = _stage_source(new_rows, lake.settings)
    row_count, last_row_id = validated.agg(count("*"), F.max(row_id)).first()
    if row_count:
        _append_new_rows(
            validated, lake.settings, lake, quarantine, key, run_time, on_written
        )
        entry = (utc_time(run_time).isoformat(), row_count, last_row_id)
        lake.bookkeeping(_PROGRESS, _PROGRESS_COLUMNS).append(
            inline_table(lake.spark, [entry], _PROGRESS_COLUMNS)
        )
    log.info("Processed %d new source rows", row_count)
    return row_count


@scratch_scope()
def merge_feed(
    feed: DataFrame,
    id_col: str,
    lake: Lake,
    quarantine: Quarantine,
    key: MaskingKey,
    run_time: datetime | None = None,
) -> None:
    """Insert feed actions that are missing from the lake, no matter how late they arrive.

    The row with the lowest ``id_col`` is kept for each action. The merge is insert-only: existing rows never change.
    """
    settings = replace(lake.settings, row_id=id_col)
    _append_new_rows(
        _stage_source(feed, settings), settings, lake, quarantine, key, run_time, None
    )


def _stage_source(source: DataFrame, settings: LoadSettings) -> DataFrame:
    """Validate and materialize the source, so later steps see a consistent snapshot even if the source grows."""
    validated = validate(
        repartition_if_small(
            select_declared_columns(source, settings), by=settings.row_id
        ),
        settings.declaration,
    )
    return materialize(clear_valid_raw_text(validated, settings.declaration))


def _append_new_rows(
    validated: DataFrame,
    settings: LoadSettings,
    lake: Lake,
    quarantine: Quarantine,
    key: MaskingKey,
    run_time: datetime | None,
    on_written: Listener | None,
) -> None:
    if not settings.dedup_key or settings.dedup_scope != "global":
        raise ValueError("Adding to a lake needs a dedup_key with global scope")
    notify = on_written or (lambda dataset: None)
    lake.prepare()
    action_index = ActionIndex(lake)
    reject_index = RejectIndex(lake, quarantine)
    reject_index.add_once(
        select_rejects(validated, settings.declaration, quarantine.ids),
        settings.row_id,
        run_time,
    )
    deduplicated = keep_first_per_key(
        select_declared_columns(validated.filter(isnull(REASON)), settings),
        settings.dedup_key,
        [settings.row_id],
    )
    new_rows = action_index.unknown(materialize(action_index.marked(deduplicated, key)))
    with lake.changing(gained=to_events(new_rows, settings, key)):
        # Mask only after staging and shuffling, because digests are long and don't compress.
        lake.events.append(
            to_events(
                lake.events.balanced(select_declared_columns(new_rows, settings)),
                settings,
                key,
            ),
            as_given,
        )
        notify(EVENTS)
        action_index.add(new_rows)
    lake.mark_in_step(action_index.dataset, reject_index.dataset)
    notify(METRICS)
