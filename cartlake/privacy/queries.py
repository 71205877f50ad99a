"""Predefined privacy jobs for the shop tables. Jobs that modify a lake first load one into a scratch directory."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.declarations import CART
from cartlake.functions.masking import MaskingKey
from cartlake.plans.load import Paths, load
from cartlake.plans.queries import load_table, seed_lake
from cartlake.privacy.anonymity import compute_reidentification_risk
from cartlake.privacy.retention import apply_retention, union_with_masked_rows
from cartlake.settings import USUAL_IDS_PER_FOLDER, LoadSettings
from cartlake.sources.shop import (
    SAMPLE_KEY,
    SAMPLE_RUN_TIME,
    read_feed,
    read_for_parsing,
    read_table,
    valid_cart_events,
)
from cartlake.storage.quarantine import Quarantine
from cartlake.storage.scratch import new_folder

_ROTATED_SAMPLE_KEY = f"{SAMPLE_KEY}-2"


def quarantine_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2023, 11, 5, 2, tzinfo=UTC),
    mask_after: timedelta = timedelta(days=14),
    remove_after: timedelta = timedelta(days=28),
    secret: str = SAMPLE_KEY,
) -> DataFrame:
    """Seed a quarantine with the backlog, apply the retention policy, and return the remaining rows."""
    quarantine = Quarantine(
        spark, new_folder(spark), LoadSettings(quarantine_format="parquet")
    )
    quarantine.growing.append(read_table(spark, data_dir, "quarantine_backlog"))
    apply_retention(quarantine, MaskingKey(secret), mask_after, remove_after, now)
    return union_with_masked_rows(quarantine, quarantine.growing)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events could be re-identified from their unmasked columns."""
    return compute_reidentification_risk(valid_cart_events(spark, data_dir))
