"""Predefined loads and lake jobs for the shop tables. Each runs in a scratch directory and returns its output."""

import logging
import os
from dataclasses import astuple, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnotnull

from cartlake.declarations import CART, ORDER_EXPORT
from cartlake.functions.masking import KEY_VARIABLE, MaskingKey
from cartlake.functions.numbers import total
from cartlake.operators.batches import BATCH_ID, make_max_length_step
from cartlake.operators.events import (
    ABANDONED_COUNT,
    nullify_unless_abandoned,
    to_events,
    union_sources,
)
from cartlake.operators.validation import REASON, STAGE, select_rejects, validate
from cartlake.operators.verdicts import classify, filter_clean_rows, get_row_outcomes
from cartlake.plans.file_drops import ingest_lines
from cartlake.plans.incremental import ACTION_LAKE_SETTINGS, merge_feed
from cartlake.plans.job import RUN_LOG, run_load
from cartlake.plans.load import (
    LoadRun,
    Paths,
    open_audit_log,
    load,
    log_batches,
    publish,
    publish_abandoned_metrics,
    open_run_log,
)
from cartlake.settings import DEFAULT_SETTINGS, ORDER_EXPORT_SETTINGS, LoadSettings
from cartlake.sources.shop import (
    SAMPLE_KEY,
    SAMPLE_RUN_TIME,
    read_for_parsing,
    read_table,
)
from cartlake.storage.lake import EVENTS, METRICS, Lake
from cartlake.storage.quarantine import RUN_TIME, Quarantine, add_run_timestamp
from cartlake.storage.scratch import cached, new_folder

log = logging.getLogger(__name__)

DEPARTMENT = "product_department"
DEPARTMENTS_OF_INTEREST = ("TOYS", "HEALTH/BEAUTY", "007", None)
DEPARTMENT_CORRECTIONS = {
    "ELECTRONIC": "ELECTRONICS",
    "HOME  & GARDEN": "HOME & GARDEN",
    "NULL": None,
}


def load_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    secret: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadRun:
    """Run a full load of one shop table into a new scratch directory."""
    key = MaskingKey(secret)
    return load(
        read_table(spark, data_dir, table),
        Paths.under(new_folder(spark)),
        key,
        settings,
        SAMPLE_RUN_TIME,
    )


def seed_lake(spark: SparkSession, data_dir: str, secret: str) -> Lake:
    """Seed a lake from ``cart_events`` for use by other jobs. Rejects aren't stored, so no unmasked PII is written."""
    key = MaskingKey(secret)
    return load(
        read_table(spark, data_dir, "cart_events"),
        Paths(new_folder(spark), quarantine=None),
        key,
    ).lake


def _build_events(source: DataFrame, settings: LoadSettings, secret: str) -> DataFrame:
    settings = settings.fitted_to(source.columns)
    return to_events(
        filter_clean_rows(classify(source, settings), settings),
        settings,
        MaskingKey(secret),
    )


def _cart_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_rejects(
        validate(read_for_parsing(spark, data_dir, "cart_events"), CART),
        CART,
        ["row_id"],
    )


def _masking_key_env(secret: str) -> dict[str, str]:
    return {KEY_VARIABLE: os.environ.get(KEY_VARIABLE) or secret}


def cart_lake_load(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Run a full load of ``cart_events`` and return the stored events."""
    return load_table(spark, data_dir, "cart_events", secret).lake.events.read()


def order_export_load(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Run a full load of the order system's export. Only the settings differ from the cart load."""
    return load_table(
        spark, data_dir, "order_export", secret, ORDER_EXPORT_SETTINGS
    ).lake.events.read()


def archive_load(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Run the default load on an older, typed extract that lacks ``session_id`` and has an undeclared column."""
    return load_table(spark, data_dir, "cart_archive", secret).lake.events.read()


def run_log(spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY) -> DataFrame:
    """Return the log of two scheduled job runs: one with defaults, one with small batches and a length limit."""
    source = f"{data_dir}/cart_events.parquet"
    paths = Paths.under(new_folder(spark))
    for day, settings in enumerate(
        [DEFAULT_SETTINGS, LoadSettings(batch_size=500, max_length=1000)]
    ):
        run_time = SAMPLE_RUN_TIME + timedelta(days=day)
        run_load(
            spark,
            source,
            paths,
            settings,
            run_time=run_time,
            environ=_masking_key_env(secret),
        )
    return open_run_log(spark, f"{paths.lake}/{RUN_LOG}").read().drop("run_time")


def abandoned_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    secret: str = SAMPLE_KEY,
) -> DataFrame:
    """Write and return abandoned item counts per department, computed directly from the raw table."""
    lake = Lake(spark, new_folder(spark), settings)
    source = nullify_unless_abandoned(
        read_table(spark, data_dir, "cart_events"), settings
    )
    publish_abandoned_metrics(_build_events(source, settings, secret), lake)
    return lake.metrics.read()


def abandoned_metrics_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return abandoned item counts per department and price."""
    return abandoned_metrics(
        spark, data_dir, LoadSettings(group_by=(DEPARTMENT, "item_price"))
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-batch audit log for one run."""
    path = f"{new_folder(spark)}/audit"
    source = read_table(spark, data_dir, "cart_events")
    log_batches(
        classify(source, DEFAULT_SETTINGS), DEFAULT_SETTINGS, path, SAMPLE_RUN_TIME
    )
    return open_audit_log(spark, path).read().drop("run_time")


def row_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's outcome, with the failed columns for rejects and the retained row id for duplicates."""
    classified = classify(read_table(spark, data_dir, "cart_events"), DEFAULT_SETTINGS)
    return get_row_outcomes(classified, DEFAULT_SETTINGS).drop("stage")


def batch_fault_isolation(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Load in batches of 500 with a step that fails on values over a length limit, and return each row's outcome."""
    key = MaskingKey(secret)
    settings = LoadSettings(batch_size=500)
    classified = classify(
        read_table(spark, data_dir, "cart_events"),
        settings,
        steps=[make_max_length_step(1000)],
    )
    publish(classified, Paths.under(new_folder(spark)), key, settings, SAMPLE_RUN_TIME)
    return get_row_outcomes(classified, settings).select(
        "row_id", BATCH_ID, "outcome", "stage"
    )


def load_failure_restart(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Simulate a failure between the event and metric writes, rerun the load, and return row counts per dataset."""

    def inject_failure(dataset: str) -> None:
        raise InterruptedError(f"Stopped after writing {dataset}")

    key = MaskingKey(secret)
    source = read_table(spark, data_dir, "cart_events")
    paths = Paths.under(new_folder(spark))
    first_run_time = SAMPLE_RUN_TIME
    second_run_time = SAMPLE_RUN_TIME + timedelta(hours=1)
    try:
        load(source, paths, key, run_time=first_run_time, on_written=inject_failure)
    except InterruptedError as error:
        log.warning("Restarting the failed run: %s", error)
    run = load(source, paths, key, run_time=second_run_time)
    datasets = {
        EVENTS: run.lake.events,
        METRICS: run.lake.metrics,
        "quarantine_first_run": run.quarantine.snapshot(first_run_time),
        "quarantine_second_run": run.quarantine.snapshot(second_run_time),
    }
    counts = {
        name: dataset.read().agg(count("*").alias("row_count"))
        for name, dataset in datasets.items()
    }
    return union_sources(counts).withColumnRenamed("source", "dataset")


def quarantine_write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run's rejects to a CSV snapshot and read them back."""
    quarantine = Quarantine(spark, new_folder(spark))
    quarantine.write(_cart_rejects(spark, data_dir), SAMPLE_RUN_TIME)
    return quarantine.snapshot(SAMPLE_RUN_TIME).read()


def quarantine_write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an append-mode quarantine with the backlog, append rejects from two daily runs, and return its rows."""
    quarantine = Quarantine(
        spark, new_folder(spark), LoadSettings(quarantine_append=True)
    )
    quarantine.growing.append(read_table(spark, data_dir, "quarantine_backlog"))
    with cached(_cart_rejects(spark, data_dir)) as rejected:
        for day in range(2):
            quarantine.write(rejected, SAMPLE_RUN_TIME + timedelta(days=day))
    return quarantine.growing.read()


def csv_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV file drops and return each line's outcome and parsed values."""
    lines = read_for_parsing(spark, data_dir, "cart_file_lines").filter(
        "file_format = 'csv'"
    )
    return ingest_lines(lines, "csv", new_folder(spark), run_time=SAMPLE_RUN_TIME)


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON file drops and return each line's outcome and parsed values."""
    lines = read_for_parsing(spark, data_dir, "cart_file_lines").filter(
        "file_format = 'json'"
    )
    return ingest_lines(lines, "json", new_folder(spark), run_time=SAMPLE_RUN_TIME)


def union_clean_batches(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Clean the current and archive tables independently and union the resulting events."""
    settings = LoadSettings(id_columns=("row_id",))
    tables = ("cart_events", "cart_archive")
    return union_sources(
        {
            name: _build_events(read_table(spark, data_dir, name), settings, secret)
            for name in tables
        }
    )


def union_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the quarantine backlog with the rejects from two sources that have different schemas."""
    export = validate(read_for_parsing(spark, data_dir, "order_export"), ORDER_EXPORT)
    sources = {
        "cart_events": add_run_timestamp(
            _cart_rejects(spark, data_dir), SAMPLE_RUN_TIME
        ),
        "order_export": add_run_timestamp(
            select_rejects(export, ORDER_EXPORT, ["row_id"]), SAMPLE_RUN_TIME
        ),
        "quarantine_backlog": read_table(spark, data_dir, "quarantine_backlog"),
    }
    payload = dict.fromkeys([*CART.names, *ORDER_EXPORT.names])
    return union_sources(sources).select(
        "source", "row_id", *payload, REASON, STAGE, RUN_TIME
    )


def lake_department_read(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Count events and sessions by status for selected departments, reading only their partitions."""
    events = seed_lake(spark, data_dir, secret).events.read(DEPARTMENTS_OF_INTEREST)
    return events.groupBy(DEPARTMENT, "order_status").agg(
        count("*").alias("event_rows"), count_distinct("session_id").alias("sessions")
    )


def lake_merge_late_feed(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Merge the live feed into a lake built from ``cart_events`` and return the newly inserted events."""
    key = MaskingKey(secret)
    paths = Paths.under(new_folder(spark))
    settings = replace(ACTION_LAKE_SETTINGS, id_columns=("row_id", "event_id"))
    lake = Lake(spark, paths.lake, settings)
    quarantine = Quarantine(spark, paths.quarantine, settings)
    for table, id_col in (("cart_events", "row_id"), ("cart_feed", "event_id")):
        merge_feed(
            read_for_parsing(spark, data_dir, table),
            id_col,
            lake,
            quarantine,
            key,
            SAMPLE_RUN_TIME,
        )
    return lake.events.read().filter(isnotnull("event_id")).drop("row_id")
