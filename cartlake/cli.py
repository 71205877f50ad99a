"""Command-line interface with one subcommand per scheduled job.

The masking key comes from the environment variable PII_SALT. Spark is configured as usual, by spark-submit or
spark-defaults.conf.
"""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.masking import KEY_VARIABLE, MaskingKey
from cartlake.operators.sizing import rebalanced
from cartlake.plans.changes import MIRROR_LAKE, merge_changes
from cartlake.plans.incremental import (
    ACTION_LAKE_SETTINGS,
    load_increment,
    get_high_watermark,
)
from cartlake.plans.job import DEFAULT_TABLE, open_source, run_load
from cartlake.plans.load import Paths
from cartlake.plans.maintenance import compact, inspect_lake, rename_departments
from cartlake.plans.replay import fixes_as_rows, replay
from cartlake.privacy.requests import erase_sessions
from cartlake.privacy.retention import apply_retention
from cartlake.privacy.rotation import crosswalk_at, rotate_key
from cartlake.settings import DEFAULT_SETTINGS, LoadSettings
from cartlake.sources.lines import LINE
from cartlake.sources.shop import FEED_COLUMNS
from cartlake.storage.dataset import Dataset
from cartlake.storage.lake import Lake
from cartlake.storage.quarantine import Quarantine
from cartlake.streaming.ingest import DeliveryIngest
from cartlake.streaming.job import FEED_SETTINGS

NEXT_KEY_VARIABLE = f"{KEY_VARIABLE}_NEXT"

_OPTIONS = {
    "source": {
        "required": True,
        "help": "a SQLite file (.db, .sqlite), a JDBC URL or a Parquet path",
    },
    "table": {
        "default": DEFAULT_TABLE,
        "help": "the table to read from a database (default: %(default)s)",
    },
    "batch-size": {
        "type": int,
        "help": "rows per batch, in place of the number in the settings",
    },
    "lake": {"required": True, "help": "the lake's folder"},
    "quarantine": {"required": True, "help": "the quarantine's folder"},
    "audit": {"help": "a folder in which to log every batch"},
    "report": {
        "help": "a folder to add the report to, as CSV; by default it is printed"
    },
    "also": {
        "action": "append",
        "default": [],
        "metavar": "PATH",
        "help": "a feed, change log or table of corrections, as Parquet, that has also fed the lake; may be repeated",
    },
    "changes": {"required": True, "help": "the change log, as Parquet"},
    "fixes": {"required": True, "help": "the staff's corrections, as Parquet"},
    "requests": {"required": True, "help": "the shoppers' requests, as Parquet"},
    "mask-after": {
        "required": True,
        "type": float,
        "metavar": "DAYS",
        "help": "how long rejects stay in clear",
    },
    "remove-after": {
        "required": True,
        "type": float,
        "metavar": "DAYS",
        "help": "how long rejects stay at all",
    },
    "crosswalk": {
        "required": True,
        "help": "a folder, apart from the lake, for the pairs of old and new digests",
    },
    "name": {
        "required": True,
        "nargs": 2,
        "action": "append",
        "metavar": ("OLD", "NEW"),
        "help": "one correction, which may be repeated; an empty NEW means no department",
    },
    "max-files": {
        "type": int,
        "default": 1000,
        "help": "the most files in one micro-batch (default: %(default)s)",
    },
    "landing": {
        "required": True,
        "help": "the folder in which the feed's Parquet files arrive",
    },
    "root": {
        "required": True,
        "help": "the folder for the stream's lake, quarantine and checkpoints",
    },
    "every": {
        "help": "keep running, with a micro-batch this often, such as '1 minute'; by default stop when drained"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    _set_up_logging(args.log_level, args.log_file)
    settings = args.defaults
    if args.settings:
        settings = settings.updated_from(
            Path(args.settings).read_text(encoding="utf-8")
        )
    args.command(SparkSession.builder.appName("cartlake").getOrCreate(), args, settings)


def _load(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Overwrite a lake with validated, masked and deduplicated source rows."""
    if args.batch_size is not None:
        settings = replace(settings, batch_size=args.batch_size)
    print(
        run_load(
            spark,
            args.source,
            Paths(args.lake, args.quarantine, args.audit),
            settings,
            args.table,
        ).summary
    )


def _load_incremental(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Incrementally load the source rows added since the last run."""
    key = MaskingKey.from_environment()
    source = open_source(
        spark,
        args.source,
        args.table,
        settings,
        after=get_high_watermark(Lake(spark, args.lake, settings)),
    )
    settings = settings.fitted_to(source.columns)
    load_increment(
        source,
        Lake(spark, args.lake, settings),
        Quarantine(spark, args.quarantine, settings),
        key,
    )


def _merge_changes(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Apply the source's change log to a lake that stores row_id."""
    key = MaskingKey.from_environment()
    lake = Lake.open(spark, args.lake, settings)
    cdc_settings = replace(
        lake.settings,
        id_columns=MIRROR_LAKE.id_columns,
        quarantine_name="rejected_changes",
    )
    merge_changes(
        spark.read.parquet(args.changes),
        lake,
        Quarantine(spark, args.quarantine, cdc_settings),
        key,
    )


def _replay(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Apply corrections to quarantined source rows and load those that now pass validation."""
    key = MaskingKey.from_environment()
    lake = Lake.open(spark, args.lake, settings)
    quarantine = Quarantine(spark, args.quarantine, lake.settings)
    fixes = spark.read.parquet(args.fixes)
    for dataset in quarantine.datasets():
        if (
            dataset.path.startswith(quarantine.growing.path)
            and LINE not in dataset.schema.names
        ):
            _write_report(
                replay(dataset, fixes, lake, key).groupBy("outcome").count(),
                args.report,
            )


def _compact(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Compact small files in each partition of the events table."""
    _write_report(compact(Lake.open(spark, args.lake, settings).events), args.report)


def _rename_departments(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Correct department names in a lake."""
    print(
        rename_departments(
            Lake.open(spark, args.lake, settings),
            {old: new or None for old, new in args.name},
        )
    )


def _inspect(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Validate stored events against their declared schema and reconcile the metrics with them."""
    failed_checks = inspect_lake(Lake.open(spark, args.lake, settings)).filter(
        "NOT sound"
    )
    if not failed_checks.isEmpty():
        _write_report(failed_checks, args.report)
        raise SystemExit(f"The lake at {args.lake} is not sound")


def _erase(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Apply session erasure requests to a lake and its quarantine."""
    key = MaskingKey.from_environment()
    lake = Lake.open(spark, args.lake, settings)
    quarantine = Quarantine(spark, args.quarantine, lake.settings)
    _write_report(
        erase_sessions(spark.read.parquet(args.requests), lake, quarantine, key),
        args.report,
    )


def _apply_retention(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Mask or delete quarantined rows that are past their retention thresholds."""
    key = MaskingKey.from_environment()
    quarantine = Quarantine(spark, args.quarantine, settings)
    print(
        apply_retention(
            quarantine,
            key,
            timedelta(days=args.mask_after),
            timedelta(days=args.remove_after),
        )
    )


def _rotate_key(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Rotate the masking key from PII_SALT to PII_SALT_NEXT for a lake and its masked quarantined rows."""
    keys = MaskingKey.from_environment(), MaskingKey.from_environment(
        variable=NEXT_KEY_VARIABLE
    )
    sources = [open_source(spark, args.source, args.table, settings)]
    for df in map(spark.read.parquet, args.also):
        sources.append(
            fixes_as_rows(df, settings.declaration) if "new_value" in df.columns else df
        )
    lake = Lake.open(spark, args.lake, settings)
    crosswalk = crosswalk_at(spark, args.crosswalk)
    rotate_key(
        sources,
        lake,
        crosswalk,
        *keys,
        Quarantine(spark, args.quarantine, lake.settings),
    )


def _ingest(
    spark: SparkSession, args: argparse.Namespace, settings: LoadSettings
) -> None:
    """Ingest feed files as they arrive, resuming from the last checkpoint."""
    job = DeliveryIngest(
        spark, args.root, MaskingKey.from_environment(), settings=settings
    )
    feed = (
        spark.readStream.schema(FEED_COLUMNS)
        .option("maxFilesPerTrigger", args.max_files)
        .parquet(args.landing)
    )
    if args.every:
        job.start(feed, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain(feed)


def _write_report(df: DataFrame, path: str | None) -> None:
    """Append all rows to ``path`` as CSV, or print them to stdout if no path is given."""
    if path:
        Dataset(df.sparkSession, path, df.schema, file_format="csv").append(
            df, rebalanced
        )
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable,
        options: str,
        defaults: LoadSettings = DEFAULT_SETTINGS,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, defaults=defaults)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.add_argument(
            "--settings",
            help="a TOML file with the settings that differ from the defaults",
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        subparser.add_argument(
            "--log-file", help="a file to append the log to, besides the console"
        )

    add_command("load", _load, "source table lake quarantine audit batch-size")
    add_command(
        "increment",
        _load_incremental,
        "source table lake quarantine",
        ACTION_LAKE_SETTINGS,
    )
    add_command("merge-changes", _merge_changes, "changes lake quarantine")
    add_command("ingest", _ingest, "landing root every max-files", FEED_SETTINGS)
    add_command("replay", _replay, "fixes lake quarantine report")
    add_command("compact", _compact, "lake report")
    add_command("rename", _rename_departments, "lake name")
    add_command("inspect", _inspect, "lake report")
    add_command("erase", _erase, "requests lake quarantine report")
    add_command("retain", _apply_retention, "quarantine mask-after remove-after")
    add_command(
        "rotate-key", _rotate_key, "source table also lake quarantine crosswalk"
    )
    return parser


def _set_up_logging(level: str, log_file: str | None) -> None:
    """Configure only this package's logger: at DEBUG, Py4J would log every JVM call, including the masking key."""
    formatter = logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("cartlake")
    logger.setLevel(level)
    logger.handlers = [logging.StreamHandler()]
    if log_file:
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
        logger.addHandler(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in logger.handlers:
        handler.setFormatter(formatter)
