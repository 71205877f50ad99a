"""Tests that streaming results are unaffected by read order, redelivery, or a crash before a checkpoint commit."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cartlake.crosscheck import sql_for
from cartlake.operators.validation import STAGE
from cartlake.sources.shop import CHANGE_COLUMNS, FEED_COLUMNS, valid_cart_events
from cartlake.streaming import queries, tables
from cartlake.streaming.carts import HeldStock, OrderState
from cartlake.streaming.changes import ChangeMetrics
from cartlake.streaming.idle import IdleCarts
from cartlake.streaming.ingest import DeliveryIngest, DistinctActions
from cartlake.streaming.job import FEED_SETTINGS
from cartlake.streaming.metrics import AbandonedValue, HourlyAbandonment, QualityAlerts
from cartlake.streaming.recoveries import RecoveredCarts
from tests.comparison import assert_matches_sql, run_sql, sorted_rows
from tests.helpers import make_cart_row, rows_of

NOON = datetime(2024, 2, 1, 12)
INVALID_EVENTS_SQL = "SELECT event_id FROM checked_feed WHERE reason IS NOT NULL"


class LandingZone:
    """A streaming source directory for writing input files and running a job to completion after each one."""

    def __init__(self, spark, folder: Path, columns: str = FEED_COLUMNS):
        self.folder = folder / "landing"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(columns).parquet(str(self.folder))

    def land(self, table: pa.Table) -> None:
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def feed(self, job, *events: dict):
        self.land(pa.Table.from_pylist(events))
        return job.drain(self.stream)


def make_event(
    event_id: int,
    status: str,
    event_minute: int,
    arrives: int | None = None,
    **overrides,
) -> dict:
    """Build an event for order 1. Times are in minutes after noon; arrival time defaults to event time."""
    event_time, arrival_time = (
        NOON + timedelta(minutes=offset)
        for offset in (event_minute, event_minute if arrives is None else arrives)
    )
    row = make_cart_row(1, order_status=status, order_date=str(event_time), **overrides)
    return {
        "event_id": event_id,
        "delivery_id": event_id,
        "arrived_at": arrival_time,
        **row,
    }


@pytest.fixture
def run_roughly(spark, shop, tmp_path, monkeypatch):
    """Run a job on a table randomly split into three files, redelivering the first and forcing a crash and compaction."""
    crashed_batch_ids = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crash_once_after_writing(writer, batch_handler):
        def process_batch(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.add(batch_id)
                raise InterruptedError("made to crash")

        return original_foreach_batch(writer, process_batch)

    def run_job(make_job, table_name="cart_feed", columns=FEED_COLUMNS, split_key=None):
        source_table = pq.read_table(f"{shop}/{table_name}.parquet")
        rng = random.Random(4)
        landing = LandingZone(spark, tmp_path, columns)
        row_keys = (
            source_table[split_key].to_pylist()
            if split_key
            else range(source_table.num_rows)
        )
        split_by_key = {key: rng.randrange(3) for key in row_keys}
        splits = [
            source_table.filter(pc.equal([split_by_key[key] for key in row_keys], i))
            for i in range(3)
        ]
        landing.land(splits[0])
        make_job().drain(landing.stream)
        landing.land(splits[1])
        with pytest.raises(StreamingQueryException, match="made to crash"):
            make_job().drain(landing.stream)
        landing.land(splits[2])
        landing.land(splits[0])
        job = make_job()
        job.drain(landing.stream)
        return job

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", crash_once_after_writing)
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    return run_job


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/job"


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (AbandonedValue, queries.stream_abandoned_metrics),
        (QualityAlerts, queries.stream_quality_alerts),
        (HeldStock, queries.stream_held_stock),
    ],
)
def test_streaming_views_match_sql(spark, shop, root, run_roughly, kind, query):
    assert_matches_sql(
        run_roughly(lambda: kind(spark, root)).result(), shop, sql_for(query)
    )


def test_hourly_abandonment_and_side_output_match_sql(spark, shop, root, run_roughly):
    job = run_roughly(lambda: HourlyAbandonment(spark, root))
    assert_matches_sql(job.result(), shop, sql_for(queries.stream_hourly_abandonment))
    early_or_late_sql = "SELECT event_id FROM valid_feed WHERE abs(epoch_us(order_date) - epoch_us(arrived_at)) > 7200e6"
    assert_matches_sql(job.set_aside.read().select("event_id"), shop, early_or_late_sql)


def test_order_state_and_quarantine_match_sql(spark, shop, root, key, run_roughly):
    job = run_roughly(lambda: OrderState(spark, root, key))
    assert_matches_sql(job.result(), shop, sql_for(queries.stream_order_state))
    assert_matches_sql(
        job.quarantine.growing.read().select("event_id"), shop, INVALID_EVENTS_SQL
    )


def test_deduplication_keeps_one_source_event_per_action(
    spark, shop, root, key, run_roughly
):
    job = run_roughly(lambda: DistinctActions(spark, root, key))
    columns = "${digest:session_id}, order_status, order_date, event_id, order_id, product_department, item_price"
    events = set(sorted_rows(run_sql(shop, f"SELECT {columns} FROM valid_feed")))
    for deduplicated_rows in (
        rows_of(job.result()),
        rows_of(queries.stream_dedup_actions(spark, shop)),
    ):
        assert set(deduplicated_rows) <= events
        assert Counter(row[:3] for row in deduplicated_rows) == Counter(
            {row[:3] for row in events}
        )
    assert_matches_sql(
        job.quarantine.growing.read().select("event_id"), shop, INVALID_EVENTS_SQL
    )


def test_idle_alerts_match_sql_and_notice_log(spark, shop, root, run_roughly):
    job = run_roughly(lambda: IdleCarts(spark, root))
    assert_matches_sql(job.result(), shop, sql_for(queries.stream_idle_carts))
    active_alerts = Counter()
    for event_id, notice in rows_of(job.notices.read(), "event_id", "notice"):
        active_alerts[event_id] += 1 if notice == "raised" else -1
    assert active_alerts == Counter(
        event_id for (event_id,) in rows_of(job.result(), "event_id")
    )


def test_recovered_carts_match_sql(spark, shop, root, run_roughly):
    job = run_roughly(
        lambda: RecoveredCarts(spark, root, valid_cart_events(spark, shop))
    )
    assert_matches_sql(job.result(), shop, sql_for(queries.stream_recovered_carts))


def test_cdc_metrics_match_sql(spark, shop, root, run_roughly):
    initial_df = valid_cart_events(spark, shop)
    job = run_roughly(
        lambda: ChangeMetrics(spark, root, initial_df), "cart_changes", CHANGE_COLUMNS
    )
    assert_matches_sql(job.result(), shop, sql_for(queries.stream_metrics_from_changes))


def test_ingest_fails_on_write_error(spark, tmp_path, root, key):
    Path(root).mkdir()
    Path(root, "lake").write_text("a file where the lake's folder should be")
    with pytest.raises(StreamingQueryException):
        LandingZone(spark, tmp_path).feed(
            DeliveryIngest(spark, root, key), make_event(1, "Pending", 0)
        )


def test_idle_alert_is_raised_on_timeout_and_withdrawn_on_late_event(
    spark, tmp_path, root
):
    job = IdleCarts(spark, root)
    landing = LandingZone(spark, tmp_path)
    assert landing.feed(job, make_event(1, "Pending", 0)).isEmpty()
    assert rows_of(
        landing.feed(job, make_event(2, "Pending", 30, order_id="invalid")), "event_id"
    ) == [(1,)]
    assert landing.feed(job, make_event(3, "Completed", 30, arrives=45)).isEmpty()
    assert rows_of(job.notices.read(), "sequence", "event_id", "notice") == [
        (1, 1, "raised"),
        (2, 1, "withdrawn"),
    ]


def test_stock_is_released_and_held_again(spark, tmp_path, root):
    job = HeldStock(spark, root)
    landing = LandingZone(spark, tmp_path)
    assert rows_of(
        landing.feed(job, make_event(1, "Pending", 0), make_event(2, "Pending", 0))
    ) == [("TOYS", 1, 1, 9.99)]
    assert landing.feed(
        job, make_event(3, "Abandoned", 5, product_department="Books")
    ).isEmpty()
    assert rows_of(landing.feed(job, make_event(4, "Checkout", 9))) == [
        ("TOYS", 1, 1, 9.99)
    ]


def test_held_stock_total_recovers_from_float_overflow(spark, tmp_path, root):
    job = HeldStock(spark, root)
    landing = LandingZone(spark, tmp_path)
    overflow_events = [
        make_event(i, "Pending", i, order_id="2", item_price="1e308") for i in (2, 3)
    ]
    assert rows_of(
        landing.feed(job, make_event(1, "Pending", 0), *overflow_events)
    ) == [("TOYS", 2, 3, float("inf"))]
    assert rows_of(landing.feed(job, make_event(4, "Completed", 5, order_id="2"))) == [
        ("TOYS", 1, 1, 9.99)
    ]


def test_delivery_split_across_files_loses_no_rows(spark, tmp_path, root, key):
    job = DeliveryIngest(
        spark, root, key, settings=replace(FEED_SETTINGS, max_length=50)
    )
    landing = LandingZone(spark, tmp_path)
    invalid_event = make_event(4, "Pending", 0, order_id="x")
    accepted_delivery = [
        make_event(1, "Abandoned", 0),
        make_event(2, "Abandoned", 1),
        make_event(3, "Abandoned", 0),
        invalid_event,
    ]
    rejected_delivery = [
        make_event(5, "Pending", 0, session_id="x" * 51),
        make_event(6, "Pending", 1),
    ]
    accepted_delivery, rejected_delivery = (
        [row | {"delivery_id": i} for row in rows]
        for i, rows in enumerate([accepted_delivery, rejected_delivery])
    )
    landing.feed(job, accepted_delivery[0], rejected_delivery[0])
    assert rows_of(
        landing.feed(job, *accepted_delivery, rejected_delivery[1]), "event_id"
    ) == [(1,), (2,)]
    quarantined_rows = rows_of(job.quarantine.growing.read(), "event_id", STAGE)
    assert quarantined_rows == [(4, "validate_schema"), (5, "batch_1"), (6, "batch_1")]
    assert rows_of(job.lake.metrics.read()) == [("TOYS", 2)]


def test_sparse_key_lookup_reads_only_matching_buckets(spark, root):
    table = tables.UpsertTable(
        spark, root, "id bigint, value int", ["id"], tables.LARGE_TABLE_BUCKETS
    )
    for batch_id in range(2):
        table.write(
            batch_id,
            spark.range(0, 10**15, 10**12).selectExpr("id", f"{batch_id} AS value"),
        )
    matched_df = table.rows_of(spark.range(0, 10**15, 4 * 10**14))
    assert sorted(rows_of(matched_df)) == [
        (row_id, 1) for row_id in range(0, 10**15, 4 * 10**14)
    ]
    assert len(matched_df.inputFiles()) <= 6 < len(table.read().inputFiles()) / 4
