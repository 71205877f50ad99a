"""Test that larger sources are read with more tasks rather than larger splits, regardless of compression ratio."""

import pytest

from cartlake import load
from cartlake.operators.batches import BATCH_ID, assign_batch_ids
from cartlake.operators.sizing import with_bounded_splits
from cartlake.plans import queries
from cartlake.plans.load import RunSummary
from cartlake.sources.shop import read_table
from tests.helpers import get_query_plan, rows_of
from tests.large_source import ROWS, read_guarded

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def test_batch_assignment_uses_bounded_splits_and_one_shuffle(spark, large_shop):
    batched_df = assign_batch_ids(
        read_guarded(spark, large_shop, "cart_events"), "row_id", 70
    )
    assert get_query_plan(batched_df).count("Exchange") == 1
    expected = [(n, str(n), (n - 1) // 70 + 1) for n in range(1, ROWS + 1)]
    assert sorted(rows_of(batched_df, "row_id", "order_id", BATCH_ID)) == expected


def test_load_with_bounded_splits_processes_all_rows(spark, large_shop, paths, key):
    assert load(
        read_guarded(spark, large_shop, "cart_events"), paths, key
    ).summary == RunSummary(ROWS, ROWS, 0, 0)


@pytest.mark.parametrize("setting", [None, "2"])
def test_bounded_splits_preserve_rows_and_session_config(spark, large_shop, setting):
    session = spark.newSession()
    if setting:
        session.conf.set(MIN_PARTITION_NUM_KEY, setting)
    source_df = read_table(session, large_shop, "cart_events")
    split_df = with_bounded_splits(source_df, ROWS)
    assert session.conf.get(MIN_PARTITION_NUM_KEY, None) == setting
    assert split_df.rdd.getNumPartitions() == 12
    assert split_df.schema == source_df.schema and rows_of(split_df) == rows_of(
        source_df
    )


@pytest.fixture
def guarded_shop(large_shop, monkeypatch) -> str:
    monkeypatch.setattr(queries, "read_table", read_guarded)
    return large_shop


def test_department_read_uses_bounded_splits(spark, guarded_shop):
    assert rows_of(queries.lake_department_read(spark, guarded_shop)) == [
        ("TOYS", "ABANDONED", 1188, 1188)
    ]


def test_lazy_union_uses_bounded_splits_for_both_sources(spark, guarded_shop):
    events_df = queries.union_clean_batches(spark, guarded_shop)
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None
    expected = [
        (source, n, n)
        for source in ("cart_archive", "cart_events")
        for n in range(1, ROWS + 1)
    ]
    assert sorted(rows_of(events_df, "source", "row_id", "order_id")) == expected


def test_failed_load_and_restart_use_bounded_splits(spark, guarded_shop):
    counts = dict(rows_of(queries.load_failure_restart(spark, guarded_shop)))
    assert counts == {
        "events": ROWS,
        "abandoned_metrics": 2,
        "quarantine_first_run": 0,
        "quarantine_second_run": 0,
    }
