"""Test that no task buffers an entire large Parquet row group, even though a single task must read it."""

from cartlake.operators.batches import BATCH_ID, assign_batch_ids
from cartlake.plans import queries
from cartlake.sources.shop import read_table
from tests.helpers import get_query_plan, rows_of
from tests.row_groups import ROWS


def test_batch_assignment_avoids_sorting_entire_row_group(spark, unsplittable_shop):
    batched_df = assign_batch_ids(
        read_table(spark, unsplittable_shop, "cart_events"), "row_id", 70
    )
    expected = [(n, str(n), (n - 1) // 70 + 1) for n in range(1, ROWS + 1)]
    assert sorted(rows_of(batched_df, "row_id", "order_id", BATCH_ID)) == expected
    assert get_query_plan(batched_df).count("Exchange") == 2


def test_batch_assignment_shuffles_small_row_groups_once(
    spark, unsplittable_shop, tmp_path
):
    read_table(spark, unsplittable_shop, "cart_events").repartition(12).write.parquet(
        f"{tmp_path}/small.parquet"
    )
    batched_df = assign_batch_ids(
        read_table(spark, str(tmp_path), "small"), "row_id", 70
    )
    assert sorted(rows_of(batched_df, "row_id", BATCH_ID)) == [
        (n, (n - 1) // 70 + 1) for n in range(1, ROWS + 1)
    ]
    assert get_query_plan(batched_df).count("Exchange") == 1


def test_department_read_avoids_sorting_entire_row_group(spark, unsplittable_shop):
    assert rows_of(queries.lake_department_read(spark, unsplittable_shop)) == [
        ("TOYS", "ABANDONED", 59_400, 59_400)
    ]


def test_union_avoids_sorting_entire_row_group_of_either_source(
    spark, unsplittable_shop
):
    events_df = queries.union_clean_batches(spark, unsplittable_shop)
    expected = [
        (source, n, n)
        for source in ("cart_archive", "cart_events")
        for n in range(1, ROWS + 1)
    ]
    assert sorted(rows_of(events_df, "source", "row_id", "order_id")) == expected


def test_failed_load_and_restart_avoid_sorting_entire_row_group(
    spark, unsplittable_shop
):
    counts = dict(rows_of(queries.load_failure_restart(spark, unsplittable_shop)))
    assert counts == {
        "events": ROWS,
        "abandoned_metrics": 2,
        "quarantine_first_run": 0,
        "quarantine_second_run": 0,
    }
