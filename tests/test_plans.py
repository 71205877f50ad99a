"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from cartlake import CART, LoadSettings
from cartlake.analytics import abandonment, carts, shoppers
from cartlake.operators.events import to_events
from cartlake.operators.joins import prune_by_id_ranges
from cartlake.operators.validation import filter_valid_rows
from cartlake.operators.verdicts import audit_batches, classify, filter_clean_rows
from cartlake.quality import rejects
from cartlake.sources.shop import read_table
from tests.helpers import get_query_plan

SETTINGS = LoadSettings(batch_size=100)


@pytest.fixture
def source(spark, shop):
    return read_table(spark, shop, "cart_events")


def test_batch_assignment_validation_and_deduplication_share_one_shuffle(source, key):
    classified_df = classify(source, SETTINGS)
    for result_df in (
        to_events(filter_clean_rows(classified_df, SETTINGS), SETTINGS, key),
        audit_batches(classified_df, SETTINGS),
    ):
        plan = get_query_plan(result_df)
        assert plan.count("Exchange") == 1
        assert not re.search("Python|Arrow|SinglePartition|referrer", plan)


def test_filters_do_not_duplicate_parsing(source):
    filtered_df = filter_valid_rows(source, CART).filter(
        "order_date > '2024-01-01' AND order_id > 0"
    )
    assert get_query_plan(filtered_df).count("MMMM d, yyyy") == 1


def test_status_filter_is_pushed_below_parsing(source):
    plan = get_query_plan(
        filter_valid_rows(source, CART).filter("order_status = 'CANCELLED'")
    )
    assert plan.index("CANCELLED") > plan.index("MMMM d, yyyy")


def test_parser_codegen_stays_under_jit_method_size_limit(source):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(filter_valid_rows(source, CART), "codegen"),
    )
    assert len(method_sizes) == 1 and int(method_sizes[0]) < 8000


def test_window_group_limit_is_applied_before_shuffle(source):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(
            rejects.sample_rejects_for_review(source, CART, "product_department")
        ),
    )


def test_ordered_analytics_avoid_single_partition_and_cross_join(source, key):
    events_df = filter_valid_rows(source, CART)
    session_dfs = [
        shoppers.sessionize_visits(events_df, key),
        shoppers.detect_bursts(events_df, key),
    ]
    for result_df in (
        *session_dfs,
        carts.peak_open_carts(events_df),
        abandonment.cube(events_df),
    ):
        assert not re.search(
            "SinglePartition|Cartesian|NestedLoop|Python", get_query_plan(result_df)
        )


def test_sparse_id_filter_codegen_stays_under_jit_method_size_limit(spark):
    target_ids_df = spark.range(0, 1_000_000, 2000)
    pruned_df = prune_by_id_ranges(spark.range(1_000_000), target_ids_df, "id")
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(pruned_df, "codegen")
    )
    assert int(method_size) < 8000 and target_ids_df.exceptAll(pruned_df).isEmpty()
