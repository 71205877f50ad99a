"""Test that every built-in query with a SQL equivalent matches the result of its reference SQL."""

import inspect

import pytest

from cartlake.analytics import queries as analytics
from cartlake.crosscheck import sql_for
from cartlake.operators import queries as operators
from cartlake.plans import queries as plans
from cartlake.privacy import queries as privacy
from cartlake.quality import queries as quality
from cartlake.streaming import queries as streaming
from tests.comparison import assert_matches_sql, assert_same_table, run_sql

QUERIES = [
    query
    for module in (operators, plans, quality, privacy, analytics, streaming)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and sql_for(query)
]
FIXED_ROW_COUNT_QUERIES = [
    plans.load_failure_restart,
    quality.column_profile,
    quality.dedup_policy_impact,
    quality.rule_violations,
    quality.schema_drift_report,
    quality.schema_inference,
]
BATCHED_QUERIES = [
    operators.batch_assign,
    operators.dedup_keep_first,
    plans.abandoned_metrics,
    plans.batch_audit,
    plans.cart_lake_load,
    plans.row_verdicts,
    quality.dedup_policy_impact,
]
SKEWED_JOIN_QUERIES = [analytics.checkout_funnel]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_matches_sql_on_edge_case_rows(spark, shop, query):
    expected = run_sql(shop, sql_for(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, shop).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [*FIXED_ROW_COUNT_QUERIES, plans.cart_lake_load, analytics.session_visits],
    ids=name_of,
)
def test_matches_sql_on_empty_tables(spark, empty_shop, query):
    assert_matches_sql(query(spark, empty_shop), empty_shop, sql_for(query))


@pytest.mark.parametrize("query", SKEWED_JOIN_QUERIES, ids=name_of)
def test_matches_sql_with_broadcast_joins_disabled(spark, shop, no_broadcasts, query):
    assert_matches_sql(query(spark, shop), shop, sql_for(query))
