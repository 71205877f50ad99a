"""Test queries with no SQL equivalent against brute-force results or their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from cartlake.analytics import queries
from cartlake.analytics.summaries import ActionFilter
from cartlake.sources.shop import valid_cart_events
from tests.comparison import normalize_table, run_sql
from tests.helpers import digest, rows_of


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in normalize_table(run_sql(data_dir, sql)).to_pylist()
    ]


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, shop, samples) -> str:
    return shop if request.param == "awkward" else f"{samples}/sf0.1"


def test_rolling_sessions_are_within_five_percent(spark, data_dir):
    sessions = defaultdict(list)
    sql = """
        SELECT order_date::DATE, product_department, session_id FROM valid_events WHERE order_status = 'ABANDONED'"""
    for day, department, session_id in fetch_rows(data_dir, sql):
        sessions[day, False, department].append(session_id)
        sessions[day, True, None].append(session_id)
    actual = rows_of(queries.approx_rolling_sessions(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(list(sessions))
    for day, is_total, department, count, *estimates in actual:
        assert count == len(sessions[day, is_total, department])
        for window_days, estimate in zip((1, 7), estimates):
            exact = len(
                {
                    s
                    for lag in range(window_days)
                    for s in sessions[day - timedelta(lag), is_total, department]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT product_department, order_status IS NOT DISTINCT FROM 'ABANDONED', list(item_price ORDER BY item_price)
        FROM valid_events WHERE isfinite(item_price) GROUP BY ALL"""
    prices_by_group = {
        (department, abandoned): prices
        for department, abandoned, prices in fetch_rows(data_dir, sql)
    }
    actual = rows_of(queries.approx_price_quantiles(spark, data_dir))
    for department, abandoned, count, min_price, max_price, *quantiles in actual:
        prices = prices_by_group.pop((department, abandoned))
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(prices, value)
            high_rank = bisect_right(prices, value)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.005) * count
                and high_rank >= (probability - 0.005) * count
            )
    assert not prices_by_group


def test_action_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    history = set(
        fetch_rows(
            data_dir, "SELECT session_id, order_status, order_date FROM valid_events"
        )
    )
    feed_rows = fetch_rows(
        data_dir,
        "SELECT event_id, session_id, order_status, order_date FROM valid_feed",
    )
    actions = {row[0]: row[1:] for row in feed_rows}
    actual = rows_of(queries.approx_seen_before(spark, data_dir))
    assert sorted(event_id for event_id, _ in actual) == sorted(actions)
    positives, negatives = (
        {actions[event_id] for event_id, seen in actual if seen is flag}
        for flag in (True, False)
    )
    assert positives & history and not negatives & history and not positives & negatives
    assert len(positives - history) <= 0.02 * len(set(actions.values()) - history) + 5


def test_action_filter_uses_under_four_bytes_per_action(spark, samples, tmp_path):
    events_df = valid_cart_events(spark, f"{samples}/sf0.01")
    ActionFilter(spark, f"{tmp_path}/filter").write(events_df)
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 4 * events_df.count()
    )


def test_identity_graph_matches_connected_components(spark, data_dir):
    sql = """
        SELECT * FROM (
            SELECT session_id, nullif(order_id, 0)::VARCHAR AS link FROM valid_events
            UNION SELECT session_id, nullif(order_id, 0)::VARCHAR FROM valid_export
            UNION SELECT session_id, 'mail:' || nullif(customer_email, '') FROM valid_export)
        WHERE session_id NOT IN ('', 's-guest')"""
    components, first_session_by_link = {}, {}
    for session_id, link in fetch_rows(data_dir, sql):
        component = components.setdefault(session_id, {session_id})
        linked_component = (
            components[
                first_session_by_link.setdefault(link.encode().lower(), session_id)
            ]
            if link
            else component
        )
        if linked_component is not component:
            linked_component |= component
            components |= dict.fromkeys(component, linked_component)
    expected = [
        (digest(session_id), min(map(digest, component)), len(component))
        for session_id, component in components.items()
    ]
    assert max(size for *_, size in expected) > 2
    assert sorted(rows_of(queries.session_identity_graph(spark, data_dir))) == sorted(
        expected
    )


def test_completion_probabilities_match_markov_chain_limit(spark, data_dir):
    sql = """
        SELECT first(product_department ORDER BY order_date, row_id), list(order_status ORDER BY order_date, row_id)
        FROM valid_events WHERE order_status IN ('PENDING', 'CHECKOUT', 'ABANDONED', 'COMPLETED', 'CANCELLED')
        GROUP BY order_id"""
    transitions = defaultdict(Counter)
    for department, statuses in fetch_rows(data_dir, sql):
        path = [status for status, _ in groupby(statuses)]
        for status, next_status in zip(path, [*path[1:], None]):
            if status != "COMPLETED":
                transitions[department, status][next_status] += 1
    probabilities = {}
    for _ in range(2000):
        probabilities = {
            (department, status): sum(
                n
                * probabilities.get(
                    (department, next_status), next_status == "COMPLETED"
                )
                for next_status, n in counts.items()
            )
            / counts.total()
            for (department, status), counts in transitions.items()
        }
    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.completion_probabilities(spark, data_dir))
    }
    assert 0 in probabilities.values()
    assert actual == {
        state: (transitions[state].total(), pytest.approx(probability, rel=1e-9, abs=0))
        for state, probability in probabilities.items()
    }
