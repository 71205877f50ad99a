"""Cart lifecycle analytics: checkout funnel, recovery cohorts, concurrency and status transitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartlake.declarations import (
    ABANDONED,
    CANCELLED,
    CHECKOUT,
    CLOSING_STATUSES,
    COMPLETED,
    PENDING,
)
from cartlake.functions.numbers import safe_divide, total
from cartlake.functions.times import to_microseconds, period_number, utc_day, utc_week
from cartlake.operators.dedup import keep_first_per_key
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordered import lower_median, assign_run_numbers, running_sum
from cartlake.storage.scratch import materialize

_DAY = timedelta(days=1)
_UNPAID_STATUSES = (PENDING, CHECKOUT, ABANDONED, CANCELLED)
_END = "END"


def _filter_by_status(events: DataFrame, *statuses: str) -> DataFrame:
    return events.filter(col("order_status").isin(*statuses))


def _first_event_times(events: DataFrame, output_col: str) -> DataFrame:
    return events.groupBy("order_id").agg(F.min("order_date").alias(output_col))


def _add_funnel_step(
    orders: DataFrame, events: DataFrame, condition: str, output_col: str
) -> DataFrame:
    """Add each order's earliest event time matching ``condition``, or null. The condition may reference both inputs."""
    return orders.join(
        _first_event_times(
            lookup_join(events, orders, ["order_id"]).filter(condition), output_col
        ),
        "order_id",
        "left",
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count orders that were started, checked out and paid, in sequence, by the week and device of their first item."""
    columns = ["order_id", "order_status", "order_date", "row_id", "device"]
    funnel_events = materialize(
        _filter_by_status(events, PENDING, CHECKOUT, COMPLETED).select(*columns)
    )
    starts = keep_first_per_key(
        _filter_by_status(funnel_events, PENDING),
        ["order_id"],
        ["order_date", "row_id"],
    )
    starts = starts.select("order_id", "device", col("order_date").alias("started_at"))
    checkouts = _filter_by_status(funnel_events, CHECKOUT).select(
        "order_id", "order_date"
    )
    payments = (
        _filter_by_status(funnel_events, COMPLETED)
        .groupBy("order_id")
        .agg(F.max("order_date").alias("last_paid_at"))
    )
    orders = _add_funnel_step(
        starts, checkouts, "order_date >= started_at", "checked_out_at"
    ).join(payments, "order_id", "left")
    return (
        orders.groupBy(utc_week("started_at").alias("week"), "device")
        .agg(
            F.count("*").alias("started"),
            F.count("checked_out_at").alias("checked_out"),
            count_if(col("last_paid_at") >= col("checked_out_at")).alias("paid"),
        )
        .withColumn("conversion", safe_divide("paid", "started"))
    )


def recovery_cohorts(events: DataFrame) -> DataFrame:
    """Compute 1-day, 7-day and all-time recovery counts and the median time to payment, by week of abandonment."""
    outcome_events = materialize(
        _filter_by_status(events, ABANDONED, COMPLETED).select(
            "order_id", "order_status", "order_date"
        )
    )
    abandoned = _first_event_times(
        _filter_by_status(outcome_events, ABANDONED), "abandoned_at"
    )
    orders = _add_funnel_step(
        abandoned,
        _filter_by_status(outcome_events, COMPLETED),
        "order_date > abandoned_at",
        "recovered_at",
    )
    delay_micros = (unix_micros("recovered_at") - unix_micros("abandoned_at")).alias(
        "delay"
    )
    delay_counts = materialize(
        orders.groupBy(utc_week("abandoned_at").alias("week"), delay_micros).count()
    )
    delay, count = col("delay"), col("count")
    cohorts = delay_counts.groupBy("week").agg(
        F.sum(count).alias("abandoned_orders"),
        total(when(delay <= to_microseconds(_DAY), count)).alias("recovered_1d"),
        total(when(delay <= to_microseconds(7 * _DAY), count)).alias("recovered_7d"),
        total(when(delay.isNotNull(), count)).alias("recovered_ever"),
    )
    medians = lower_median(
        delay_counts.filter(delay.isNotNull()), ["week"], "delay", "count", "median"
    )
    return cohorts.join(
        medians.selectExpr("week", "median div 1000000 AS median_delay_seconds"),
        "week",
        "left",
    )


def peak_open_carts(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrently open carts and the time it was first reached.

    A cart is open from its first item until its first closing event, capped at one day. Carts that span midnight get
    an extra opening event on the new day, so the running sum can be partitioned by day.
    """
    cart_events = materialize(
        _filter_by_status(events, PENDING, *CLOSING_STATUSES).select(
            "order_id", "order_status", "order_date"
        )
    )
    opened = _first_event_times(_filter_by_status(cart_events, PENDING), "opened_at")
    carts = _add_funnel_step(
        opened,
        _filter_by_status(cart_events, *CLOSING_STATUSES),
        "order_date >= opened_at",
        "closed_at",
    )
    open_micros = unix_micros("opened_at")
    close_micros = least(unix_micros("closed_at"), open_micros + to_microseconds(_DAY))
    next_midnight = (period_number("opened_at", _DAY) + 1) * to_microseconds(_DAY)
    deltas = [
        (open_micros, 1),
        (close_micros, -1),
        (when(next_midnight <= close_micros, next_midnight), 1),
    ]
    delta_structs = [
        struct(timestamp_micros(micros).alias("at"), lit(delta).alias("step"))
        for micros, delta in deltas
    ]
    net_deltas = materialize(
        carts.select(inline(array(*delta_structs)))
        .dropna()
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", utc_day("at"))
    )
    open_counts = running_sum(net_deltas, ["day"], ["at"], open="step").filter(
        "open > 0"
    )
    return open_counts.groupBy("day").agg(
        F.max("open").alias("peak_open_carts"),
        min_by("at", struct(-col("open"), "at")).alias("peak_at"),
    )


def _status_runs(events: DataFrame, *extra_cols: str) -> DataFrame:
    status_events = materialize(
        events.select("order_id", "order_date", "row_id", "order_status", *extra_cols)
    )
    return assign_run_numbers(
        status_events,
        ["order_id"],
        ["order_date", "row_id"],
        breaks=lambda previous, current: previous["order_status"]
        != current["order_status"],
        values=["order_status"],
    )


def status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, with version numbers and validity periods."""
    runs = _status_runs(events.filter(col("order_status") != ""))
    superseded_at = when(
        col("following.order_status") != col("order_status"),
        col("following.order_date"),
    )
    return runs.groupBy("order_id", col("run").alias("version"), "order_status").agg(
        F.min("order_date").alias("valid_from"),
        F.max(superseded_at).alias("valid_to"),
        F.max(superseded_at).isNull().alias("is_current"),
        F.count("*").alias("event_rows"),
    )


def completion_probabilities_by_status(events: DataFrame) -> DataFrame:
    """Compute the probability that an order eventually completes, by department and status, including resumed carts.

    Status transitions are modelled as an absorbing Markov chain and solved by state elimination: transitions into
    each state are redistributed to its successors. This avoids subtraction, so the probability is exactly 0 when
    completion is unreachable.
    """
    targets = (*_UNPAID_STATUSES, COMPLETED, _END)
    transition_matrix = _count_transitions(events).groupBy("product_department")
    transition_matrix = transition_matrix.agg(
        *(
            expr(
                f"sum(if(order_status = '{source}' AND target = '{target}', moves, 0)) AS {source}_{target}"
            )
            for source in _UNPAID_STATUSES
            for target in targets
        ),
        *(
            expr(f"sum(if(order_status = '{source}', moves, 0)) AS {source}_moves")
            for source in _UNPAID_STATUSES
        ),
    )
    for state in _UNPAID_STATUSES:
        targets = tuple(target for target in targets if target != state)
        transition_matrix = _eliminate_state(transition_matrix, state, targets)
    result_structs = [
        f"struct('{status}' AS order_status, {status}_moves AS moves, "
        f"try_divide({status}_{COMPLETED}, {status}_{COMPLETED} + {status}_{_END}) AS completion_probability)"
        for status in _UNPAID_STATUSES
    ]
    return transition_matrix.selectExpr(
        "product_department", f"inline(array({', '.join(result_structs)}))"
    ).filter("moves > 0")


def _eliminate_state(
    transition_matrix: DataFrame, state: str, targets: Sequence[str]
) -> DataFrame:
    """Redistribute transitions into ``state`` to its successors. Weights are held in ``<source>_<target>`` columns."""
    outgoing_weight = " + ".join(f"{state}_{target}" for target in targets)
    weights = {}
    for target in targets:
        exit_probability = (
            f"coalesce(try_divide({state}_{target}, {outgoing_weight}), 0)"
        )
        for source in _UNPAID_STATUSES:
            weight_col = f"{source}_{target}"
            weights[weight_col] = expr(
                exit_probability
                if source == state
                else f"{weight_col} + {source}_{state} * {exit_probability}"
            )
    return transition_matrix.withColumns(weights)


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count status transitions per order, attributed to the department of the order's first row."""
    runs = _status_runs(
        _filter_by_status(events, *_UNPAID_STATUSES, COMPLETED), "product_department"
    )
    target = coalesce("following.order_status", lit(_END)).alias("target")
    transitions = runs.groupBy("order_id", "order_status", target).agg(
        F.count("*").alias("moves"),
        F.max(when(isnull("previous"), col("product_department"))).alias(
            "product_department"
        ),
    )
    # Window partitions stay small: each order is already aggregated to at most one row per status pair.
    department = F.max("product_department").over(Window.partitionBy("order_id"))
    return transitions.withColumn("product_department", department).filter(
        "order_status != target"
    )
