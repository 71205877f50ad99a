"""Suggest repairs for quarantined rows, with confidence scores estimated from past manual corrections.

A *cell* is one column of one quarantined row. For each invalid cell, several methods generate a candidate value:

* the mode of the known values in rows with the same context, such as the same cart;
* the most frequent manual correction of the same raw text;
* the raw text after cleaning: ``$5``, ``5,99`` and ``ORD-7`` all contain a number.

Manually corrected cells go through the same methods, with their own correction held out (leave-one-out). A method's
accuracy on those cells is its confidence on the uncorrected ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from cartlake.declarations import CART, GUEST_SESSION, PLACEHOLDER_ORDER
from cartlake.operators.dedup import keep_last_per_key, top_n_per_key
from cartlake.operators.events import canonical_text
from cartlake.operators.joins import lookup_join
from cartlake.operators.validation import parse_columns, get_rules
from cartlake.plans.replay import apply_fixes
from cartlake.storage.scratch import materialize

# For each column that can be invalid, the contexts (grouping keys) within which rows tend to share a value.
_CONTEXTS = {
    "order_id": {
        "same_session_and_time": ("session", "time"),
        "same_session_and_day": ("session", "day"),
    },
    "session_id": {"same_cart": ("cart",)},
    "item_price": {
        "same_cart_and_department": ("cart", "department"),
        "same_department": ("department",),
    },
    "cart_action_count": {
        "same_cart_and_price": ("cart", "price"),
        "same_cart_and_department": ("cart", "department"),
        "same_department": ("department",),
    },
    "order_date": {"same_cart_and_status": ("cart", "status"), "same_cart": ("cart",)},
}
# SQL for each context key, over a row's known values. Placeholder ids are nulled because unrelated carts share them.
_CONTEXT_PARTS = {
    "cart": f"nullif(known.order_id, '{PLACEHOLDER_ORDER}')",
    "session": f"nullif(known.session_id, '{GUEST_SESSION}')",
    "department": "known.product_department",
    "price": "known.item_price",
    "status": "known.order_status",
    "time": "known.order_date",
    "day": "split_part(known.order_date, ' ', 1)",
}

_CELL_KEYS = ["row_id", "column_name", "raw_value"]
_VOTE_KEYS = ["column_name", "method", "context"]
_ACCURACY_KEYS = ["column_name", "method", "undisputed"]
# The prior accuracy, used for methods with no labeled examples. It also smooths every estimate, weighted as two trials.
_DEFAULT_ACCURACY = 0.25


def suggest_repairs(
    quarantined: DataFrame, fixes: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Return the best suggestion for each invalid cell with no valid correction yet. All suggestions pass validation.

    Every such cell is returned, with a null suggestion and a confidence of 0 if no method produces a candidate.

    Args:
        context: Raw rows that were not rejected, such as the other rows of the same carts. They count toward the mode.

    Returns:
        The cell (``row_id``, ``column_name``, ``raw_value``), the ``suggested_value`` as text, its ``method``, the
        number of ``supporting_rows``, and ``confidence``: the estimated probability that a manual correction would match.
    """
    cells = _build_cells(quarantined, fixes)
    if context is not None:
        cells = cells.union(
            _build_cells(context, fixes.limit(0)).withColumn("faulty", lit(False))
        )
    cells = materialize(cells)
    cleaned = cells.filter("faulty AND tidied IS NOT NULL").selectExpr(
        *_CELL_KEYS,
        "known",
        "'tidied_text' AS method",
        "tidied AS proposal",
        "1L AS votes",
        "true AS undisputed",
    )
    candidates = materialize(_impute_by_mode(cells).unionByName(cleaned))
    confidence = (count_if(col("proposal") == col("known")) + 2 * _DEFAULT_ACCURACY) / (
        count("*") + 2
    )
    method_accuracy = (
        candidates.filter(isnotnull("known"))
        .groupBy(*_ACCURACY_KEYS)
        .agg(confidence.alias("confidence"))
    )
    # Safe to broadcast: the accuracy table has at most two rows per column and method.
    scored = candidates.filter(isnull("known")).join(
        broadcast(method_accuracy), _ACCURACY_KEYS, "left"
    )
    fallbacks = cells.filter("faulty AND known IS NULL").selectExpr(
        *_CELL_KEYS, "0D AS confidence", "0L AS votes"
    )
    with_fallbacks = scored.fillna({"confidence": _DEFAULT_ACCURACY}).unionByName(
        fallbacks, allowMissingColumns=True
    )
    best_candidates = keep_last_per_key(
        with_fallbacks, _CELL_KEYS, ["confidence", "votes", "method", "proposal"]
    )
    return best_candidates.selectExpr(
        *_CELL_KEYS,
        "proposal AS suggested_value",
        "method",
        "votes AS supporting_rows",
        "confidence",
    )


def _build_cells(quarantined: DataFrame, fixes: DataFrame) -> DataFrame:
    """Unpivot rows into cells, parsing three versions of each: corrected (``known``), original and cleaned (``tidied``)."""
    df = (
        quarantined.select("row_id", *CART.names)
        .distinct()
        .withColumn("text", struct(*CART.names))
    )
    df = _add_parsed_values(apply_fixes(df, fixes, CART), "known", col)
    df = _add_parsed_values(df, "original", lambda name: col("text")[name])
    df = _add_parsed_values(df, "tidied", _clean_text)
    return df.select("row_id", inline(array(*map(_cell_struct, _CONTEXTS))))


def _add_parsed_values(
    df: DataFrame, output_column: str, get_text: Callable[[str], Column]
) -> DataFrame:
    """Parse each cart column's text, adding a struct of valid values in canonical form and one of violation flags."""
    violations = dict.fromkeys(CART.names, lit(False))
    for rule in get_rules(df, CART):
        violations[rule.column] |= rule.broken
    valid_values = [
        when(~violations[field.name], canonical_text(field)).alias(field.name)
        for field in CART
    ]
    return parse_columns(
        df.withColumns({name: get_text(name) for name in CART.names}), CART
    ).select(
        *(name for name in df.columns if name not in CART.names),
        struct(*valid_values).alias(output_column),
        struct(
            *(is_invalid.alias(name) for name, is_invalid in violations.items())
        ).alias(f"{output_column}_faults"),
    )


def _clean_text(name: str) -> Column:
    """Strip signs, symbols and words from numeric columns. A comma before the last one or two digits is a decimal point."""
    text = col("text")[name]
    if CART[name].type not in ("bigint", "double"):
        return text
    with_decimal_point = regexp_replace(text, r",(\d\d?)\D*\z", ".$1")
    return regexp_extract(
        replace(with_decimal_point, lit(",")), r"^[^\d.]*+([\d.]++)\D*+\z", 1
    )


def _cell_struct(name: str) -> Column:
    contexts = {
        method: [_CONTEXT_PARTS[part] for part in parts]
        for method, parts in _CONTEXTS[name].items()
    }
    contexts["same_faulty_text"] = [f"if(original_faults.{name}, text.{name}, NULL)"]
    entries = ", ".join(
        f"'{method}', array({', '.join(parts)})" for method, parts in contexts.items()
    )
    return struct(
        lit(name).alias("column_name"),
        col(f"text.{name}").alias("raw_value"),
        col(f"original_faults.{name}").alias("faulty"),
        col(f"tidied.{name}").alias("tidied"),
        col(f"known.{name}").alias("known"),
        expr(f"map({entries})").alias("contexts"),
    )


def _impute_by_mode(cells: DataFrame) -> DataFrame:
    """For each invalid cell and context, return the mode of the known values, excluding the cell's own.

    The result is always one of the top two values, so even a large context is aggregated to one row before the join.
    """

    def exclude_own_vote(candidate: Column) -> Column:
        return candidate.withField(
            "votes",
            candidate["votes"]
            - candidate["proposal"].eqNullSafe(col("known")).cast("int"),
        )

    cell_contexts = cells.select(
        *_CELL_KEYS, "faulty", "known", explode("contexts").alias("method", "context")
    )
    cell_contexts = cell_contexts.filter(forall("context", isnotnull))
    value_groups = cell_contexts.filter(isnotnull("known")).groupBy(
        *_VOTE_KEYS, col("known").alias("proposal")
    )
    top_candidates = (
        top_n_per_key(
            value_groups.agg(count("*").alias("votes")),
            _VOTE_KEYS,
            [desc("votes"), desc("proposal")],
            2,
        )
        .groupBy(*_VOTE_KEYS)
        .agg(collect_list(struct("votes", "proposal")).alias("leaders"))
    )
    return (
        lookup_join(cell_contexts.filter("faulty"), top_candidates, _VOTE_KEYS)
        .withColumn(
            "leaders",
            F.filter(
                transform("leaders", exclude_own_vote),
                lambda candidate: candidate["votes"] > 0,
            ),
        )
        .filter("size(leaders) > 0")
        .withColumn("winner", array_max("leaders"))
        .selectExpr(
            *_CELL_KEYS,
            "known",
            "method",
            "winner.proposal",
            "winner.votes",
            "size(leaders) = 1 AS undisputed",
        )
    )
