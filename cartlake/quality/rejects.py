"""Reports on rejected rows: counts, rule violations, unparseable value patterns and review samples."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from cartlake.declarations import Declaration
from cartlake.functions.text import shape
from cartlake.operators.dedup import top_n_per_key
from cartlake.operators.validation import (
    REASON,
    STAGE,
    UNMASKABLE,
    UNREADABLE,
    raw_column_name,
    parse_columns,
    get_rules,
    validate,
)
from cartlake.storage.scratch import materialize


def count_rejects(source: DataFrame, declaration: Declaration) -> DataFrame:
    """Count rejected rows by the stage and reason of their first failed check, with their share of the input."""
    stage_reason_pairs = dict.fromkeys(
        (rule.check.stage, rule.reason) for rule in get_rules(source, declaration)
    )
    count_structs = [
        struct(
            lit(stage).alias(STAGE),
            lit(reason).alias(REASON),
            count_if(col(REASON) == reason).alias("rejected_rows"),
        )
        for stage, reason in stage_reason_pairs
    ]
    counts = validate(source, declaration).agg(
        array(*count_structs).alias("tallies"), count("*").alias("all_rows")
    )
    return (
        counts.select(inline("tallies"), "all_rows")
        .filter("rejected_rows > 0")
        .selectExpr(
            STAGE, REASON, "rejected_rows", "rejected_rows / all_rows AS share_of_input"
        )
    )


def count_rule_violations(
    source: DataFrame, declaration: Declaration, row_id: str = "row_id"
) -> DataFrame:
    """Count violations of each declared rule independently. ``sole_violations`` counts rows that fail only that rule."""
    declared_rules = [
        rule for rule in get_rules(source, declaration) if rule.check != UNMASKABLE
    ]
    rules_by_alias = {
        f"rule_{index}": rule for index, rule in enumerate(declared_rules)
    }
    flagged = parse_columns(source, declaration).select(
        row_id, *(rule.broken.alias(name) for name, rule in rules_by_alias.items())
    )
    flagged = flagged.withColumn(
        "alone", reduce(add, (col(name).cast("int") for name in rules_by_alias)) == 1
    )
    metrics = [
        struct(
            lit(rule.check.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            expr(f"count_if({name}) AS violating_rows"),
            expr(f"count_if({name} AND alone) AS sole_violations"),
            expr(f"min(`{row_id}`) FILTER (WHERE {name}) AS first_row_id"),
        )
        for name, rule in rules_by_alias.items()
    ]
    return flagged.agg(array(*metrics).alias("measures")).select(inline("measures"))


def top_unreadable_patterns(
    source: DataFrame, declaration: Declaration, top_n: int = 10, row_id: str = "row_id"
) -> DataFrame:
    """Return the most common patterns of unparseable values per column, each with its earliest example."""
    parse_failures = [
        when(
            rule.broken,
            struct(
                lit(rule.column).alias("column_name"),
                col(raw_column_name(rule.column)).alias("text"),
            ),
        )
        for rule in get_rules(source, declaration)
        if rule.check == UNREADABLE
    ]
    pattern_counts = (
        parse_columns(source, declaration)
        .select(row_id, inline(array(*parse_failures)))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", shape("text").alias("shape"))
        .agg(count("*").alias("occurrences"), min_by("text", row_id).alias("example"))
    )
    ranked = top_n_per_key(
        pattern_counts, ["column_name"], [desc("occurrences"), "shape"], top_n
    )
    return ranked.select("column_name", "rank", "shape", "occurrences", "example")


def sample_rejects_for_review(
    source: DataFrame,
    declaration: Declaration,
    stratify_by: str,
    sample_size: int = 20,
    row_id: str = "row_id",
) -> DataFrame:
    """Sample up to ``sample_size`` rejected rows per reason and ``stratify_by`` value, so rare strata are reviewed too.

    Rows are selected by the hash of their id, so the sample is deterministic. The weights sum to the total reject count.
    """
    stratum = struct(col(REASON).alias("reason"), stratify_by).alias("stratum")
    rejected = materialize(
        validate(source, declaration).filter(isnotnull(REASON)).select(row_id, stratum)
    )
    stratum_sizes = rejected.groupBy("stratum").agg(count("*").alias("stratum_rows"))
    sampled = top_n_per_key(
        rejected, ["stratum"], [sha2(col(row_id).cast("string"), 256)], sample_size
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sampled.join(stratum_sizes, "stratum").select(
        row_id, "stratum.*", "stratum_rows", weight.alias("weight")
    )
