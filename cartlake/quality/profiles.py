"""Profile a source's columns before it is loaded. Each report scans its source once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from cartlake.declarations import Declaration
from cartlake.functions import numbers, times
from cartlake.functions.numbers import safe_divide, total
from cartlake.functions.text import blank_as_null, trimmed
from cartlake.operators.events import canonical_text, union_sources
from cartlake.operators.validation import (
    REASON,
    raw_column_name,
    parse_columns,
    validate,
)
from cartlake.sources.inline import inline_table
from cartlake.storage.scratch import materialize

# Candidate types and their parsers, from narrowest to widest.
_CANDIDATE_TYPES = {
    "boolean": numbers.read_boolean,
    "integer": numbers.read_integer,
    "number": numbers.read_number,
    "time": times.read_time,
}


def _source_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since source column names may contain any character."""
    return col("`" + name.replace("`", "``") + "`")


def _add_placeholder_cells(cells: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add an all-null cell for each column, so that every column is reported even when the source is empty."""
    placeholders = inline_table(
        cells.sparkSession, [(name,) for name in column_names], "column_name string"
    )
    return cells.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(source: DataFrame, declaration: Declaration) -> DataFrame:
    """Profile each declared column: null, blank, padded and unparseable counts, exact distinct counts and max length.

    Aggregates by raw text first, then by parsed value, so that frequent values don't cause skew.
    """
    cell_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.type != "string").alias("is_parsed"),
            col(raw_column_name(field.name)).alias("text"),
            canonical_text(field).alias("value"),
        )
        for field in declaration
    ]
    cells = parse_columns(source, declaration).select(inline(array(*cell_structs)))
    text_counts = cells.groupBy("column_name", "is_parsed", "text", "value").count()
    text = col("text")
    trimmed_text = trimmed("text")
    conditions = {
        "total_rows": lit(True),
        "null_values": text.isNull(),
        "blank_values": trimmed_text == "",
        "padded_values": trimmed_text != text,
        "unreadable_values": col("is_parsed") & text.isNotNull() & isnull("value"),
    }
    value_stats = (
        _add_placeholder_cells(text_counts, declaration.names)
        .groupBy("column_name", "value")
        .agg(
            *(
                total(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
            count(text).alias("distinct_raw"),
            F.max(length(text)).alias("max_length"),
        )
    )
    return value_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in (*conditions, "distinct_raw")),
        count("value").alias("distinct_read"),
        F.max("max_length").alias("max_length"),
    )


def infer_types(
    source: DataFrame, columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer the narrowest type that parses at least ``min_percent`` of each string column's non-blank values."""
    cell_structs = [
        struct(lit(name).alias("column_name"), _source_column(name).alias("text"))
        for name in columns
    ]
    cells = source.select(inline(array(*cell_structs))).withColumn(
        "text", blank_as_null(trimmed("text"))
    )
    parseable = {
        dtype: parse(col("text")).isNotNull()
        for dtype, parse in _CANDIDATE_TYPES.items()
    }
    counts = (
        _add_placeholder_cells(cells.withColumns(parseable), columns)
        .groupBy("column_name")
        .agg(
            count("text").alias("filled_values"),
            *(count_if(dtype).alias(f"{dtype}_values") for dtype in parseable),
        )
    )
    inferred_type = when(col("filled_values") == 0, "text")
    for dtype in parseable:
        inferred_type = inferred_type.when(
            expr(f"100 * {dtype}_values >= {min_percent} * filled_values"), dtype
        )
    return counts.withColumn("proposed_type", inferred_type.otherwise("text"))


def detect_schema_drift(
    sources: Mapping[str, DataFrame], declaration: Declaration
) -> DataFrame:
    """Compare each source with the declared schema, reporting kept, undeclared and absent columns with non-null counts."""
    positions = {
        name: position for position, name in enumerate(declaration.names, start=1)
    }

    def describe_column(name: str, is_present: bool) -> Column:
        state = (
            "absent"
            if not is_present
            else "kept" if name in positions else "undeclared"
        )
        return struct(
            lit(name).alias("column_name"),
            lit(state).alias("state"),
            lit(positions.get(name)).cast("int").alias("declared_position"),
            count(_source_column(name) if is_present else lit(None)).alias(
                "non_null_values"
            ),
        )

    def compare_schema(source: DataFrame) -> DataFrame:
        entries = [
            describe_column(name, name in source.columns)
            for name in dict.fromkeys([*positions, *source.columns])
        ]
        return source.agg(array(*entries).alias("entries")).select(inline("entries"))

    return union_sources(
        {name: compare_schema(source) for name, source in sources.items()}
    )


def measure_distribution_drift(
    history: DataFrame,
    feed: DataFrame,
    declaration: Declaration,
    dimensions: Sequence[str],
) -> DataFrame:
    """Measure distribution drift from history to feed, in validation outcomes and in the ``dimensions`` of valid rows.

    ``dimension_distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    combined = union_sources(
        {
            "history": history.select(*declaration.names),
            "feed": feed.select(*declaration.names),
        }
    )
    outcome = struct(
        lit("outcome").alias("dimension"), coalesce(REASON, lit("valid")).alias("value")
    )
    dimension_structs = [
        struct(lit(name).alias("dimension"), col(name).alias("value"))
        for name in dimensions
    ]
    dimension_values = when(
        isnull(REASON), array(outcome, *dimension_structs)
    ).otherwise(array(outcome))
    counts = materialize(
        validate(combined, declaration)
        .select("source", inline(dimension_values))
        .groupBy("dimension", "value")
        .agg(
            *(
                count_if(col("source") == side).alias(f"{side}_rows")
                for side in ("history", "feed")
            )
        )
    )
    # Both broadcast tables have one row per dimension.
    totals = counts.groupBy("dimension").agg(
        F.sum("history_rows").alias("history"), F.sum("feed_rows").alias("feed")
    )
    shares = counts.join(broadcast(totals), "dimension").select(
        *counts.columns,
        safe_divide("history_rows", "history").alias("history_share"),
        safe_divide("feed_rows", "feed").alias("feed_share"),
    )
    distance = expr("sum(abs(history_share - feed_share)) / 2 AS dimension_distance")
    return shares.join(
        broadcast(shares.groupBy("dimension").agg(distance)), "dimension"
    )
