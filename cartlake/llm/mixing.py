"""Mix corpus sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Document sampling rates minimize relative entropy to a uniform rate of 1, subject to every source meeting its target
word count and no rate exceeding the limit. By duality, the solution is

    rate = min(limit, exp(tilt * size))

with one Lagrange multiplier ``tilt`` per source, found by Newton's method. Rates are then rounded to integer copy
counts. The fitted plan has one row per source, so the documents themselves are never sorted or partitioned by source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartlake.llm.tables import materialize, workspace
from cartlake.operators.joins import lookup_join
from cartlake.operators.slices import literal_array

_WORD = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-3
_MAX_NEWTON_STEPS = 60
_PRIORITY_RANGE = 1 << 40
_PRIORITY_BUCKETS = 4096


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents ``(doc_id, source, text)`` so that each source contributes its target share of the words.

    A null source is treated as a separate source and sorts last. A null or blank text has size 0, uses no budget and
    is sampled once. Rows with the same id (including null), source and size get the same number of copies. Results are
    deterministic regardless of partitioning. Empty input produces an empty result.

    Attributes:
        weights: Positive weights for the sources in code point order, cycled as needed.
        volume: Output size as a multiple of the corpus size.
        max_copies: Maximum copies per document. A source's shortfall is redistributed among the others by weight.
    """

    weights: Sequence[float]
    volume: float = 1.0
    max_copies: int = 2

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(*self.weights, self.volume) <= 0
            or self.max_copies < 1
        ):
            raise ValueError("weights, volume and max_copies must be positive")

    def rates(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``."""
        doc_sizes = materialize(_with_word_counts(docs))
        with_plan = lookup_join(doc_sizes, self._plan(doc_sizes), ["source"])
        sampling_cols = self._rate.alias("rate"), self._copies.alias("copies")
        return with_plan.select(
            "doc_id", "source", "size", "source_size", "target", *sampling_cols
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with one row per sampled copy and all columns preserved."""
        doc_sizes = materialize(_with_word_counts(docs))
        with_plan = lookup_join(
            _with_word_counts(docs, struct("*").alias("row")),
            self._plan(doc_sizes),
            ["source"],
            like=doc_sizes,
        )
        return with_plan.select(
            "row", explode(array_repeat(lit(0), self._copies))
        ).select("row.*")

    @property
    def _rate(self) -> Column:
        exponent = col("tilt") * col("size")
        return when(exponent < math.log(self.max_copies), exp(exponent)).otherwise(
            float(self.max_copies)
        )

    @property
    def _priority(self) -> Column:
        """A document's priority for rounding its rate up, from 0 (first) to 1 (Rosén's Pareto sampling)."""
        uniform = (
            pmod(xxhash64("doc_id", "size"), lit(_PRIORITY_RANGE)) + 0.5
        ) / _PRIORITY_RANGE
        fraction = self._rate % 1
        reject_weight = uniform * (1 - fraction)
        accept_weight = fraction * (1 - uniform)
        return when(fraction > 0, reject_weight / (reject_weight + accept_weight))

    @property
    def _copies(self) -> Column:
        in_fill_pass = (self._priority <= col("fill_cutoff")) & (
            col("size") <= col("fill_limit")
        )
        extra_copy = when(
            (self._priority <= col("cutoff")) | in_fill_pass, 1
        ).otherwise(0)
        return (floor(self._rate) + extra_copy).cast("int")

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        with workspace(doc_sizes.sparkSession) as retain:
            histogram = materialize(
                doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
            )
            sources = self._targets(
                histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
            )
            return retain(self._rounding(doc_sizes, self._tilts(histogram, sources)))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute target word counts by water-filling, redistributing the shortfall of saturated sources by weight."""
        weight = get(
            literal_array(self.weights, "double"),
            (col("number") % len(self.weights)).cast("int"),
        )
        sources = _index_sources(sources).withColumn("weight", weight)
        capacity = self.max_copies * col("source_size")
        level = 0.0
        while True:
            is_saturated = capacity <= level * col("weight")
            remaining_words = self.volume * F.sum("source_size") - F.sum(
                when(is_saturated, capacity).otherwise(0)
            )
            (next_level,) = sources.agg(
                remaining_words / F.sum(when(~is_saturated, col("weight")))
            ).first()
            if next_level is None or next_level <= level:
                return sources.select(
                    "source",
                    "source_size",
                    least(capacity, level * col("weight")).alias("target"),
                )
            level = next_level

    def _tilts(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve the dual problem. Its gradient is the supplied word count minus the target; its Hessian is diagonal.

        Each Newton step is one aggregation over the size histogram. It uses the log of the supplied word count, which
        is nearly linear in the tilt, and falls back to bisection if it leaves the interval that brackets the root.
        """
        max_tilt = math.log(self.max_copies)
        initial_tilt = when(
            col("target") >= self.max_copies * col("source_size"), max_tilt
        ).otherwise(0.0)
        min_tilt = coalesce(
            least(log(try_divide("target", "source_size")), lit(0.0)), lit(0.0)
        )
        state = materialize(
            sources.withColumns(
                {"tilt": initial_tilt, "low": min_tilt, "high": lit(max_tilt)}
            )
        )
        tilt = col("tilt")
        supplied = col("supplied")
        target = col("target")
        low = when(supplied < target, tilt).otherwise(col("low"))
        high = when(supplied > target, tilt).otherwise(col("high"))
        newton_tilt = tilt + try_divide(
            supplied * log(try_divide(target, supplied)), col("curvature")
        )
        converged = F.abs(supplied - target) <= _TOLERANCE * target
        next_tilt = (
            when(converged, tilt)
            .when(newton_tilt.between(low, high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        for _ in range(_MAX_NEWTON_STEPS):
            with_rates = lookup_join(histogram, state, ["source"]).withColumn(
                "rate", self._rate
            )
            moments = with_rates.groupBy(
                "source", "source_size", "target", "tilt", "low", "high"
            ).agg(
                F.sum(expr("rate * words")).alias("supplied"),
                F.sum(
                    when(col("rate") < self.max_copies, expr("rate * words * size"))
                ).alias("curvature"),
            )
            state = materialize(
                moments.withColumns(
                    {
                        "tilt": _round_for_determinism(next_tilt),
                        "low": low,
                        "high": high,
                        "solved": converged,
                    }
                )
            )
            if state.filter("NOT solved").isEmpty():
                break
        return state.select("source", "source_size", "target", "tilt")

    def _rounding(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Round rates down, allocate extra copies by priority, then fill the remaining budget with small documents."""
        rounded = lookup_join(doc_sizes, sources, ["source"])
        rounded = rounded.withColumns(
            {"whole": floor(self._rate), "priority": self._priority}
        )
        rounded = materialize(
            rounded.select("source", "size", "target", "whole", "priority")
        )
        budgets = rounded.groupBy("source").agg(
            (F.max("target") - F.sum(expr("whole * size"))).alias("room")
        )
        first_pass = _compute_cutoffs(
            rounded.filter("priority IS NOT NULL"), budgets, overshoot=0.0
        )
        fill_candidates = lookup_join(rounded, first_pass, ["source"]).filter(
            "priority > cutoff AND size <= 2 * room"
        )
        fill_pass = _compute_cutoffs(
            fill_candidates, first_pass.drop("cutoff"), overshoot=0.5
        )
        cutoffs = lookup_join(
            first_pass,
            fill_pass.selectExpr("source", "cutoff AS fill_cutoff"),
            ["source"],
        )
        return lookup_join(
            cutoffs.withColumn("fill_limit", expr("2 * room")).drop("room"),
            sources,
            ["source"],
        )


def _with_word_counts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count("text").alias("size"), *extra_cols
    )


def _round_for_determinism(value: Column) -> Column:
    """Round to single precision to drop the low-order digits, which depend on summation order."""
    return value.cast("float").cast("double")


def _index_sources(sources: DataFrame) -> DataFrame:
    """Assign each source a zero-based index in sort order, using range partitioning to distribute the work."""
    order = asc_nulls_last("source")
    sorted_df = sources.repartitionByRange(order).sortWithinPartitions(order)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, count in sorted(
        sorted_df.groupBy("range").agg(F.min("id"), F.count("*")).collect()
    ):
        offsets[partition_id], preceding_rows = (
            preceding_rows - first_id,
            preceding_rows + count,
        )
    offset = get(
        literal_array(
            (
                offsets.get(partition_id)
                for partition_id in range(max(offsets, default=0) + 1)
            ),
            "long",
        ),
        "range",
    )
    return sorted_df.withColumn("number", col("id") + offset).drop("range", "id")


def _compute_cutoffs(
    candidates: DataFrame, budgets: DataFrame, overshoot: float
) -> DataFrame:
    """Return each source's ``cutoff`` priority up to which documents fit, and its remaining word budget (``room``).

    The last document may exceed the budget by the fraction ``overshoot`` of its size. Sizes are first aggregated by
    priority bucket, so only the bucket in which a source exhausts its budget needs to be sorted.
    """
    candidates = candidates.select(
        "source",
        "size",
        "priority",
        floor(col("priority") * _PRIORITY_BUCKETS).alias("queue"),
    )
    budgets = materialize(budgets)
    buckets = candidates.groupBy("source", "queue").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("queue")
    ) - col("size")
    eligible = lookup_join(
        buckets.withColumn("ahead", preceding_size), budgets, ["source"]
    ).filter("ahead <= room")
    last_bucket = eligible.groupBy("source").agg(
        F.max("queue").alias("queue"), F.min(expr("room - ahead")).alias("room")
    )
    last_bucket = materialize(last_bucket)
    last_bucket_docs = lookup_join(candidates, last_bucket, ["source", "queue"])
    by_priority = last_bucket_docs.groupBy("source", "room", "priority").agg(
        F.sum("size").alias("size")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("priority")
    )
    by_priority = by_priority.withColumn("room", col("room") - cumulative_size)
    cutoffs = [
        budgets.select("source", lit(-1.0).alias("cutoff"), "room"),
        last_bucket.select(
            "source", col("queue") / _PRIORITY_BUCKETS * math.nextafter(1, 0), "room"
        ),
        by_priority.filter(col("room") >= -overshoot * col("size")).select(
            "source", "priority", "room"
        ),
    ]
    by_source = cutoffs[0].union(cutoffs[1]).union(cutoffs[2]).groupBy("source")
    return materialize(
        by_source.agg(F.max("cutoff").alias("cutoff"), F.min("room").alias("room"))
    )
