"""A class-based bigram language model (Brown, Della Pietra, deSouza, Lai and Mercer, 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Counts cover the full training corpus, with no vocabulary pruning. The counts and classes of the most frequent words
(the head) are broadcast; the remaining words (the tail) are looked up with a join.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    rint,
    row_number,
    shiftleft,
    when,
)

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.exchange import run_exchange
from cartlake.llm.tables import materialize, workspace
from cartlake.llm.tasks import SLICE_BYTES, map_batches, small_batches
from cartlake.llm.word_classes import ShardedExchange
from cartlake.llm.words import Words
from cartlake.operators.slices import literal_array

_END_TOKEN = 0
_PSEUDOCOUNT = 0.5
_COUNT_SLICE_BYTES = 2 * SLICE_BYTES
_NUMBERING_BATCH_SIZE = 100_000
_PARTIAL_CODES_SCHEMA = "codes binary, others array<long>"


@dataclass(frozen=True)
class _ScoringTables:
    """Lookup tables for scoring. Per-word arrays are indexed by rank in ``head``, plus a final default entry."""

    head: pd.Index
    counts: np.ndarray
    classes: np.ndarray
    log_steps: np.ndarray

    def score(self, batch: pa.RecordBatch) -> list:
        """Return each document's ID, token count, partial sums and classes for head words, and unresolved tokens."""
        tokens, offsets = _tokenize(batch["text"])
        ranks = self.head.get_indexer(tokens)
        token_stats = (
            np.log10(self.counts + _PSEUDOCOUNT)[ranks],
            np.sign(self.counts)[ranks],
        )
        sums = [np.add.reduceat(values, offsets[:-1]) for values in token_stats]
        classes = np.where(ranks < 0, -1, self.classes[ranks])
        return [
            batch["doc_id"],
            np.diff(offsets),
            *sums,
            *_pack_partial_codes(classes, tokens, offsets),
        ]

    def add_steps(self, batch: pa.RecordBatch) -> list:
        """Replace the last two columns (the encoded classes) with each document's summed log transition score."""
        classes, offsets = _fill_missing_codes(batch, np.int16, self.classes[-1])
        return [
            *batch.columns[:-2],
            np.add.reduceat(self.log_steps[np.roll(classes, 1), classes], offsets[:-1]),
        ]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model. ``vocabulary`` holds the ``count`` and ``class`` of each hashed ``token``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    tables: _ScoringTables

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each ``(doc_id, text)`` row independently, even if IDs repeat. Other columns are ignored.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as
        empty. A model trained on an empty corpus scores every document as 0.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (log10 probability under a unigram model with the
            same smoothing), ``score`` (log10 probability under this model) and the per-token ``perplexity``.
        """
        base_schema = "doc_id long, n_tokens long, emitted double, known long"
        head_scores = _map_with_row_ids(
            docs.select("doc_id", "text"),
            self.tables.score,
            f"{base_schema}, {_PARTIAL_CODES_SCHEMA}",
        )
        tail_scores = (
            _look_up_missing_tokens(head_scores, self.vocabulary)
            .groupBy("row")
            .agg(
                _exact_sum(log10(col("count") / _PSEUDOCOUNT + 1)).alias(
                    "more_emitted"
                ),
                F.count("*").alias("more_known"),
                _pack_resolved_codes(
                    nullif("class", lit(int(self.tables.classes[-1])))
                ),
            )
        )
        combined = head_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("emitted") + coalesce("more_emitted", lit(0.0))).alias("emitted"),
            (col("known") + coalesce("more_known", lit(0))).alias("known"),
            "codes",
            "fillings",
        )
        smoothed_total = self.train_tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)
        scored = map_batches(
            combined, self.tables.add_steps, f"{base_schema}, steps double"
        ).select(
            "doc_id",
            "n_tokens",
            col("known").alias("n_known"),
            (col("emitted") - col("n_tokens") * float(np.log10(smoothed_total))).alias(
                "base_score"
            ),
            (col("emitted") + col("steps")).alias("score"),
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class ID of each word."""
        hashes = Words.between_spaces(pa.array(words)).hashes().view(np.int64).tolist()
        class_by_token = dict(
            self.vocabulary.where(col("token").isin(hashes))
            .select("token", "class")
            .collect()
        )
        return [
            class_by_token.get(token, int(self.tables.classes[-1])) for token in hashes
        ]


@dataclass(frozen=True)
class BrownClustering:
    """Estimator for a ``ClassModel``. The limits bound per-process memory; the full corpus is always counted.

    Attributes:
        classes: Number of classes to learn. Two more are reserved: one for the end token and one for rare words.
        core_words: Number of most frequent words clustered sequentially to initialise the full-vocabulary sweeps.
        min_count: Minimum frequency for a word to be clustered.
        broadcast_words: Number of words whose count and class are broadcast instead of joined. Does not affect scores.
        smoothing: Weight, in tokens, of the class unigram prior in each row of the transition matrix.
    """

    classes: int = 32
    core_words: int = 1024
    min_count: int = 8
    broadcast_words: int = 500_000
    smoothing: float = 32.0

    def fit(self, docs: DataFrame) -> ClassModel:
        """Fit a model on the ``text`` column. Rows are not deduplicated."""
        texts = docs.select("text")
        end_class = self.classes
        rare_class = self.classes + 1
        vocabulary = materialize(_count_tokens(texts).toDF("token", "count"))
        histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        num_tokens = sum(count * n for count, n in histogram)
        vocab_size = sum(n for _, n in histogram)
        head, counts = self._head(vocabulary, histogram)
        is_end = col("token") == _END_TOKEN
        should_cluster = ~is_end & (col("count") >= self.min_count)
        words = vocabulary.where(should_cluster)
        vocabulary = vocabulary.where(~should_cluster).withColumn(
            "class", when(is_end, end_class).otherwise(rare_class)
        )
        classes = np.full(len(counts), rare_class)
        class_totals = np.zeros(rare_class + 1)
        class_bigrams = np.zeros((rare_class + 1, rare_class + 1))
        if num_tokens:
            eligible_head = head[: 1 + np.count_nonzero(counts[1:-1] >= self.min_count)]
            words, class_bigrams = self._cluster(
                texts, words, eligible_head, num_tokens
            )
            vocabulary = vocabulary.unionByName(words)
            top_words = words.where(col("count") >= int(counts[:-1].min())).orderBy(
                desc("count"), "token"
            )
            classes[: len(eligible_head)] = [
                end_class,
                *top_words.limit(len(eligible_head) - 1).toArrow()["class"].to_numpy(),
            ]
            class_totals[end_class] = counts[0] + _PSEUDOCOUNT
            for class_id, class_total in (
                words.groupBy("class").agg(F.sum(col("count") + _PSEUDOCOUNT)).collect()
            ):
                class_totals[class_id] = class_total
        class_totals[rare_class] = (
            num_tokens
            + _PSEUDOCOUNT * (vocab_size + 1)
            - class_totals[:rare_class].sum()
        )
        transitions = (
            class_bigrams / np.maximum(class_totals, _PSEUDOCOUNT)
            + self.smoothing / class_totals.sum()
        )
        transitions /= class_bigrams.sum(axis=1, keepdims=True) + self.smoothing
        return ClassModel(
            vocabulary,
            num_tokens,
            vocab_size,
            _ScoringTables(
                head, counts, classes.astype(np.int16), np.log10(transitions)
            ),
        )

    def _head(
        self, vocabulary: DataFrame, histogram: list
    ) -> tuple[pd.Index, np.ndarray]:
        """Return the end token followed by the most frequent words, and their counts with a trailing 0."""
        limit = max(self.broadcast_words, self.core_words)
        count_cutoff = 0
        for (count_cutoff, _), cumulative_words in zip(
            histogram, np.cumsum([n for _, n in histogram])
        ):
            if cumulative_words > limit:
                break
        is_word = col("token") != _END_TOKEN
        frequent = vocabulary.where(~is_word | (col("count") >= count_cutoff))
        head = (
            frequent.orderBy(is_word, desc("count"), "token").limit(limit + 1).toArrow()
        )
        if not head:
            return pd.Index([_END_TOKEN]), np.zeros(2, dtype=np.int64)
        return pd.Index(head["token"].to_numpy()), np.append(
            head["count"].to_numpy(), 0
        )

    def _cluster(
        self, texts: DataFrame, words: DataFrame, head: pd.Index, num_tokens: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return ``words`` with a ``class``, and class bigram counts. ``head`` holds the end token and top words."""
        spark = texts.sparkSession
        core = head[: self.core_words + 1]
        movable_words = np.arange(1, len(core))
        with workspace(spark) as persist_result, small_batches(spark):
            token_codes = spark.createDataFrame(
                pa.table({"token": head.to_numpy(), "code": np.arange(len(head))})
            )
            num_codes = words.count() + 2
            tail = _assign_codes(
                words.join(token_codes, "token", "left_anti"), len(head), num_codes - 1
            )
            encoded = _encode_texts(texts, head, tail, num_codes - 1)
            round_robin_classes = np.array(
                [self.classes, *movable_words % self.classes, self.classes + 1]
            )
            core_classes = run_exchange(
                _count_core_bigrams(encoded, len(core)),
                round_robin_classes,
                movable_words,
                self.classes,
            )
            initial_class = get(
                literal_array(core_classes.tolist(), "int"),
                least("code", lit(len(core))).cast("int"),
            )
            token_codes = token_codes.unionByName(tail).withColumn(
                "class", initial_class
            )
            classes, class_bigrams = ShardedExchange(
                num_codes, num_tokens, self.classes
            ).run(encoded, token_codes)
            return persist_result(words.join(classes, "token")), class_bigrams


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened tokens and per-text offsets. With wraparound, every text is also preceded by an end token."""
    words = Words.between_spaces(texts)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(texts) + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count token occurrences, pre-aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        return np.unique(_tokenize(batch["text"])[0], return_counts=True)

    partial_counts = map_batches(
        texts, count_batch, "key long, count long", _COUNT_SLICE_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _assign_codes(words: DataFrame, start: int, stop: int) -> DataFrame:
    """Assign each ``token`` a unique ``code`` in ``[start, stop)``. The range size must equal the row count."""
    if start == stop:
        return words.select("token", lit(start).cast("long").alias("code")).limit(0)
    num_buckets = -(-(stop - start) // _NUMBERING_BATCH_SIZE)
    words = materialize(
        words.select(
            "token", pmod("token", lit(num_buckets)).cast("int").alias("bucket")
        )
    )
    bucket_sizes = dict(words.groupBy("bucket").count().collect())
    bucket_offsets = literal_array(
        (
            start
            + lengths_to_offsets([bucket_sizes.get(i, 0) for i in range(num_buckets)])
        ).tolist(),
        "bigint",
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("token")) - 1
    )
    return materialize(
        words.select(
            "token",
            (get(bucket_offsets, col("bucket")) + index_in_bucket).alias("code"),
        )
    )


def _encode_texts(
    texts: DataFrame, head: pd.Index, tail: DataFrame, rare_code: int
) -> DataFrame:
    """Encode each text as ``codes``, using a token's rank in ``head``, its code in ``tail``, or else ``rare_code``."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        tokens, offsets = _tokenize(batch["text"])
        ranks = head.get_indexer(tokens).astype(np.int32)
        return _pack_partial_codes(
            np.where(ranks < 0, rare_code, ranks) if rare_code == len(head) else ranks,
            tokens,
            offsets,
        )

    if rare_code == len(head):
        return materialize(
            map_batches(texts, encode_batch, _PARTIAL_CODES_SCHEMA).select("codes")
        )
    with workspace(texts.sparkSession) as persist_result:
        partial_codes = _map_with_row_ids(texts, encode_batch, _PARTIAL_CODES_SCHEMA)
        tail_codes = materialize(
            _look_up_missing_tokens(partial_codes, tail)
            .groupBy("row")
            .agg(_pack_resolved_codes(col("code")))
        )
        combined = partial_codes.join(tail_codes.hint("merge"), "row", "left").select(
            "codes", "fillings"
        )
        return persist_result(
            map_batches(
                combined,
                lambda batch: [
                    _serialize_per_text(
                        *_fill_missing_codes(batch, np.int32, rare_code)
                    )
                ],
                "codes binary",
            )
        )


def _count_core_bigrams(encoded: DataFrame, core_size: int) -> np.ndarray:
    """Count bigrams of the first ``core_size`` codes, collapsing all other codes into one extra code."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        codes = (
            np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32)
            .clip(max=core_size)
            .astype(np.int64)
        )
        return np.unique(
            np.roll(codes, 1) * (core_size + 1) + codes, return_counts=True
        )

    counts = (
        map_batches(encoded, count_batch, "key long, count long", _COUNT_SLICE_BYTES)
        .groupBy("key")
        .sum("count")
        .toArrow()
    )
    bigrams = np.zeros((core_size + 1, core_size + 1))
    bigrams.flat[counts[0].to_numpy()] = counts[1].to_numpy()
    return bigrams


def _serialize_per_text(codes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [text_codes.tobytes() for text_codes in np.split(codes, offsets[1:-1])]


def _pack_partial_codes(
    codes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> list:
    """Return each text's serialized codes (negative where missing) and the tokens that still need a lookup."""
    missing_indices = (codes < 0).nonzero()[0]
    return [
        _serialize_per_text(codes, offsets),
        pa.ListArray.from_arrays(
            np.searchsorted(missing_indices, offsets), tokens[missing_indices]
        ),
    ]


def _map_with_row_ids(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    return materialize(
        map_batches(texts, batch_fn, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def _look_up_missing_tokens(
    partial_codes: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    return partial_codes.select("row", posexplode("others").alias("gap", "token")).join(
        vocabulary.hint("shuffle_hash"), "token"
    )


def _pack_resolved_codes(code: Column) -> Column:
    """Collect non-null codes as longs: the missing-token index in the high 32 bits, the code in the low 32 bits."""
    return collect_list(shiftleft(col("gap").cast("long"), 32) + code).alias("fillings")


def _fill_missing_codes(
    batch: pa.RecordBatch, dtype: type, rare_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill missing ``codes`` from ``fillings``, defaulting to ``rare_code``. Return flat codes and per-text offsets."""
    buffers = batch["codes"].to_pylist()
    codes = np.frombuffer(b"".join(buffers), dtype).copy()
    offsets = lengths_to_offsets([len(buffer) for buffer in buffers]) // codes.itemsize
    missing_indices = (codes < 0).nonzero()[0]
    missing_offsets = np.repeat(
        np.searchsorted(missing_indices, offsets[:-1]),
        batch["fillings"].value_lengths().fill_null(0).to_numpy(),
    )
    packed_codes = batch["fillings"].flatten().to_numpy()
    codes[missing_indices] = rare_code
    codes[missing_indices[missing_offsets + (packed_codes >> 32)]] = (
        packed_codes & 0xFFFFFFFF
    )
    return codes, offsets


def _exact_sum(values: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order and identical texts get identical scores."""
    resolution = 2.0**-32
    return F.sum(rint(values / resolution).cast("long")) * resolution
