"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its words and their byte prefixes, which approximate stems. The second and third occurrences count
as separate terms. In addition to a weight per term, the model learns pairwise interactions, such as an insult that
co-occurs with the name of a group.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct_per_list,
    mix64,
    parent_indices,
    positions_in_list,
)
from cartlake.llm.factorization import FactorizationMachine, fit_factorization_machine
from cartlake.llm.tables import materialize
from cartlake.llm.tasks import SLICE_BYTES, make_arrow_udf, map_batches, map_groups
from cartlake.llm.words import Words
from cartlake.storage.scratch import scratch_scope

_STEM_BYTES = 4, 6
_MAX_COUNTED_OCCURRENCES = 3
_OCCURRENCE_BITS = 2
_SKETCH_SIZE = 4
_SKETCH_WORDS = 5
_SIGNATURE_BINS = 256
_NEAR_DUPLICATE_THRESHOLD = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed terms selected as features and the factorization machine trained on them."""

    terms: pd.Index
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with values from 0 to 1, without a shuffle.

        The score depends only on the row's full ``text``. A null text is treated as empty.
        """
        return docs.withColumn("score", self._score(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.where(self._score(docs) < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        terms, offsets = _extract_terms(Words.alphanumeric(texts), among=self.terms)
        return self.machine.probabilities(
            *_match_features(self.terms, terms, offsets), len(texts)
        )

    def _score(self, docs: DataFrame) -> Column:
        return make_arrow_udf(docs.sparkSession, self.probabilities, "double")(
            make_valid_utf8("text")
        )


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains a toxicity model with one feature per statistically significant term.

    The model is fitted on the driver, which holds only the significant terms of each sampled document.

    Attributes:
        max_labelled: Maximum number of labelled documents to train on, sampled by a hash of their id.
        min_association: Minimum G statistic between a term and the label. The default is significant at 0.1%.
        rank: Number of latent factors per term. 0 gives plain logistic regression.
        weight_cost: L1 penalty on the weight of a barely significant term, relative to the loss summed over documents.
            It decreases with the square of the association, so strongly associated terms are hardly shrunk.
        factor_cost: L2 penalty on the factors. It is higher, so interactions explain only what single terms can't.
    """

    max_labelled: int = 50_000
    min_association: float = 10.83
    rank: int = 8
    weight_cost: float = 0.5
    factor_cost: float = 2.0
    steps: int = 500

    @scratch_scope()
    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``. Other columns are ignored.

        Labels with a null in either column are skipped, and an id with conflicting labels counts as toxic. Texts are
        deduplicated, since every word of a repeated text would otherwise look significant. Without labels, the model
        classifies no text as toxic.
        """
        sample = _deduplicate_sample(self._sample(docs, labels))
        terms, associations = self._telling_terms(sample)
        penalties = (
            self.weight_cost * (self.min_association / associations) ** 2,
            self.factor_cost,
        )
        patterns = map_batches(
            sample, partial(_feature_patterns, terms), "pattern binary, toxic int"
        )
        pattern_counts = patterns.groupBy("pattern").agg(
            count("*").alias("total"), F.sum("toxic").alias("toxic")
        )
        pattern_counts = pattern_counts.toArrow().sort_by("pattern")
        features = [
            np.frombuffer(pattern.as_buffer(), np.int32)
            for pattern in pattern_counts["pattern"]
        ]
        counts = pattern_counts["total"].to_numpy(), pattern_counts["toxic"].to_numpy()
        return ToxicityModel(
            terms,
            fit_factorization_machine(
                features, *counts, *penalties, self.rank, self.steps
            ),
        )

    def _sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels = labels.select(
            "doc_id", col("toxic").cast("boolean").cast("int")
        ).dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled = materialize(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(self.max_labelled)
        )
        texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
            broadcast(sampled), "doc_id"
        )
        featurized = map_batches(
            texts,
            _featurize_batch,
            "toxic int, terms array<int>, sketch array<long>, signature binary",
        )
        return materialize(
            featurized.withColumn(
                "row", struct(xxhash64("terms"), monotonically_increasing_id())
            )
        )

    def _telling_terms(self, sample: DataFrame) -> tuple[pd.Index, np.ndarray]:
        """Return the terms significantly associated with the label, and their G statistics."""
        num_docs, num_toxic = sample.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        counts = map_batches(
            sample, _count_terms, "term int, toxic long, clean long", 4 * SLICE_BYTES
        )
        counts = counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        doc_freq = try_divide(col("toxic") + col("clean"), lit(num_docs))
        cells = [
            when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)
            for term_count, total in (
                (col("toxic"), num_toxic),
                (col("clean"), num_docs - num_toxic),
            )
            for observed, expected in (
                (term_count, total * doc_freq),
                (total - term_count, total * (1 - doc_freq)),
            )
        ]
        scored = counts.select("term", reduce(add, cells).alias("association"))
        significant = scored.where(col("association") >= self.min_association).orderBy(
            desc("association"), "term"
        )
        selected = significant.toArrow()
        return pd.Index(selected["term"].to_numpy()), selected["association"].to_numpy()


def _extract_terms(
    words: Words, among: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms and the per-text offsets. If given, ``among`` filters out most other terms.

    A term is 32 bits: the hash of a word or stem, followed by its occurrence index.
    """
    forms = [
        words.hashes(),
        *(words.hashes(length) * (GOLDEN_GAMMA + 2 * length) for length in _STEM_BYTES),
    ]
    hashes = (
        np.column_stack([(form >> 32).astype(np.int32) for form in forms]).ravel()
        >> _OCCURRENCE_BITS
    )
    offsets = len(forms) * words.bounds
    if among is not None:
        hits = (
            (among // (1 << _OCCURRENCE_BITS)).unique().get_indexer(hashes) >= 0
        ).nonzero()[0]
        hashes = hashes[hits]
        offsets = np.searchsorted(hits, offsets)
    hashes, counts, offsets = distinct_per_list(hashes, offsets)
    term_offsets = lengths_to_offsets(np.minimum(counts, _MAX_COUNTED_OCCURRENCES))
    return (
        hashes[parent_indices(term_offsets)] << _OCCURRENCE_BITS
        | positions_in_list(term_offsets).astype(np.int32),
        term_offsets[offsets],
    )


def _match_features(
    known: pd.Index, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of each term found in ``known``."""
    features = known.get_indexer(terms)
    return parent_indices(offsets)[features >= 0], features[features >= 0]


def _featurize_batch(batch: pa.RecordBatch) -> list:
    """Return each text's label, distinct terms, MinHash sketch and signature."""
    words = Words.alphanumeric(batch["text"])
    terms, _, offsets = distinct_per_list(*_extract_terms(words))
    shingles, shingle_offsets = words.shingle_sets(_SKETCH_WORDS)
    has_words = np.diff(shingle_offsets) > 0
    sketch = np.zeros((len(batch), _SKETCH_SIZE), dtype=np.uint64)
    hashes = shingles.view(np.uint64)
    for i in range(_SKETCH_SIZE):
        hashes = mix64(hashes + GOLDEN_GAMMA)
        sketch[has_words, i] = np.minimum.reduceat(
            hashes, shingle_offsets[:-1][has_words]
        )
    signatures = _compute_signatures(mix64(hashes + GOLDEN_GAMMA), shingle_offsets)
    return [
        batch["toxic"],
        pa.ListArray.from_arrays(offsets, terms),
        sketch.view(np.int64).tolist(),
        signatures,
    ]


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Bin each text's shingle hashes and keep a 16-bit fingerprint of each bin's maximum. Empty bins hold 0."""
    bin_max = np.zeros((len(offsets) - 1) * _SIGNATURE_BINS, np.uint64)
    np.maximum.at(
        bin_max,
        parent_indices(offsets) * _SIGNATURE_BINS
        + (shingles % _SIGNATURE_BINS).view(np.int64),
        shingles,
    )
    fingerprints = np.where(bin_max > 0, bin_max % 0xFFFF + 1, 0).astype(np.uint16)
    return [
        signature.tobytes() for signature in fingerprints.reshape(-1, _SIGNATURE_BINS)
    ]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier rows with the same label. Sketches find candidates and signatures verify them."""
    buckets = sample.select(
        "row", "toxic", "signature", explode("sketch").alias("smallest")
    )
    buckets = buckets.groupBy("toxic", "smallest", "signature").agg(
        F.min("row").alias("row")
    )
    deduped = map_groups(
        buckets,
        ["toxic", "smallest"],
        _deduplicate_groups,
        f"row {dict(sample.dtypes)['row']}",
        order=["row"],
    )
    unique_rows = deduped.groupBy("row").count().where(col("count") == _SKETCH_SIZE)
    return materialize(
        sample.join(unique_rows.hint("shuffle_hash"), "row", "left_semi").select(
            "toxic", "terms"
        )
    )


def _deduplicate_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> list:
    """Drop near-duplicates within each group. The fraction of matching bins estimates the Jaccard similarity."""
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), np.uint16
    ).reshape(-1, _SIGNATURE_BINS)
    is_unique = np.ones(len(batch), dtype=bool)
    for start, end in pairwise(offsets):
        for row in range(start + 1, end):
            previous = signatures[start:row][is_unique[start:row]]
            current = signatures[row]
            used_bins = ((previous | current) > 0).sum(axis=1)
            mismatches = (previous != current).sum(axis=1)
            is_unique[row] = (
                used_bins - mismatches < _NEAR_DUPLICATE_THRESHOLD * used_bins
            ).all()
    return [batch["row"].filter(is_unique).to_pylist()]


def _count_terms(batch: pa.RecordBatch) -> list:
    labels = np.repeat(
        batch["toxic"].to_numpy(), batch["terms"].value_lengths().to_numpy()
    )
    keys, counts = np.unique(
        batch["terms"].flatten().to_numpy().astype(np.int64) * 2 + labels,
        return_counts=True,
    )
    return [keys >> 1, counts * (keys & 1), counts * (~keys & 1)]


def _feature_patterns(known: pd.Index, batch: pa.RecordBatch) -> list:
    """Return each row's packed feature indices, in term order, and its label."""
    terms = batch["terms"]
    rows, features = _match_features(
        known,
        terms.flatten().to_numpy(),
        lengths_to_offsets(terms.value_lengths().to_numpy()),
    )
    patterns = np.split(
        features.astype(np.int32), np.searchsorted(rows, np.arange(1, len(batch)))
    )
    return [[pattern.tobytes() for pattern in patterns], batch["toxic"]]
