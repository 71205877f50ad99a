"""Exact maximum inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from cartlake.llm.arrays import lengths_to_offsets, parent_indices, positions_in_list
from cartlake.llm.tables import materialize
from cartlake.llm.tasks import map_groups

_QUERIES_PER_BATCH = 128
_NO_SCORE = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds the top ``k`` rows for each query by integer inner product, breaking ties by the smaller id.

    Rows are hash-partitioned into shards and queries into blocks. Each task builds the sorted lists for one shard and
    searches them for one block, so only ``k`` rows per query and shard are shuffled downstream.
    """

    k: int = 5
    shard_size: int = 8192
    block_size: int = 8192

    def search(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for two ``(vec_id, vector)`` DataFrames.

        A query never matches a row with its own id. Rows with a null id, vector or component are dropped, and
        duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded. Scores are clamped
        to the 64-bit range. Other columns are ignored.
        """
        queries = _prepare_vectors(queries)
        corpus = _prepare_vectors(corpus)
        num_blocks = queries.count() // self.block_size + 1
        num_shards = corpus.count() // self.shard_size + 1
        query_tiles = queries.withColumns(
            {
                "block": _hash_bucket(num_blocks),
                "shard": _explode_buckets(num_shards),
                "asks": lit(True),
            }
        )
        tiles = query_tiles.union(
            corpus.select(
                "*", _explode_buckets(num_blocks), _hash_bucket(num_shards), lit(False)
            )
        )
        candidates = map_groups(
            tiles,
            ["block", "shard"],
            self._answer,
            "query_id long, vec_id long, score long",
            ["vec_id"],
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self.k)

    def _answer(self, batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        results = [np.empty((3, 0), dtype=np.int64)]
        for start, end in pairwise(offsets):
            tile = batch.slice(start, end - start)
            ids = tile["vec_id"].to_numpy()
            vectors = _to_exact_matrix(tile["vector"])
            is_query = tile["asks"].to_numpy(zero_copy_only=False)
            sorted_lists = SortedLists(ids[~is_query], vectors[~is_query])
            for query_rows in np.array_split(
                is_query.nonzero()[0], is_query.sum() // _QUERIES_PER_BATCH + 1
            ):
                top_ids, scores, _ = sorted_lists.top(
                    ids[query_rows], vectors[query_rows], self.k
                )
                query_idx, rank_idx = (scores != _NO_SCORE).nonzero()
                results.append(
                    [
                        ids[query_rows][query_idx],
                        top_ids[query_idx, rank_idx],
                        scores[query_idx, rank_idx],
                    ]
                )
        return np.concatenate(results, axis=1)


class SortedLists:
    """An index that holds, for each dimension, the rows sorted by their value in that dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0, kind="stable")

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` ids, their scores and the scan depth for each query.

        A list is scanned in descending order for a positive component and in ascending order for a negative one. Each
        visited row is fully scored. The last values read give an upper bound on the score of any unseen row, so a
        query stops once its k-th score exceeds that threshold. Queries scan together, doubling the depth at each step.
        """
        ascending = self._rising
        descending = self._rising[::-1]
        dimensions = np.arange(self._vectors.shape[1])
        top_ids = np.zeros((len(queries), k), dtype=np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        depths = np.zeros(len(queries), dtype=np.int64)
        seen = np.zeros(len(self._ids), dtype=bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            next_depth = min(max(2 * depth, 1), len(seen))
            prev_seen = seen.copy()
            seen[descending[depth:next_depth, (active_queries >= 0).any(axis=0)]] = True
            seen[ascending[depth:next_depth, (active_queries < 0).any(axis=0)]] = True
            new_rows = (seen & ~prev_seen).nonzero()[0]
            new_scores = _as_scores(active_queries @ self._vectors[new_rows].T)
            new_scores[query_ids[active, None] == self._ids[new_rows]] = _NO_SCORE
            new_ids = np.broadcast_to(self._ids[new_rows], new_scores.shape)
            candidates = np.hstack([top_ids[active], new_ids]), np.hstack(
                [scores[active], new_scores]
            )
            top_ids[active], scores[active] = _select_top_k(*candidates, k)
            depths[active] = depth = next_depth
            upper = self._vectors[descending[depth - 1], dimensions]
            lower = self._vectors[ascending[depth - 1], dimensions]
            threshold = _as_scores(
                np.maximum(active_queries, 0) @ upper
                + np.minimum(active_queries, 0) @ lower
            )
            active = active[scores[active, -1] <= threshold]
        return top_ids, scores, depths


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    grouped = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize(grouped.agg(F.min("vector").cast("array<long>").alias("vector")))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a matrix whose dtype keeps inner products exact: doubles if they suffice, otherwise Python integers."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), dtype=np.int64)
    offsets = lengths_to_offsets(lengths)
    matrix[parent_indices(offsets), positions_in_list(offsets)] = (
        vectors.flatten().to_numpy()
    )
    doubles = matrix.astype(float)
    return (
        doubles
        if (doubles**2).max(axis=0).sum() < _MAX_EXACT_DOUBLE_INT
        else matrix.astype(object)
    )


def _as_scores(products: np.ndarray) -> np.ndarray:
    return products.clip(-_HIGHEST, _HIGHEST).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` entries of each row, ordered by score descending and then by id ascending."""
    row, column = (scores >= np.partition(scores, -k, axis=1)[:, [-k]]).nonzero()
    ids = ids[row, column]
    scores = scores[row, column]
    top_idx = np.lexsort((ids, ~scores, row))[
        np.searchsorted(row, np.arange(row[-1] + 1))[:, None] + np.arange(k)
    ]
    return ids[top_idx], scores[top_idx]
