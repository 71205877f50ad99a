"""An R-tree over set count vectors for Jaccard similarity search (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of the element-wise
minima of two vectors is an upper bound on the sets' overlap. The bound also holds for a bounding box's upper corner.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from cartlake.llm.arrays import parent_indices

_FAN_OUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 32, 4096


def count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, n_buckets: int | None = None
) -> np.ndarray:
    """Build a count vector for each set of hashed tokens.

    The overlap bound is only tight when the number of buckets is close to the set size.
    """
    n_sets = len(offsets) - 1
    n_buckets = min(
        max(n_buckets or len(tokens) // n_sets, _FEWEST_GROUPS), _MOST_GROUPS
    )
    counts = np.bincount(
        parent_indices(offsets) * n_buckets + tokens % n_buckets,
        minlength=n_sets * n_buckets,
    )
    return counts.reshape(n_sets, n_buckets).astype(np.min_scalar_type(counts.max()))


@dataclass(frozen=True)
class _Node:
    """A node storing each entry's upper bounding-box corner and minimum set size. Leaf entries are points."""

    corners: np.ndarray
    least_sizes: np.ndarray
    children: "list[_Node] | np.ndarray"


class RTree:
    """An R-tree over a subset of the points, bulk-loaded top-down by sorting on the widest dimension."""

    def __init__(
        self,
        points: np.ndarray,
        indexed_ids: np.ndarray,
        sizes: np.ndarray | None = None,
    ):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64) if sizes is None else sizes
        self._root = self._pack(indexed_ids)

    @classmethod
    def of_sets(
        cls, tokens: np.ndarray, offsets: np.ndarray, indexed_ids: np.ndarray
    ) -> Self:
        """Build a tree that can distinguish many near-duplicates, for which hash buckets are too coarse.

        Tokens unique to one set cannot contribute to an overlap, so they only count toward its size. The rest are
        assigned to buckets round-robin by frequency, so that frequent tokens do not collide.
        """
        sizes = np.diff(offsets)
        if len(sizes) <= _FAN_OUT:
            return cls(count_vectors(tokens, offsets), indexed_ids)
        codes, _ = pd.factorize(tokens)
        frequencies = np.bincount(codes)
        ranks = np.empty_like(frequencies)
        ranks[np.argsort(-frequencies)] = np.arange(len(frequencies))
        shared = (frequencies[codes] > 1).nonzero()[0]
        n_buckets = min(np.count_nonzero(frequencies > 1), len(tokens) // len(sizes))
        return cls(
            count_vectors(
                ranks[codes[shared]], np.searchsorted(shared, offsets), n_buckets
            ),
            indexed_ids,
            sizes,
        )

    def candidates(
        self, probes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, all (probe, indexed point) pairs whose Jaccard similarity may reach ``threshold_pct``."""
        stack = [(self._root, probes)]
        while stack:
            node, probes = stack.pop()
            max_overlap = np.minimum(self._points[probes, None], node.corners).sum(
                axis=2, dtype=np.int64
            )
            union = self._sizes[probes, None] + np.maximum(
                node.least_sizes - max_overlap, 0
            )
            is_candidate = 100 * max_overlap >= threshold_pct * union
            if isinstance(node.children, list):
                stack += [
                    (child, probes[mask])
                    for child, mask in zip(node.children, is_candidate.T)
                    if mask.any()
                ]
            else:
                probe_idx, entry_idx = is_candidate.nonzero()
                yield probes[probe_idx], node.children[entry_idx]

    def _pack(self, ids: np.ndarray) -> _Node:
        points = self._points[ids]
        sizes = self._sizes[ids]
        if len(ids) <= _FAN_OUT:
            return _Node(points, sizes, ids)
        sort_key = max(sizes, points[:, np.ptp(points, axis=0).argmax()], key=np.ptp)
        partitions = np.array_split(
            ids[np.argsort(sort_key, kind="stable")],
            min(_FAN_OUT, -(-len(ids) // _FAN_OUT)),
        )
        children = [self._pack(partition) for partition in partitions]
        corners = np.array([child.corners.max(axis=0) for child in children])
        return _Node(
            corners, np.array([child.least_sizes.min() for child in children]), children
        )
