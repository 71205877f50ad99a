"""Test that sequence packing preserves all tokens, respects capacity limits and leaves little unused space."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from cartlake.llm.packing import VectorBestFit
from cartlake.llm.queries import packed_pieces
from tests.helpers import rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ÉCOLE ΟΔΟΣ é ́a 12,5\v文字\x1c😀 's\0",
    "a<|endoftext|>b",
]


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_respects_all_capacity_limits(rule):
    lengths = np.random.default_rng(0).geometric(0.05, 2000).clip(1, 100)
    sequence_ids, _ = VectorBestFit(100, 5, 0.4, (1, 1, 1), rule).place(lengths)
    demands = np.array(
        [lengths / 100, np.full(len(lengths), 1 / 5), np.minimum(lengths**2 / 4000, 1)]
    )
    assert all(
        np.bincount(sequence_ids, demand).max() <= 1 + 1e-9 for demand in demands
    )
    assert sequence_ids.max() < 1.5 * demands.sum(axis=1).max()


def test_weights_determine_best_fit_sequence():
    lengths = np.array([75, 35, 35, 10])
    assert VectorBestFit(100, 3, weights=(1, 0, 0)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert VectorBestFit(100, 3, weights=(0, 1, 0)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
