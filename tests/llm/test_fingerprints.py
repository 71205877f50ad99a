"""Test that the weighted MinHash collision rate matches the generalised Jaccard similarity."""

import numpy as np
import pytest

from cartlake.llm import fingerprints
from cartlake.llm.fingerprints import weighted_minhash
from tests.helpers import rows_of


@pytest.mark.parametrize("scale", [0.1, 0.5, 1.0, 30.0])
def test_collision_rate_matches_jaccard_for_fractional_weights(scale):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 2**64, 40, np.uint64)
    weights_a = rng.gamma(1, 1, 40)
    weights_b = rng.gamma(1, scale, 40)
    signatures = weighted_minhash(
        np.tile(terms, 2),
        np.concatenate([weights_a, weights_b]),
        np.array([0, 40, 80]),
        20_000,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.01
    )


def test_signatures_are_independent_of_random_table_size(monkeypatch):
    bags = np.arange(90, dtype=np.uint64), np.arange(1, 91), np.array([0, 30, 30, 90])
    expected = weighted_minhash(*bags, 16)
    monkeypatch.setattr(fingerprints, "_TABLE_CELLS", 200)
    assert (weighted_minhash(*bags, 16) == expected).all()
