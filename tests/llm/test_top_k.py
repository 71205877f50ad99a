"""Test that the threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math

import numpy as np
import pytest

from cartlake.crosscheck import sql_for
from cartlake.llm.queries import nearest_vectors
from cartlake.llm.top_k import SortedLists
from tests.comparison import assert_matches_sql
from tests.helpers import rows_of
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_terminates_early_on_correlated_dimensions():
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-1000, 1000, (5000, 1)) + rng.integers(0, 20, (5000, 3))
    ) * [1, 1, -1]
    query = [3, 1, -2]
    top_ids, _, depths = SortedLists(np.arange(5000), vectors.astype(float)).top(
        np.array([-1]), np.array([query]), 5
    )
    expected = brute_force.top_k_by_dot_product(
        [(-1, query)], list(enumerate(vectors.tolist())), 5
    )
    assert (
        top_ids[0].tolist() == [vec_id for _, _, vec_id, _ in expected]
        and depths[0] <= 64
    )


def test_nearest_vectors_match_sql_reference(spark, small):
    assert_matches_sql(nearest_vectors(spark, small), small, sql_for(nearest_vectors))
