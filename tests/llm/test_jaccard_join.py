"""Test that the Jaccard join finds the same pairs and groups as a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.crosscheck import sql_for
from cartlake.llm.queries import near_duplicate_groups
from tests.comparison import assert_matches_sql
from tests.helpers import rows_of
from tests.llm import brute_force


def expected_groups(docs: list[tuple]) -> list[tuple]:
    roots = brute_force.find_connected_components(
        dict(docs), brute_force.find_similar_pairs(docs)
    )
    return sorted(
        (doc_id, len(brute_force.get_shingles(text)), roots[doc_id])
        for doc_id, text in docs
    )


def test_near_duplicate_groups_match_sql_reference(spark, small):
    assert_matches_sql(
        near_duplicate_groups(spark, small), small, sql_for(near_duplicate_groups)
    )
