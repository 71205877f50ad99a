"""Test that substring deduplication removes the same bytes as a brute-force sliding-window scan."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import suffix_array
from cartlake.llm.queries import repeated_passages
from cartlake.llm.repeats import RepeatFinder
from tests.helpers import rows_of
from tests.llm import brute_force


def removed(finder: RepeatFinder, docs) -> list[tuple]:
    return [
        (row.doc_id, (list(map(tuple, row.removed)), bytes(row.kept)))
        for row in finder.remove(docs).collect()
    ]


@given(
    st.lists(st.text("ab\0", max_size=14).map(str.encode), max_size=4),
    st.integers(1, 4),
    st.sampled_from([5, 999]),
)
@settings(deadline=None, database=None)
def test_maximal_repeats_match_brute_force(strings, min_length, batch_size):
    suffixes = suffix_array.Suffixes(strings, min_length)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SUFFIXES_AT_ONCE", batch_size)
        actual = [
            (size, zip(suffixes.string[idx], suffixes.offset[idx]))
            for size, idx in suffixes.maximal_repeats()
        ]
    expected = brute_force.maximal_repeats(strings, min_length)
    assert sorted(
        (size, tuple(sorted(positions))) for size, positions in actual
    ) == sorted(expected)
