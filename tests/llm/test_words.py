"""Test that word and shingle hashes are equal if and only if the underlying words and shingles are."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.tasks import map_groups
from cartlake.llm.words import Words
from tests.helpers import rows_of
from tests.llm import brute_force

TEXT_FRAGMENTS = [*"abA \n\t\v\0\x1c Éé", "x" * 7, "y" * 60]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_brute_force(texts):
    actual = Words.between_spaces(pa.array(texts, pa.string()))
    expected = [brute_force.words(text) for text in texts]
    assert [stop - start for start, stop in pairwise(actual.bounds)] == list(
        map(len, expected)
    )
    all_words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_overlaps_match_brute_force(texts, width):
    hashes, bounds = Words.between_spaces(pa.array(texts, pa.string())).shingle_sets(
        width
    )
    actual = [set(hashes[start:stop]) for start, stop in pairwise(bounds)]
    expected = [brute_force.get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_alphanumeric_folds_unicode_case_and_strips_punctuation():
    hashes = Words.alphanumeric(pa.array(["“ÄRGER”!! ärger… Ärger—ärger"])).hashes()
    assert len(hashes) == 4 and len(set(hashes)) == 1


def test_map_groups_does_not_split_groups_across_slices(spark):
    def get_group_sizes(batch, bounds):
        return [batch["key"].take(bounds[:-1]), bounds[1:] - bounds[:-1]]

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    sizes_df = map_groups(
        df, ["key"], get_group_sizes, "key long, size long", slice_bytes=64
    )
    assert dict(rows_of(sizes_df)) == {key: 2 * key + 1 for key in range(20)}
