import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placebook.llm.arrays import slice_by_budget
from placebook.llm.words import ShingleConfig, split_words
from tests.llm.corpora import shingles

PIECES = [*"ab\x00é€ \n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{EM DASH}", "abcdefgh"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)
TEXTS = st.lists(st.none() | TEXT, min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_str_split_with_one_hash_per_distinct_word(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").split() for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat = [word for text_words in expected for word in text_words]
    assert len(set(zip(flat, words.hashes))) == len(set(flat)) == len(set(words.hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_shingle_bag_is_independent_of_other_texts_in_batch(texts, counted):
    config = ShingleConfig(counted=counted)
    bags = config.bags(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        assert sorted(bags.row(index)[1]) == sorted(shingles(text, counted).values())
        assert (
            bags.digests()[index]
            == config.bags(pa.array([text], pa.string())).digests()[0]
        )


def test_slice_by_budget_covers_all_rows_without_splitting_oversized_rows():
    costs = np.array([4, 4, 4, 50, 1, 1])
    assert list(slice_by_budget(costs, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slice_by_budget(np.array([], int), 10)) == []
