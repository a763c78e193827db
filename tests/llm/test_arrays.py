import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.llm.arrays import build_shingle_sets, segment_sums, hash_words

TEXTS = st.lists(
    st.none() | st.text("abAB \n\x0b\x00é", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, lower):
    hashed = hash_words(pa.array(["sliced off", *texts]).slice(1), lower)
    encoded = [(text or "").encode() for text in texts]
    expected = [(text.lower() if lower else text).split() for text in encoded]
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashed.values)))
        == len(set(all_words))
        == len(set(hashed.values))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(set(hash_words(pa.array([" ".join(variants)])).values)) == len(variants)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_match_brute_force(texts, width):
    tokenized = [(text or "").encode().split() for text in texts]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized
    ]
    assert build_shingle_sets(
        hash_words(pa.array(texts, pa.string())), width
    ).sizes.tolist() == list(map(len, expected))


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
