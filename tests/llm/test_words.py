"""Test the array helpers shared by all operators against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatwatch.llm import words
from beatwatch.llm.blocks import Block, pack_arrays
from beatwatch.llm.chunks import iter_text_chunks
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é\U0001f6a8 \t\n\x85", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = words.split_words(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = actual.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_and_window_hashes_are_order_sensitive():
    hashes = words.split_words(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"] * 2)
    ).hashes()
    window_hashes = words.hash_windows(hashes, [0, 1])
    assert (
        hashes[0] != hashes[1]
        and window_hashes[0] == window_hashes[2] != window_hashes[1]
    )


def test_chunking_preserves_whole_texts_and_order():
    texts = ["", "a" * 5000, *["b" * 100] * 50, "c" * 9000, ""]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], 2000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert 0 < min(map(len, chunks)) and max(map(len, chunks)) < 8


def test_block_round_trip_preserves_arrays():
    arrays = {
        "counts": np.array([[0, 300], [2**40, 5]]).T,
        "hashes": np.array([2**64 - 1], np.uint64),
        "flags": np.array([True, False]),
        "reals": np.array([0.25, 3.0]),
        "nothing": np.zeros((2, 0), np.int64),
    }
    block = Block(0, "any", 0, pack_arrays(**arrays))
    for name, values in arrays.items():
        np.testing.assert_array_equal(block.array(name), values, strict=True)
