"""Test that batch tokenization matches regex results and hashing is consistent with word equality."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.arrays import iter_text_chunks
from reelrank.llm.words import ALPHANUMERIC_PATTERN, NON_SPACE_PATTERN, WordBatch
from tests.llm.corpus import lower_ascii

TEXT_STRATEGY = st.text("aAZ09_-` \t\n\r\x00\x1f\x7f\x85é😀", max_size=30)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.sampled_from([NON_SPACE_PATTERN, ALPHANUMERIC_PATTERN]))
def test_tokenization_matches_regex(texts, char_pattern):
    batch = WordBatch(
        pa.array(["cut off", *texts], pa.string())[1:], char_pattern, lower=True
    )
    expected = [re.findall(char_pattern + "+", lower_ascii(text)) for text in texts]
    word_indices = np.arange(len(batch))
    assert batch.counts.tolist() == [len(tokens) for tokens in expected]
    assert batch.phrases(word_indices, word_indices + 1).to_pylist() == sum(
        expected, []
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    distinct_words = {
        "a" * pos + char + "a" * (size - pos)
        for size in range(70)
        for pos in range(size + 1)
        for char in "ab\x00"
    }
    text = " ".join(distinct_words)
    hashes, shifted_hashes = (
        WordBatch(pa.array([text, "\n" + text])).hashes().reshape(2, -1)
    )
    assert hashes.tolist() == shifted_hashes.tolist()
    assert len(set(hashes.tolist())) == len(distinct_words)


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["a" * 5, None, "", "b" * 100, "c", "d" * 9, "e" * 9]
    chunks = [
        chunk.to_pylist() for chunk in iter_text_chunks([pa.array(texts)], limit=10)
    ]
    assert sum(chunks, []) == texts
    assert len(chunks) > 2
