"""Tests for the array helpers shared by the text operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import TimeMajorLayout, iter_chunks, segment_sums
from shelfcast.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, Words

TEXTS = st.lists(
    st.none() | st.text("aAb1 \t\n\x00\x1c\xa0_.É套😀", max_size=40), max_size=8
)
WORD_PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC: rb"[0-9a-z\x80-\xFF]+",
}


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
@example(
    ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, "a", "a\x00"],
    WHITE_SPACE,
)
def test_words_match_regex_and_hash_without_collisions(texts, separators):
    expected = [
        re.findall(WORD_PATTERNS[separators], (t or "").encode().lower()) for t in texts
    ]
    words = Words(pa.array(texts, pa.string()), separators)
    actual = words.spellings(np.arange(len(words))).to_pylist()
    assert actual == sum(expected, [])
    assert list(words.counts) == [len(text_words) for text_words in expected]
    hashes = words.hashes()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_chunking_does_not_drop_or_split_texts(texts, chunk_size):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(texts, pa.string()), chunk_size)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[1:]) < chunk_size
        for chunk in chunks
    )


def test_time_major_layout_supports_cumulative_sum_per_sequence():
    lengths = np.array([2, 0, 4, 1])
    layout = TimeMajorLayout(lengths)
    sums = layout.arrange(np.array([1, 2, 10, 20, 30, 40, 7]))
    for previous, current in layout.steps():
        sums[current] += sums[previous]
    assert list(sums[layout.places]) == [1, 3, 10, 30, 60, 100, 7]
    assert list(segment_sums(sums[layout.places], lengths)) == [4, 0, 200, 7]
