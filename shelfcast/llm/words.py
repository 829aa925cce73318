"""Vectorized word splitting and hashing on the raw bytes of a batch of texts."""

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    byte_strings,
    split_at_offsets,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Word separators. Both sets are ASCII, so they never split a UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across texts."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        values = byte_strings(texts)
        # Pad the buffer so that 8-byte loads at either end of any word stay in bounds.
        padding = b" " * 8
        self._data = b" ".join([padding, *values, padding]).lower()
        self._loads = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(self._data.translate(is_word_byte), np.bool_)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._starts, self._ends = self._edges[0::2], self._edges[1::2]
        text_starts = len(padding) + lengths_to_offsets(
            [len(value) + 1 for value in values]
        )
        self.bounds = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        return split_at_offsets(self._data, self._edges).take(2 * indices)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte blocks."""
        starts = self._starts[indices]
        lengths = self._ends[indices] - starts
        hashes = (
            mix64(self._load(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        blocks = mix64(
            self._load(starts[word_ids] + offsets, lengths[word_ids] - offsets)
        )
        hashes[long_words] += segment_sums(
            mix64(blocks + offsets.astype(np.uint64)), n_tail_blocks
        )
        return hashes

    def endings(self, suffix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each selected word's last `suffix_length` bytes (at most 8)."""
        ends = self._ends[indices]
        lengths = np.minimum(ends - self._starts[indices], suffix_length)
        return mix64(self._load(ends - lengths, lengths))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._loads[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
