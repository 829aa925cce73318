"""Wu-Manber multi-pattern search (1994), applied to words instead of characters."""

import numpy as np
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.words import GOLDEN_RATIO, Words

# Words per scan segment. Each segment of a batch has a cursor, and all cursors advance together.
_STRETCH = 96


class WuManber:
    """Search tables for patterns of `length` words that begin at indices `starts` in `words`.

    A block is two adjacent words, or one word for single-word patterns. The shift table gives how
    far a cursor can advance after a block without skipping the end of a match. For a shift of 0,
    the block's bucket holds the patterns ending in that block, sorted by their first word's hash.
    """

    def __init__(self, words: Words, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._reach = min(length - 1, 1)
        encoded = words.spellings(np.arange(len(words))).dictionary_encode()
        self._vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        ngrams = codes[starts[:, None] + np.arange(length)]
        _, unique_idx, inverse_idx = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        self._patterns = ngrams[unique_idx]
        self._table_bits = max(16, len(unique_idx).bit_length() + 4)

        self._shifts = np.full(
            1 << self._table_bits, min(length - self._reach, 255), np.uint8
        )
        for pos in range(self._reach, length):
            self._shifts[self._blocks(words, starts[unique_idx] + pos)] = min(
                length - 1 - pos, 255
            )
        keys = self._bucket_keys(words, starts[unique_idx])
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        pattern_ids, self._sources = np.unique([inverse_idx.ravel(), text_ids], axis=1)
        self._source_bounds = lengths_to_offsets(np.bincount(pattern_ids))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Find all pattern matches in `words`.

        Returns the starting word index of each match, and a two-row array whose columns are
        (matched text, pattern source text) index pairs.
        """
        starts = self._stops(words) - self.length + 1
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        keys = self._bucket_keys(words, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        counts = (high - low) * (starts + self.length <= words.bounds[text_ids + 1])
        pattern_ids = self._bucketed[concat_ranges(low, counts)]
        starts = np.repeat(starts, counts)
        text_ids = np.repeat(text_ids, counts)
        for pos in range(self.length):
            expected = self._vocabulary.take(self._patterns[pattern_ids, pos])
            matches = np.asarray(pc.equal(words.spellings(starts + pos), expected))
            starts = starts[matches]
            text_ids = text_ids[matches]
            pattern_ids = pattern_ids[matches]

        text_ids, pattern_ids = np.unique([text_ids, pattern_ids], axis=1)
        low = self._source_bounds[pattern_ids]
        high = self._source_bounds[pattern_ids + 1]
        source_ids = self._sources[concat_ranges(low, high - low)]
        return starts, np.stack([np.repeat(text_ids, high - low), source_ids])

    def _stops(self, words: Words) -> np.ndarray:
        """Return the ending word indices of candidate matches, without hashing skipped words."""
        cursors = np.arange(self.length - 1, len(words), _STRETCH)
        limits = np.minimum(cursors + _STRETCH, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._blocks(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _blocks(self, words: Words, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes(ends - self._reach) * GOLDEN_RATIO + words.hashes(ends)
        return hashes >> (64 - self._table_bits)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return (
            self._blocks(words, starts + self.length - 1) << 32
            | words.hashes(starts) >> 32
        )
