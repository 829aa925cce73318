"""Shingling, MinHash signatures and Jaccard verification for a batch of texts."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from shelfcast.llm.words import GOLDEN_RATIO, Words, mix64

SKETCH_SCHEMA = "n_shingles long, set_hash long, set_check long, signature array<long>"
# Each MinHash value is truncated to 16 bits, so a band of four values packs into one long.
BAND_ROWS = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links texts whose word shingles have Jaccard similarity >= `percent`.

    With the defaults, a pair exactly at the threshold shares no band with probability one in four
    million, and far less often at higher similarity. `miss_rate` is the corresponding false
    negative rate of the signature prefilter.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    miss_rate: float = 1e-8
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.bands) < 1:
            raise ValueError(
                f"percent must be 1 to 100, and the sizes positive: {self}"
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values to require, given `miss_rate`."""
        n, p = self.bands * BAND_ROWS, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, flattened, and the count per text."""
        words, width = Words(texts), self.shingle_words
        # Zero padding between texts completes the single shingle of a text with too few words.
        starts = lengths_to_offsets(words.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = padded[: starts[-1]]
        for shift in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO + padded[
                shift : starts[-1] + shift
            ]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = mix64(hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], segment_sums(is_first, counts)

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the hashes from `shingle_sets` as one list of longs per text."""
        shingles, sizes = self.shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), sizes)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit set fingerprint and MinHash signature."""
        shingles, sizes = self.shingle_sets(texts)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Multiply-add-shift hashing is universal on 32-bit keys. The shift preserves ordering.
        hash_params = np.random.PCG64(self.seed).random_raw((self.bands * BAND_ROWS, 2))
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        min_hashes = np.empty((len(starts), len(hash_params)), np.uint64)
        for column, (multiplier, addend) in enumerate(hash_params):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            min_hashes[:, column] = np.minimum.reduceat(hashed, starts)
        bands = mix64(min_hashes).astype(np.uint16).ravel().view(np.int64)
        return to_struct_array(
            n_shingles=sizes,
            set_hash=segment_sums(shingles, sizes).view(np.int64),
            set_check=segment_sums(mix64(shingles), sizes).view(np.int64),
            signature=to_list_array(bands, self.bands * (sizes > 0)),
        )

    def spanning_links(self, tile: pa.Table, min_matches: int) -> pa.Table:
        """Return spanning forest edges that connect the tile's near-duplicate probes and targets.

        Pairs already connected by a shared label or an earlier edge are skipped, and pairs with
        fewer than `min_matches` matching MinHash values are rejected. The rest are verified by
        exact Jaccard similarity on the full shingle sets.
        """
        ids = tile["doc_id"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        is_target = tile["is_target"].to_numpy()
        bands = tile["signature"].combine_chunks().flatten().to_numpy()
        min_hashes = bands.view(np.uint16).reshape(len(ids), -1)
        shingles, sizes = self.shingle_sets(tile["text"].combine_chunks())
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
        edges = []
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            targets = np.flatnonzero(is_target & (labels != labels[probe]))
            targets = targets[
                (min_hashes[targets] == min_hashes[probe]).sum(axis=1) >= min_matches
            ]
            if not len(targets):
                continue
            in_probe = np.zeros(len(shingle_ids), np.bool_)
            in_probe[sets[probe]] = True
            overlap = segment_sums(
                in_probe[np.concatenate([sets[i] for i in targets])], sizes[targets]
            )
            matched = targets[
                100 * overlap
                >= self.percent * (sizes[probe] + sizes[targets] - overlap)
            ]
            matched_labels, first_indices = np.unique(
                labels[matched], return_index=True
            )
            edges += [(ids[target], ids[probe]) for target in matched[first_indices]]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"doc_id": endpoints[:, 0], "probe_id": endpoints[:, 1]})
