"""Unicode script detection, word segmentation and character n-gram hashing for text batches."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    byte_strings,
    split_at_offsets,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Inclusive code point ranges for each script. Letters outside them share a fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is reserved for non-word characters, and the last ID for the fallback script.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_ORDERS = 4
BUCKET_BITS = 18


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script ID, letter flag and lowercase code point."""

    scripts: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray


def build_alphabet() -> Alphabet:
    """Build the code point lookup tables.

    Word characters are all letters, plus the combining marks within a script's ranges.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    scripts = np.where(is_letter, N_SCRIPTS - 1, 0).astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        block = np.concatenate(
            [code_points[first : last + 1] for first, last in ranges]
        )
        marks = [
            p
            for p in block[~is_letter[block]]
            if unicodedata.category(chr(p))[0] == "M"
        ]
        scripts[block[is_letter[block]]] = scripts[marks] = script_id
    uppercase = np.flatnonzero(np.strings.isupper(code_points.view("U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return Alphabet(scripts, is_letter, code_points)


class ScriptWords:
    """A batch of texts segmented into dictionary-encoded words, each a run of a single script.

    `codes` holds each word's dictionary index and `counts` the number of words per text.
    `scripts`, `letters` and `sizes` hold each distinct word's script ID, letter count and
    space-padded length.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet) -> None:
        values = [value.decode(errors="replace") for value in byte_strings(texts)]
        code_points = np.frombuffer(
            " ".join(["", *values, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = alphabet.scripts.take(code_points)
        self._edges = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        self._runs = np.flatnonzero(scripts.take(self._edges) > 0)
        words = (
            split_at_offsets(code_points, 4 * self._edges)
            .take(self._runs)
            .dictionary_encode()
        )
        self.codes = words.indices.to_numpy().astype(np.intp)
        self._text_starts = 1 + lengths_to_offsets([len(value) + 1 for value in values])
        self.counts = np.diff(
            self._runs.searchsorted(self._edges.searchsorted(self._text_starts))
        )

        space, empty = pa.array([" ".encode("utf-32-le"), b""], pa.large_binary())
        padded_words = pc.binary_join_element_wise(
            space, words.dictionary, space, empty
        )
        self.sizes = pc.binary_length(padded_words).to_numpy() // 4
        padded_chars = np.frombuffer(
            padded_words.buffers()[2], np.uint32, self.sizes.sum()
        )
        self.scripts = alphabet.scripts.take(
            padded_chars[lengths_to_offsets(self.sizes)[:-1] + 1]
        )
        self.letters = segment_sums(alphabet.is_letter.take(padded_chars), self.sizes)
        self._spelling = alphabet.lower.take(padded_chars)

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        """Return the start offsets of `first_words` and the end offsets of `last_words`.

        Both arguments are word indices. Offsets are in code points, relative to each span's text.
        """
        offsets = self._edges[
            np.stack([self._runs[first_words], self._runs[last_words] + 1])
        ]
        return (
            offsets
            - self._text_starts[self._text_starts.searchsorted(offsets[0], "right") - 1]
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield, per n-gram order, the hash bucket of the n-gram ending at each position.

        Positions cover every distinct word, padded with a space on each side. An n-gram that
        would start before its padded word gets bucket 0.
        """
        offsets = concat_ranges(0, self.sizes)
        hashes = np.zeros_like(self._spelling)
        for order in range(NGRAM_ORDERS):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + self._spelling) * np.uint32(
                0x9E3779B1
            )
            yield (hashes >> (32 - BUCKET_BITS)).astype(np.intp) * (offsets >= order)
