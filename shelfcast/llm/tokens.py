"""Tokenization and token counting with a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    byte_strings,
    iter_chunks,
    split_at_offsets,
    lengths_to_offsets,
    segment_sums,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# GPT-2 pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_BYTES = 16 << 20


class Tokenizer:
    """BPE tokenizer loaded from a tiktoken ranks file, by default from TOKENIZER_DIR.

    The file is read once and broadcast, so executors need no local copy. Every encoded text,
    including null and empty ones, ends with `end_token`, the highest ID in the file plus one.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        ranks_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, ranks_path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_token = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token IDs."""
        ranks, end_token = self._ranks, self.end_token

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _build_encoding(ranks)
            for batch in batches:
                for texts in iter_chunks(batch, _CHUNK_BYTES // 16):
                    encoded_texts = map(
                        encoding.encode_ordinary, _decode_utf8(byte_strings(texts))
                    )
                    yield pa.array(
                        [[*ids, end_token] for ids in encoded_texts],
                        pa.list_(pa.int32()),
                    )

        return encode(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens `encode` would return, encoding each distinct word once per chunk."""
        ranks = self._ranks

        @arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _build_encoding(ranks)
            for batch in batches:
                for texts in iter_chunks(batch, _CHUNK_BYTES):
                    words, n_words = _split_at_token_boundaries(texts)
                    ids = map(
                        encoding.encode_ordinary,
                        _decode_utf8(words.dictionary.to_pylist()),
                    )
                    n_tokens = np.fromiter(map(len, ids), np.int64)
                    yield pa.array(
                        segment_sums(n_tokens[words.indices.to_numpy()], n_words) + 1
                    )

        return count(text)


def _build_encoding(ranks: Broadcast) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )


def _decode_utf8(values: list[bytes]) -> Iterator[str]:
    return (value.decode(errors="replace") for value in values)


def _split_at_token_boundaries(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split where a space follows a visible ASCII character, a boundary that no token spans."""
    values = byte_strings(texts)
    data = np.frombuffer(b"".join(values), np.uint8)
    offsets = lengths_to_offsets([*map(len, values)])
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )
