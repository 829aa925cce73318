"""A hidden Markov language model, trained with Baum-Welch on every token of a corpus.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and one end token appended. States
emit symbols. The end token and the most frequent words each have their own symbol; other words map
to the symbol of their suffix bucket, with an add-one smoothed probability within that bucket:

    P(word | state) = P(symbol | state) * P(word | symbol)

This keeps the HMM at a fixed size, while the full vocabulary remains a DataFrame. Its head (the
most frequent words) is broadcast, which removes all hot keys from the join for the other counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from shelfcast.llm.arrays import (
    byte_strings,
    iter_chunks,
    split_at_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from shelfcast.llm.hmm import HiddenMarkovModel
from shelfcast.llm.sharing import broadcast
from shelfcast.llm.words import Words
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.sources.scratch import materialize, temporary_tables

# Symbol ids are assigned in order: suffix buckets, the end token, then the frequent words.
SUFFIX_BUCKETS = 2048
END_SYMBOL = SUFFIX_BUCKETS
_SUFFIX_BYTES = 3
_TEXT_BYTES = 4 << 20
_SYMBOL_BYTES = 256 << 10


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    At most `broadcast_words` word counts are broadcast, and at most `symbol_words` of those words
    get their own symbol. Texts are split into segments of `piece_tokens` tokens for training only.
    """

    states: int = 8
    iterations: int = 5
    symbol_words: int = 4096
    broadcast_words: int = 400_000
    piece_tokens: int = 256
    seed: int = 1

    def __post_init__(self) -> None:
        if END_SYMBOL + self.symbol_words >= 2**16:
            raise ValueError(
                f"symbols have 16 bits, too few for {self.symbol_words} words"
            )


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head, most frequent first, and each suffix bucket's add-one denominator."""

    hashes: pd.Index
    counts: np.ndarray
    symbol_words: int
    ending_totals: np.ndarray

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index in the vocabulary head, or -1 if it is absent."""
        return self.hashes.get_indexer(hashes.view(np.int64))

    def symbols(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Return the symbol id of each word."""
        symbols = (END_SYMBOL + 1 + ranks).astype(np.uint16)
        fallback_idx = np.flatnonzero((ranks < 0) | (ranks >= self.symbol_words))
        symbols[fallback_idx] = _suffix_buckets(words, fallback_idx)
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds the 64-bit `hash` and `count` of each training word."""

    chain: HiddenMarkovModel
    lexicon: Broadcast
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score` and `score` for each row.

        `score` is the exact log10 probability of the full, untruncated text, and `unigram_score` is
        an add-one smoothed unigram baseline. `n_known` counts the tokens seen in training. A null
        or empty text has only the end token. Duplicate rows each produce a row, with the id
        unchanged, and other columns are ignored. Empty input returns no rows.
        """
        scores = docs.select(
            "doc_id", _partial_scores(self.chain, self.lexicon).alias("part")
        )
        scores = scores.select(
            "doc_id", "part.*", monotonically_increasing_id().alias("row")
        )
        scores = materialize(scores, "partial-scores")
        rare_words = scores.select("row", explode("rare_words").alias("hash"))
        rare_stats = lookup(rare_words, self.vocabulary, ["hash"], "inner").groupBy(
            "row"
        )
        rare_stats = rare_stats.agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        scores = join_reduced(scores, rare_stats, "row", "left").fillna(
            0, ["n_rare", "rare_logs"]
        )
        numerators = col("head_logs") + col("rare_logs") + log10(lit(self.n_texts + 1))
        denominators = col("n_tokens") * log10(lit(self.n_tokens + self.n_distinct + 1))
        return scores.select(
            "doc_id",
            "n_tokens",
            (col("n_head") + col("n_rare") + min(self.n_texts, 1)).alias("n_known"),
            (numerators - denominators).alias("unigram_score"),
            (col("head_score") + col("rare_logs")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the `text` of all rows, including duplicates. Empty input gives a uniform model."""
    spark = docs.sparkSession
    texts = docs.select("text")
    n_texts = texts.count()
    counts = texts.mapInArrow(_word_counts, "hash long, ending int, count long")
    vocabulary = counts.groupBy("hash", "ending").agg(F.sum("count").alias("count"))
    vocabulary = materialize(vocabulary, "vocabulary")

    # Count total and distinct words per suffix bucket, then subtract words with their own symbol.
    suffix_counts = np.zeros((SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *totals in (
        vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        suffix_counts[bucket] = totals
    n_words, n_distinct = suffix_counts.sum(axis=0).tolist()
    top_words = _most_frequent_words(vocabulary, settings.broadcast_words)
    symbol_words = top_words[: settings.symbol_words]
    np.subtract.at(
        suffix_counts,
        symbol_words["ending"],
        np.c_[symbol_words["count"], np.ones(len(symbol_words), np.int64)],
    )
    hashes = pd.Index(top_words["hash"])
    suffix_totals = suffix_counts.sum(axis=1) + 1
    lexicon_bc = broadcast(
        spark,
        Lexicon(
            hashes, top_words["count"].to_numpy(), len(symbol_words), suffix_totals
        ),
    )

    frequencies = np.concatenate(
        [suffix_counts[:, 0], [n_texts], symbol_words["count"]]
    )
    hmm = HiddenMarkovModel.initial(settings.states, frequencies, settings.seed)
    with temporary_tables(spark) as materialize_fn:
        sequences = materialize_fn(
            texts.select(_encode_text(lexicon_bc).alias("symbols")), "symbols"
        )
        for _ in range(settings.iterations):
            hmm = hmm.reestimated(
                _expected_counts(sequences, hmm, settings.piece_tokens)
            )
    return LanguageModel(
        hmm,
        lexicon_bc,
        vocabulary,
        n_texts,
        n_words + n_texts,
        n_distinct + min(n_texts, 1),
    )


def _suffix_buckets(words: Words, indices: np.ndarray) -> np.ndarray:
    return (words.endings(_SUFFIX_BYTES, indices) % SUFFIX_BUCKETS).astype(np.int32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(Words, iter_chunks(batch["text"], _TEXT_BYTES)):
            codes, hashes = pd.factorize(words.hashes().view(np.int64))
            example_idx = np.empty(len(hashes), np.int64)
            example_idx[codes] = np.arange(len(codes))
            buckets = _suffix_buckets(words, example_idx)
            yield pa.record_batch(
                {"hash": hashes, "ending": buckets, "count": np.bincount(codes)}
            )


def _most_frequent_words(vocabulary: DataFrame, max_words: int) -> pd.DataFrame:
    """Return all words above the lowest count threshold that keeps at most `max_words` words."""
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words"))
    histogram = (
        histogram.orderBy(desc("count")).limit(max_words + 1).toArrow().to_pandas()
    )
    threshold = max(
        histogram["count"][histogram["words"].cumsum() > max_words], default=0
    )
    top_words = vocabulary.where(col("count") > threshold).toArrow()
    return top_words.sort_by(
        [("count", "descending"), ("hash", "ascending")]
    ).to_pandas()


def _encode_text(lexicon_bc: Broadcast) -> Column:
    """Encode `text` as a binary sequence of two-byte symbol ids."""

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in map(Words, iter_chunks(texts, _TEXT_BYTES)):
                symbols = lexicon_bc.value.symbols(
                    words, lexicon_bc.value.ranks(words.hashes())
                )
                symbols = np.insert(symbols, words.bounds[1:], END_SYMBOL)
                yield split_at_offsets(
                    symbols, 2 * lengths_to_offsets(words.counts + 1)
                ).cast(pa.binary())

    return encode("text")


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    """Run one E-step, accumulating counts per partition and then summing them per parameter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hmm.size)
        for batch in batches:
            for values in map(
                byte_strings, iter_chunks(batch["symbols"], _SYMBOL_BYTES)
            ):
                lengths = np.array([len(value) // 2 for value in values])
                n_segments = -(-lengths // segment_tokens)
                remaining = np.repeat(
                    lengths, n_segments
                ) - segment_tokens * concat_ranges(0, n_segments)
                symbols = np.frombuffer(b"".join(values), np.uint16)
                counts += hmm.expected_counts(
                    symbols, np.minimum(remaining, segment_tokens)
                )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"parameter": nonzero_idx, "count": counts[nonzero_idx]})

    partial_counts = sequences.mapInArrow(
        count_partition, "parameter long, count double"
    )
    totals = (
        partial_counts.groupBy("parameter").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["parameter"].to_numpy(), totals["count"].to_numpy(), hmm.size
    )


def _partial_scores(hmm: HiddenMarkovModel, lexicon_bc: Broadcast) -> Column:
    """Compute the score terms that need only the lexicon, and list the words still to look up."""

    def score_chunk(words: Words, lexicon: Lexicon) -> pa.Array:
        hashes = words.hashes().view(np.int64)
        ranks = lexicon.ranks(hashes)
        symbols = lexicon.symbols(words, ranks)
        log_counts = np.zeros(len(words))
        log_counts[ranks >= 0] = np.log10(lexicon.counts[ranks[ranks >= 0]] + 1)
        word_log_probs = log_counts - np.log10(lexicon.ending_totals).take(
            symbols, mode="clip"
        )
        word_scores = segment_sums(
            np.where(symbols < SUFFIX_BUCKETS, word_log_probs, 0), words.counts
        )
        n_tokens = words.counts + 1
        n_head = segment_sums(ranks >= 0, words.counts)
        symbol_scores = hmm.log10_likelihoods(
            np.insert(symbols, words.bounds[1:], END_SYMBOL), n_tokens
        )
        return to_struct_array(
            n_tokens=n_tokens,
            n_head=n_head,
            head_logs=segment_sums(log_counts, words.counts),
            head_score=symbol_scores + word_scores,
            rare_words=to_list_array(hashes[ranks < 0], words.counts - n_head),
        )

    @arrow_udf(
        "n_tokens long, n_head long, head_logs double, head_score double, rare_words array<long>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in map(Words, iter_chunks(texts, _TEXT_BYTES)):
                yield score_chunk(words, lexicon_bc.value)

    return score_batches("text")
