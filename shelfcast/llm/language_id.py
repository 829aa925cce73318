"""Language identification for whole texts and for spans within mixed-language texts.

Each word's script restricts its candidates to the languages that use that script. Candidates are
scored on the word's character n-grams, using frequencies from all labelled documents. Viterbi
decoding then finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, struct

from shelfcast.errors import InputError
from shelfcast.llm.arrays import (
    TimeMajorLayout,
    iter_chunks,
    to_list_array,
    segment_ids,
    to_struct_array,
    segment_sums,
)
from shelfcast.llm.scripts import (
    BUCKET_BITS,
    N_SCRIPTS,
    NGRAM_ORDERS,
    Alphabet,
    ScriptWords,
    build_alphabet,
)
from shelfcast.llm.sharing import broadcast

UNDETERMINED = "und"
# In nats, like the scores. A word's penalty against a candidate is capped at `WORD_EVIDENCE`, so it
# takes several consecutive foreign words to outweigh the cost of switching and switching back.
SWITCH_PENALTY = 20.0
WORD_EVIDENCE = 10.0
# Minimum fraction of a language's letters in a script for the language to count as using it.
SCRIPT_SHARE = 0.02
# Limits the model size, which is 1 MB per language.
MAX_LANGUAGES = 256
_UNSEEN_FREQUENCY = 1e-7
_EXCLUDED = -1e4
_BUCKETS = 1 << BUCKET_BITS
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram log frequencies and script usage per language, most frequent language first."""

    languages: list[str]
    log_frequencies: np.ndarray
    uses_script: np.ndarray
    alphabet: Alphabet


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit profiles on the full `text` of every row with a non-null `lang`, including duplicates."""
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row["lang"] for row in language_counts.head(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    alphabet = build_alphabet()
    alphabet_bc = broadcast(docs.sparkSession, alphabet)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                chunks = iter_chunks(texts, _CHUNK_BYTES)
                counts = sum(
                    _feature_counts(ScriptWords(chunk, alphabet_bc.value))
                    for chunk in chunks
                )
                nonzero_idx = np.flatnonzero(counts)
                flat_idx = languages.index(language) * len(counts) + nonzero_idx
                yield pa.record_batch({"cell": flat_idx, "count": counts[nonzero_idx]})

    partial_counts = labelled.mapInArrow(count_features, "cell long, count double")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    count_matrix = np.zeros((len(languages), _BUCKETS + N_SCRIPTS), np.float32)
    count_matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in np.hsplit(count_matrix, [_BUCKETS])
    )
    return LanguageProfiles(
        languages,
        np.log(ngram_freqs + _UNSEEN_FREQUENCY),
        script_freqs >= SCRIPT_SHARE,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row.

    Each span has a `start`, an exclusive `end` and a `lang`. `lang_pred` is the language assigned
    the most letters, with ties going to the more frequent language. `score` is its fraction of the
    letters times its posterior on those words. Letters in a script that no language uses count
    towards no language, so a text with only such letters gets the most frequent one and score 0.

    Only `text` is used, and it is never truncated. The result is `und` with score 0 and no spans if
    the text is null, empty or has no letters, or if `profiles` has no languages. Duplicate rows
    each produce a row, with the id unchanged. Empty input returns no rows.
    """
    prediction = _predict_language(docs, profiles, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows predicted to be in a `wanted` language with a score of at least `min_score`.

    `wanted` defaults to all known languages, and all columns are preserved. If `profiles` has no
    languages, no prediction is possible and every row is kept.
    """
    if not profiles.languages:
        return docs
    prediction = _predict_language(docs, profiles, SWITCH_PENALTY)
    is_wanted = prediction.lang_pred.isin(
        list(profiles.languages if wanted is None else wanted)
    )
    return docs.filter(is_wanted & (prediction.score >= min_score))


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels maximising each sequence's total [label, item] score minus switch penalties."""
    layout = TimeMajorLayout(lengths)
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores.take(layout.arrange(np.arange(scores.shape[1])), axis=1)
    path_scores[:, layout.first] -= path_scores[:, layout.first].max(axis=0)
    for prev, curr in layout.steps():
        step_scores = path_scores[:, curr]
        step_scores += np.maximum(path_scores[:, prev], -switch_penalty)
        step_scores -= np.maximum.reduce(step_scores)
    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    item_idx = np.arange(path_scores.shape[1])
    for prev, curr in layout.steps(backwards=True):
        np.copyto(
            labels[prev], labels[curr], where=keeps_label[labels[curr], item_idx[prev]]
        )
    return labels[layout.places]


def _feature_counts(words: ScriptWords) -> np.ndarray:
    """Return the count per n-gram bucket, followed by the letter count per script."""
    word_counts = np.bincount(words.codes)
    weights = np.repeat(word_counts, words.sizes)
    ngram_counts = sum(
        np.bincount(buckets, weights, _BUCKETS) for buckets in words.ngrams()
    )
    script_counts = np.bincount(words.scripts, word_counts * words.letters, N_SCRIPTS)
    return np.concatenate([[0.0], ngram_counts[1:], script_counts])


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float
) -> Column:
    schema = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"
    if not profiles.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(f"struct<{schema}>")
    profiles_bc = broadcast(docs.sparkSession, profiles)
    # A chunk holds one score per word and language, so use smaller chunks for more languages.
    chunk_bytes = _CHUNK_BYTES // max(1, len(profiles.languages) // 4)

    @arrow_udf(schema)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, chunk_bytes):
                yield _label_texts(texts, profiles_bc.value, switch_penalty)

    return predict("text")


def _word_scores(words: ScriptWords, profiles: LanguageProfiles) -> np.ndarray:
    """Return [language, distinct word] scores relative to the best candidate, or all 0 if none."""
    log_probs = sum(
        profiles.log_frequencies.take(buckets, axis=1) for buckets in words.ngrams()
    )
    # Average over n-gram orders, since every letter contributes to an n-gram of each order.
    scores = segment_sums(log_probs - log_probs.max(axis=0), words.sizes) / NGRAM_ORDERS
    is_candidate = profiles.uses_script[:, words.scripts]
    best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -WORD_EVIDENCE), _EXCLUDED
    )
    return scores * is_candidate.any(axis=0)


def _label_texts(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> pa.Array:
    words = ScriptWords(texts, profiles.alphabet)
    scores = _word_scores(words, profiles).take(words.codes, axis=1)
    labels = viterbi(scores, words.counts, switch_penalty)
    n_languages = len(profiles.languages)
    text_idx = segment_ids(words.counts)
    text_label_keys = text_idx * n_languages + labels

    n_letters = segment_sums(words.letters[words.codes], words.counts)
    known_letters = (words.letters * profiles.uses_script.any(axis=0)[words.scripts])[
        words.codes
    ]
    letters_by_label = np.bincount(
        text_label_keys, known_letters, len(texts) * n_languages
    )
    letters_by_label = letters_by_label.reshape(len(texts), n_languages)
    top_labels = letters_by_label.argmax(axis=1)
    logits = segment_sums(
        scores * (labels == top_labels[text_idx]), words.counts
    ).astype(np.float64)
    odds = np.exp(logits - logits.max(axis=0))
    posteriors = odds[top_labels, np.arange(len(texts))] / odds.sum(axis=0)

    run_bounds = np.flatnonzero(np.diff(text_label_keys, prepend=-1, append=-1))
    has_letters = n_letters[text_idx[run_bounds[:-1]]] > 0
    first_words = run_bounds[:-1][has_letters]
    last_words = run_bounds[1:][has_letters] - 1
    label_names = pa.array([*profiles.languages, UNDETERMINED])
    starts, ends = words.spans(first_words, last_words).astype(np.int32)
    spans = to_struct_array(
        start=starts, end=ends, lang=label_names.take(labels[first_words])
    )
    return to_struct_array(
        lang_pred=label_names.take(np.where(n_letters > 0, top_labels, n_languages)),
        score=posteriors * letters_by_label.max(axis=1) / np.maximum(n_letters, 1),
        spans=to_list_array(
            spans, np.bincount(text_idx[first_words], minlength=len(texts))
        ),
    )
