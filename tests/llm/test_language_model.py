"""Tests for the hidden Markov model, using brute-force path enumeration and held-out texts."""

import math
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.hmm import HiddenMarkovModel
from shelfcast.llm.language_model import ModelSettings, fit_language_model
from shelfcast.llm.specification import load_specification_sql
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows

SEQUENCES = [[0, 2, 1, 1], [3], [2, 0, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])
SMALL_MODEL_SETTINGS = ModelSettings(states=3, iterations=2, symbol_words=5)


@pytest.fixture
def chain():
    sample_dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3),
    )


def compute_path_probabilities(chain, sequence):
    return {
        path: chain.start[path[0]]
        * math.prod(chain.moves[transition] for transition in pairwise(path))
        * chain.emissions[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_brute_force(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_match_brute_force(chain):
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(chain, sequence)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            start_counts[path[0]] += posterior
            for transition in pairwise(path):
                transition_counts[transition] += posterior
            np.add.at(emission_counts, (path, sequence), posterior)
    expected = np.concatenate([start_counts, *transition_counts, *emission_counts])
    assert chain.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_each_em_iteration_increases_likelihood(chain):
    symbols = np.tile(SYMBOLS, 500)
    lengths = np.tile(LENGTHS, 500)
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(chain.log10_likelihoods(symbols, lengths).sum())
        chain = chain.reestimated(chain.expected_counts(symbols, lengths))
    assert all(before < after for before, after in pairwise(log_likelihoods))


def test_unigram_baseline_matches_sql_and_hmm_outperforms_it_on_held_out_texts(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir).toArrow()
    expected = run_corpus_sql(medium_dir, load_specification_sql("unigram_scores"))
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_scores_are_independent_of_partitioning_and_broadcast_limit(spark):
    train_df = make_documents(spark, {n: generate_text(n, 300) for n in range(12)})
    eval_df = make_documents(spark, {n: generate_text(n, 100) for n in range(10, 14)})
    broadcast_model = fit_language_model(train_df.coalesce(1), SMALL_MODEL_SETTINGS)
    join_model = fit_language_model(
        train_df.repartition(5), replace(SMALL_MODEL_SETTINGS, broadcast_words=20)
    )
    assert (
        len(join_model.lexicon.value.counts)
        <= 20
        < len(broadcast_model.lexicon.value.counts)
    )
    assert_same_rows(join_model.score(eval_df), broadcast_model.score(eval_df))


def test_handles_null_empty_duplicate_and_long_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "A c"), (2, None), (3, "")]
    model = fit_language_model(make_documents(spark, rows), SMALL_MODEL_SETTINGS)
    assert (model.n_tokens, model.n_distinct) == (11, 4)
    scored_df = model.score(make_documents(spark, [*rows, (4, "a new " * 40_000)]))
    (
        null_id_row,
        original_row,
        duplicate_row,
        null_text_row,
        empty_text_row,
        long_text_row,
    ) = scored_df.orderBy("doc_id").collect()
    assert original_row == duplicate_row
    assert null_id_row[1:4] == (3, 3, pytest.approx(math.log10(4 * 2 * 6 / 16**3)))
    assert null_text_row[1:] == empty_text_row[1:]
    assert null_text_row[1:4] == (1, 1, pytest.approx(math.log10(6 / 16)))
    assert (long_text_row.n_tokens, long_text_row.n_known) == (80_001, 40_001)
    assert -1e6 < long_text_row.score < -1e4


def test_empty_corpus_yields_uniform_model_and_no_scored_rows(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df, SMALL_MODEL_SETTINGS)
    assert model.score(empty_df).count() == 0
    row = collect_by_id(model.score(make_documents(spark, {1: "a b"})))[1]
    assert row[1:] == (
        3,
        0,
        0,
        pytest.approx(-3 * math.log10(model.chain.emissions.shape[1])),
    )
