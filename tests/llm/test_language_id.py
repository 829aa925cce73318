"""Tests for language identification on held-out documents and synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from shelfcast import InputError
from shelfcast.llm import queries
from shelfcast.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    filter_by_language,
    viterbi,
)
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_columns_pass_through,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import to_pandas, physical_plan

SYLLABLES = {
    "soft": "la le mi na no ré su".split(),
    "hard": "kra tz sch ung ock üb".split(),
    "east": "жи да ну ко ля".split(),
}


def generate_language_text(language, n_words, seed="unseen"):
    return generate_text(seed, n_words, SYLLABLES[language])


def make_labelled_texts(spark, rows):
    return small_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_language_text(language, 2000, "training"))
        for language in SYLLABLES
    ]
    rows += [("soft", None), ("soft", ""), (None, "kra tz " * 9000)]
    return fit_language_profiles(make_labelled_texts(spark, rows))


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(1).normal(size=(3, 19))
    lengths = np.array([6, 0, 1, 7, 5])
    expected = []
    for sequence_scores in np.hsplit(scores, np.cumsum(lengths)[:-1]):
        paths = product(range(3), repeat=sequence_scores.shape[1])
        path_scores = {
            path: sum(sequence_scores[label, i] for i, label in enumerate(path))
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in paths
        }
        expected += max(path_scores, key=path_scores.get)
    assert list(viterbi(scores, lengths, 0.8)) == expected


def test_segments_mixed_language_text_and_ignores_isolated_foreign_word(
    spark, profiles
):
    soft_text = generate_language_text("soft", 60)
    hard_text = generate_language_text("hard", 12)
    east_text = generate_language_text("east", 1)
    texts = {
        1: f"😀 {soft_text}. {hard_text.upper()}{east_text}!",
        2: f"{soft_text} kratzung {soft_text}",
    }
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts), profiles)
    )
    spans = [(texts[1][start:end], lang) for start, end, lang in predictions[1].spans]
    assert spans == [
        (soft_text, "soft"),
        (hard_text.upper(), "hard"),
        (east_text, "east"),
    ]
    letter_fraction = sum(map(str.isalpha, soft_text)) / sum(map(str.isalpha, texts[1]))
    assert predictions[1][1:3] == ("soft", pytest.approx(letter_fraction))
    assert predictions[2][1:] == (
        "soft",
        pytest.approx(1),
        [(0, len(texts[2]), "soft")],
    )


def test_handles_null_non_alphabetic_unknown_script_duplicate_and_long_texts(
    spark, profiles
):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ?! 😀 \u0301"),
        (3, "套装"),
        *[(4, "да")] * 2,
    ]
    rows.append(
        (
            5,
            f"{generate_language_text('soft', 100)} {generate_language_text('hard', 50_000)}",
        )
    )
    predictions = (
        identify_languages(make_documents(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0, [])] * 3
    assert [row[1:3] for row in predictions[3:6]] == [
        ("soft", 0),
        ("east", 1),
        ("east", 1),
    ]
    assert predictions[6].lang_pred == "hard"
    assert [span.lang for span in predictions[6].spans] == ["soft", "hard"]


def test_handles_batches_without_words_and_empty_tables(spark, profiles):
    assert (
        identify_languages(make_documents(spark, {1: None}), profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), profiles).count() == 0
    empty_profiles = fit_language_profiles(make_labelled_texts(spark, []))
    docs_df = make_documents(spark, {1: "la"})
    assert identify_languages(docs_df, empty_profiles).first() == (1, "und", 0, [])
    assert filter_by_language(docs_df, empty_profiles).count() == 1


def test_breaks_ties_by_language_frequency(spark):
    tied_profiles = fit_language_profiles(
        make_labelled_texts(spark, [("a", "same"), ("b", "same"), ("b", "same")])
    )
    assert identify_languages(
        make_documents(spark, {1: "same"}), tied_profiles
    ).first()[1:3] == ("b", 0.5)


def test_filter_keeps_confident_predictions_in_requested_languages(spark, profiles):
    docs_df = make_documents(
        spark,
        {
            1: generate_language_text("soft", 9),
            2: generate_language_text("hard", 9),
            3: "套装",
            4: None,
        },
    )
    filtered_df = filter_by_language(docs_df, profiles)
    assert sorted(collect_by_id(filtered_df)) == [1, 2]
    assert_columns_pass_through(filtered_df, docs_df)
    assert physical_plan(filtered_df).count("prediction(") == 1
    assert sorted(
        collect_by_id(filter_by_language(docs_df, profiles, wanted=["hard"]))
    ) == [2]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(InputError, match="more than 256"):
        fit_language_profiles(spark.range(300).selectExpr("id AS lang", "'a' AS text"))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = to_pandas(queries.predicted_languages(spark, medium_dir), "doc_id")
    labels = to_pandas(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    ).lang
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == labels)[predictions.held_out].mean() > 0.97
    assert predictions.score.between(0, 1).all()
