"""Test held-out accuracy and calibration on synthetic languages that share most syllables."""

from collections import Counter

import numpy as np
import pytest

from martwright.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from martwright.llm.language import fit_language_model, count_ngrams, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import collect_sorted_tuples

SYLLABLES = {"aa": "ka ri to mu sel", "bb": "ka ri to mu öv", "cc": "ka ri to ан sel"}
LANGS = ["aa"] * 8 + ["bb", "cc"]


def generate_samples(start_seed, count, num_words):
    langs = [LANGS[n % len(LANGS)] for n in range(count)]
    return [
        generate_prose(start_seed + n, num_words, SYLLABLES[lang])
        for n, lang in enumerate(langs)
    ], langs


@pytest.fixture(scope="module")
def training(spark):
    texts, langs = generate_samples(0, 2000, 40)
    return create_documents_df(
        spark, [*texts, "unlabelled", None], langs=[*langs, None, "dd"]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_passages=600)


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    texts, langs = generate_samples(5000, 300, 30)
    predictions_df = identify_languages(
        with_colliding_columns(create_documents_df(spark, texts)), model
    )
    assert [
        lang for _, lang in collect_sorted_tuples(predictions_df, "doc_id", "lang_pred")
    ] == langs
    assert model.languages == list(SYLLABLES)


def test_ambiguous_text_gets_lower_score(model):
    _, (ambiguous, distinctive) = model.predict(
        [generate_prose(1, 30, "ka ri to"), generate_prose(1, 30, SYLLABLES["bb"])]
    )
    assert ambiguous < 0.9 < distinctive


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_language_text = generate_prose(1, 3000, SYLLABLES["bb"]) + generate_prose(
        2, 90_000, SYLLABLES["cc"]
    )
    docs = create_documents_df(spark, [mixed_language_text, *EDGE_CASE_TEXTS])
    mixed_row, *edge_case_rows = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert mixed_row[1] == "cc"
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, edge_case_rows, strict=True):
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )


def test_idf_uses_all_labelled_texts_and_fit_is_deterministic(training, model):
    frequencies = np.bincount(
        count_ngrams(generate_samples(0, 2000, 40)[0]).features, minlength=2**18
    )
    assert np.allclose(model.idf, 1 + np.log(2001 / (1 + frequencies)))
    refitted_model = fit_language_model(training.repartition(3), max_passages=600)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_counts_ngrams_per_text():
    texts = ["Abab", "", "b1É"]
    counts = count_ngrams(texts)
    for row, padded in enumerate([" abab ", "  ", " b é "]):
        ngrams = Counter(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values[counts.rows == row]) == sorted(ngrams.values())


def test_l1_penalty_drops_uninformative_features():
    rng = np.random.default_rng(1)
    classes = rng.integers(0, 3, 900)
    features = np.stack([classes, rng.integers(3, 200, 900)], axis=1).ravel()
    examples = SparseRows(900, np.arange(1800) // 2, features, np.ones(1800))
    weights = Ftrl(l1=2).fit(examples, classes, (200, 3))
    assert (examples.dot(weights).argmax(axis=1) == classes).all() and not weights[
        3:
    ].any()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 6, (4000, 3))
    classes = (softmax(logits / 3).cumsum(axis=1) < rng.random((4000, 1))).sum(axis=1)
    assert fit_temperature(logits, classes) == pytest.approx(3, rel=0.1)
