"""Tests for language identification, using held-out documents and a reference kernel implementation."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.kernels.spectrum import Landmarks, build_ngram_presence
from tallymill.llm.languages import fit_language_model
from tallymill.llm.queries import language_id
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, get_sample_tables_path

# Synthetic training texts mapped to their language labels.
TRAINING_EXAMPLES = {
    "The cat sleeps there.": "en",
    "What is the weather?": "en",
    "Кошка спит там.": "ru",
    "Какая там погода?": "ru",
    "Η γάτα κοιμάται.": "el",
}


def reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        } - {" "}

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, right_texts)
            ]
            for a in map(extract_ngrams, left_texts)
        ]
    )


def make_training_df(spark):
    rows = [(1, text, lang, None) for text, lang in TRAINING_EXAMPLES.items()]
    invalid_rows = [
        (2, None, "xx", None),
        (3, "123", "yy", None),
        (4, "abc", None, None),
    ]
    return with_conflicting_columns(
        make_corpus_df(spark, [*rows, rows[0], *invalid_rows])
    )


def test_held_out_accuracy_on_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    predictions = language_id(spark, get_sample_tables_path("sf0.01")).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["the the the", "A  weather-cat, 7 ТАМ", "q"]
    kernel = Landmarks(build_ngram_presence(pa.array(list(TRAINING_EXAMPLES)))).kernel(
        build_ngram_presence(pa.array(texts))
    )
    assert kernel == pytest.approx(reference_kernel(texts, TRAINING_EXAMPLES))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    texts = ["the weather there", "там кошка", "γάτα"]
    model = fit_language_model(make_training_df(spark), ridge=0.3)
    assert model.languages == ["el", "en", "ru"]
    targets = np.array(
        [
            [label == lang for lang in model.languages]
            for label in TRAINING_EXAMPLES.values()
        ],
        float,
    )
    expected_scores = reference_kernel(texts, TRAINING_EXAMPLES) @ np.linalg.solve(
        reference_kernel(TRAINING_EXAMPLES, TRAINING_EXAMPLES) + 0.3 * np.eye(5),
        targets,
    )
    predicted_langs, scores = zip(
        *collect_rows(
            model.predict(make_corpus_df(spark, list(enumerate(texts)))).select(
                "lang_pred", "score"
            )
        )
    )
    assert predicted_langs == ("en", "ru", "el") and scores == pytest.approx(
        expected_scores.max(axis=1), abs=1e-5
    )


def test_predict_handles_edge_cases(spark):
    predictions_df = fit_language_model(make_training_df(spark)).predict(
        with_conflicting_columns(
            make_corpus_df(spark, [*make_edge_case_docs(), (9, "1 + 2 😀")])
        )
    )
    predictions = collect_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(predictions) == len(make_edge_case_docs()) + 1
    for text, lang, score in predictions:
        assert (
            lang in TRAINING_EXAMPLES.values()
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
    assert_conflicting_columns_unchanged(predictions_df)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_corpus_df(spark, []))
    assert (
        model.predict(make_corpus_df(spark, [(1, "text")])).first()["lang_pred"]
        == "und"
    )
    assert model.predict(make_corpus_df(spark, [])).isEmpty()
