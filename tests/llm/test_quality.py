"""Tests for the quality rules and the weakly supervised classifier. The low-quality texts here are synthetic."""

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.llm.kernels.concentration import Concentration, chi_squared_quantile
from tallymill.llm.quality_classifier import (
    fit_label_model,
    fit_quality_classifier,
    make_labeller,
)
from tallymill.llm.quality_rules import drop_outliers, evaluate_documents
from tallymill.llm.queries import quality_rules, quality_scores
from tallymill.llm.robust import fit_robust_estimates
from tallymill.runtime import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.samples import make_df
from tests.support import assert_same_rows, collect_rows, get_sample_tables_path

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    doc_words = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = collections.Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        doc_words
    ) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def load_quality_labels():
    return {row["doc_id"]: bool(row["quality"]) for row in load_sample_rows("labels")}


def collect_estimates(spark, groups, **options):
    rows = [
        (name, vector) for name, points in groups.items() for vector in points.tolist()
    ]
    points_df = materialize(make_df(spark, rows, "group string, vector array<double>"))
    return {
        row.group: row
        for row in fit_robust_estimates(points_df, [0.01, 0.01], **options).collect()
    }


def test_rules_match_reference_and_labels_on_sample_documents(spark):
    results = quality_rules(spark, get_sample_tables_path("sf0.01")).collect()
    labels = load_quality_labels()
    expected = [
        reference_counts(row["doc_id"], row["text"])
        for row in load_sample_rows("documents")
    ]
    assert_same_rows(
        [tuple(row[name] for name in COUNT_COLUMNS) for row in results], expected
    )
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id]]) > 0.99
    assert np.mean([row.kept for row in eval_rows if not labels[row.doc_id]]) < 0.1


def test_rules_handle_edge_cases(spark):
    rows = [(*row, None, None) for row in make_edge_case_docs()] + [
        (99, generate_text(60, 1).upper(), "alone", None)
    ]
    results = collect_rows(
        evaluate_documents(
            with_conflicting_columns(make_corpus_df(spark, rows))
        ).select(*COUNT_COLUMNS, "kept")
    )
    expected = [reference_counts(doc_id, text or "") for doc_id, text, *_ in rows]
    assert_same_rows(results, [(*counts, not counts[-1]) for counts in expected])


def test_detects_outliers_per_source(spark, tiny_limits):
    def make_text(doc_id):
        is_table = doc_id % 5 == 0 if doc_id < 40 else doc_id % 5 != 0
        return generate_text(120, doc_id).replace(" ", "| " if is_table else " ")

    rows = [
        (doc_id, make_text(doc_id), "en", "essays" if doc_id < 40 else "tables")
        for doc_id in range(80)
    ]
    filtered_df = drop_outliers(with_conflicting_columns(make_corpus_df(spark, rows)))
    assert_same_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(80) if doc_id % 5]
    )
    assert_conflicting_columns_unchanged(filtered_df)


def test_rejects_mostly_duplicate_lines_but_allows_occasional_repeats(spark):
    # Synthetic repetition: 80%, 75% and 25% of the lines are duplicates in documents 40, 41 and 42.
    def make_text(doc_id, *extra_lines):
        return "\n".join(
            [generate_text(60, doc_id), generate_text(60, doc_id + 100), *extra_lines]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(40)]
    rows += [
        (40, make_text(40, *["the solven tuko"] * 13)),
        (41, make_text(41, *["solven"] * 10)),
    ]
    rows += [(42, make_text(42, *[generate_text(10, 200)] * 2))]
    result_df = evaluate_documents(make_corpus_df(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        result_df, [(doc_id, False, doc_id not in (40, 41)) for doc_id in range(43)]
    )


def test_robust_estimate_tolerates_20_percent_outliers_and_is_independent_of_block_size(
    spark,
):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 2_400)
    groups = {
        "hot": np.vstack((inliers, rng.normal([6, -8], 0.3, (600, 2)))),
        "equal": np.ones((700, 2)),
    }
    single_block, multi_block = (
        collect_estimates(spark, groups, block_rows=block_rows)
        for block_rows in (10_000, 250)
    )
    assert single_block == multi_block
    assert single_block["hot"].center == pytest.approx([1, -2], abs=0.1)
    whitening = np.reshape(single_block["hot"].whitening, (2, 2))
    covariance = np.linalg.inv(whitening.T @ whitening)
    assert covariance[0, 1] / np.sqrt(
        covariance[0, 0] * covariance[1, 1]
    ) == pytest.approx(0.8, abs=0.05)


def test_robust_estimate_finds_minimum_covariance_determinant(spark):
    inliers = [[0, 0], [1, 1], [2, 1], [1, 2], [3, 3], [2, 3], [3, 2], [0, 1], [4, 4]]
    points = np.array([*inliers, [9, -7], [8, -8], [-9, 9]], float)
    inflation = Concentration.of(0.75, [0.01, 0.01]).inflation
    covariances = (
        np.cov(np.transpose(subset), bias=True)
        for subset in itertools.combinations(points, 9)
    )
    min_log_determinant = min(
        np.linalg.slogdet(inflation * covariance + 1e-4 * np.eye(2))[1]
        for covariance in covariances
    )
    assert collect_estimates(spark, {"few": points})[
        "few"
    ].log_determinant == pytest.approx(min_log_determinant)


def test_chi_squared_quantiles_match_published_values():
    assert [
        chi_squared_quantile(0.95, 1),
        chi_squared_quantile(0.999, 7),
    ] == pytest.approx([3.841, 24.322], abs=1e-3)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.8, 0.65, 0.6, 0.3])
    labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    model = fit_label_model(
        list("abcde"), *np.unique(votes, axis=0, return_counts=True)
    )
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == (labels > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (labels > 0))
        > majority_accuracy + 0.05
    )


def test_classifier_agrees_with_unseen_labels(spark):
    predictions = dict(
        collect_rows(
            quality_scores(spark, get_sample_tables_path("sf0.01")).select(
                "doc_id", "kept"
            )
        )
    )
    labels = load_quality_labels()
    assert np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id]]) > 0.98
    assert (
        np.mean([predictions[doc_id] for doc_id in labels if not labels[doc_id]]) < 0.1
    )


def test_classifier_scores_texts_when_all_labellers_abstain(spark):
    def make_text(doc_id):
        return generate_text(40, doc_id) + " cheap pills" * 5 * (doc_id % 2)

    rows = [
        (
            doc_id,
            make_text(doc_id),
            "en",
            ["wiki", "spam"][doc_id % 2] if doc_id < 80 else None,
        )
        for doc_id in range(100)
    ]
    labellers = {
        "source": make_labeller(col("source") == "wiki", col("source") == "spam")
    }
    classifier = fit_quality_classifier(
        make_corpus_df(spark, rows), labellers, training_texts=60
    )
    scored_df = classifier.score(make_corpus_df(spark, rows[80:])).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        scored_df, [(doc_id, doc_id % 2 == 0) for doc_id in range(80, 100)]
    )


def test_classifier_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(make_corpus_df(spark, make_edge_case_docs()))
    scored_df = fit_quality_classifier(docs_df, training_words=1_000).score(docs_df)
    scores = collect_rows(scored_df.select("text", "quality_score"))
    assert len(scores) == len(make_edge_case_docs()) and len(set(scores)) == len(
        {text for text, _ in scores}
    )
    assert all(
        0 < score <= 1 if words(text or "") else score == 0 for text, score in scores
    )
    assert_conflicting_columns_unchanged(scored_df)


def test_handles_empty_input(spark):
    empty_df = make_corpus_df(spark, [])
    assert drop_outliers(empty_df).isEmpty()
    assert (
        fit_quality_classifier(empty_df)
        .score(make_corpus_df(spark, [(1, "text")]))
        .first()["quality_score"]
        == 0.5
    )
