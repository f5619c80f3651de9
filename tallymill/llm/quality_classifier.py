"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labellers vote on each document or abstain. Expectation-maximisation estimates their
accuracies from their agreements and disagreements across the corpus. The resulting posterior
probabilities serve as soft labels for a logistic regression on hashed words and word shapes, which
can also score documents on which every labeller abstains.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    lit,
    signum,
    sqrt,
    when,
    xxhash64,
)

from tallymill.llm.kernels.linear import (
    FEATURES_TYPE,
    fit_logistic,
    hashed_features,
    sigmoid,
    compute_margins,
)
from tallymill.llm.measures import safe_ratio, with_measures
from tallymill.llm.texts import (
    prepare_arrow_batches,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)
from tallymill.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
# Limits the distinct vote patterns collected to the driver to 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12
# Maximum distinct texts and total words in the scorer's seeded training sample.
MAX_TRAINING_TEXTS = 10_000
MAX_TRAINING_WORDS = 8_000_000

# Prior accuracy of each labeller, and the prior's strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        probabilities = np.array([self.good_share, *self.accuracies.values()])
        log_odds = np.log(probabilities / (1 - probabilities))
        return sigmoid(log_odds[0] + votes @ log_odds[1:])


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the logistic regression weights trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` in [0, 1] and a ``kept`` flag for scores at or above the threshold.

        Null texts and texts with no words score 0. Each row is scored independently on its full
        text. Existing columns with these names are replaced; all others are preserved.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = hashed_features(texts)
            scores = sigmoid(compute_margins(features, self.weights)) * (
                features.value_lengths().to_numpy() > 0
            )
            return pa.StructArray.from_arrays(
                [scores, scores >= threshold], ["quality_score", "kept"]
            )

        score_udf = make_text_udf(score_batch, "quality_score double, kept boolean")
        return with_struct_fields(
            prepare_arrow_batches(docs), score_udf(sanitize_text())
        )


def make_labeller(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a labeller that votes BAD if ``bad`` is true, else GOOD if ``good`` is true, and otherwise abstains."""
    always_false = lit(False)
    return when(always_false if bad is None else bad, BAD).when(
        always_false if good is None else good, GOOD
    )


def default_labellers() -> dict[str, Column]:
    """Return overlapping heuristics that label prose and low-quality text using the ``with_measures`` columns."""
    letter_ratio = safe_ratio("n_letters", "word_chars")
    capital_ratio = safe_ratio("n_capitals", "n_letters")
    repeat_ratio = safe_ratio("n_repeat_words", "n_words")
    distinct_ratio = safe_ratio("n_distinct_words", "n_words")
    sentence_ratio = safe_ratio("n_sentences", "n_words")
    short_word_ratio = safe_ratio("n_short_words", "n_words")
    is_long = col("n_words") >= 30
    has_small_vocab = col("n_distinct_words") < sqrt("n_words") * 1.5
    return {
        "symbols": make_labeller(bad=safe_ratio("n_symbols", "n_words") > 0.1),
        "letters": make_labeller(
            good=(letter_ratio > 0.92) & (repeat_ratio < 0.3), bad=letter_ratio < 0.8
        ),
        "capitals": make_labeller(bad=(capital_ratio > 0.4) & (col("n_letters") > 10)),
        "repeated_phrases": make_labeller(bad=repeat_ratio > 0.6),
        "repeated_lines": make_labeller(
            bad=(safe_ratio("n_dup_lines", "n_lines") > 0.5) & (repeat_ratio > 0.5)
        ),
        "vocabulary": make_labeller(bad=is_long & has_small_vocab),
        "word_length": make_labeller(
            bad=is_long & ~safe_ratio("word_chars", "n_words").between(3, 10)
        ),
        "sentences": make_labeller(
            good=sentence_ratio.between(0.03, 0.3)
            & (letter_ratio > 0.9)
            & (distinct_ratio > 0.2),
            bad=is_long & ~sentence_ratio.between(0.005, 0.5),
        ),
        "function_words": make_labeller(
            good=short_word_ratio.between(0.15, 0.6) & ~has_small_vocab,
            bad=is_long & (short_word_ratio < 0.08),
        ),
    }


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    training_texts: int = MAX_TRAINING_TEXTS,
    training_words: int = MAX_TRAINING_WORDS,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the label model on all rows, and the scorer on a bounded sample of texts with at least one vote.

    A labeller is a column expression over the document's columns and measures: positive is good,
    negative is bad, and 0 or null abstains. Texts with no words are excluded. Duplicate texts count
    separately in the label model but are deduplicated in the sample. With no training data, all
    texts with words score 0.5.
    """
    labellers = default_labellers() if labellers is None else labellers
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give from 1 to {MAX_LABELLERS} labellers")
    vote_cols = (
        coalesce(signum(labeller), lit(ABSTAIN)).cast("byte")
        for labeller in labellers.values()
    )
    sample_hash = xxhash64(lit(seed), "text").alias("draw")
    votes_df = materialize(
        with_measures(docs).select(
            sample_hash, "n_words", array(*vote_cols).alias("votes")
        )
    )
    votes_df = votes_df.filter(
        (col("n_words") > 0) & exists("votes", lambda vote: vote != ABSTAIN)
    )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )

    patterns = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    label_model = fit_label_model(
        list(labellers), to_vote_matrix(patterns), patterns["count"].to_numpy()
    )

    # Skip texts that exceed the entire word budget, so they cannot truncate the sample early.
    candidates = votes_df.filter(
        col("draw")
        <= _sampling_threshold(4 * training_texts, patterns["count"].to_numpy().sum())
    )
    grouped_by_text = candidates.filter(col("n_words") <= training_words).groupBy(
        "draw", "n_words"
    )
    sample_votes = (
        grouped_by_text.agg(F.min("votes").alias("votes"))
        .orderBy("draw")
        .limit(training_texts)
        .toArrow()
    )
    sample_votes = sample_votes.filter(
        sample_votes["n_words"].to_numpy().cumsum() <= training_words
    )
    if not len(sample_votes):
        return QualityClassifier(label_model, fit_logistic(pa.array([]), np.empty(0)))
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(sample_votes.select(["draw"]))
    )
    sample = (
        prepare_arrow_batches(docs)
        .select(sample_hash, "text")
        .join(sample_keys, "draw", "left_semi")
    )
    features_df = sample.select(
        "draw",
        make_text_udf(hashed_features, FEATURES_TYPE)(sanitize_text()).alias(
            "features"
        ),
    )
    features = features_df.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    labels = label_model.posterior(to_vote_matrix(sample_votes))[
        np.searchsorted(sample_votes["draw"], features["draw"])
    ]
    return QualityClassifier(
        label_model, fit_logistic(features["features"].combine_chunks(), labels)
    )


def fit_label_model(
    names: list[str], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct ``votes`` patterns, weighted by ``counts``.

    Assumes that labeller errors are independent and that abstention does not depend on the true label.
    """
    model = LabelModel(0.5, dict.fromkeys(names, _PRIOR_ACCURACY))
    p_good = model.posterior(votes)
    for _ in range(1_000):
        correct_votes = (counts * p_good) @ (votes == GOOD) + (
            counts * (1 - p_good)
        ) @ (votes == BAD)
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != ABSTAIN) + _PRIOR_VOTES
        )
        model = LabelModel(
            float(counts @ p_good + 1) / (counts.sum() + 2),
            dict(zip(names, accuracies.tolist())),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            break
    return model


def _sampling_threshold(sample_size: int, total_rows: int) -> int:
    """Return the signed 64-bit hash cutoff that selects about ``sample_size`` of ``total_rows`` rows."""
    return min((sample_size << 64) // max(int(total_rows), 1), (1 << 64) - 1) - (
        1 << 63
    )
