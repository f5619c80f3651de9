"""Feature hashing and logistic regression for text."""

import numpy as np
import pyarrow as pa

from tallymill.llm.kernels.lists import (
    to_list_array,
    list_lengths,
    list_sums,
    lengths_to_offsets,
    find_runs,
)
from tallymill.llm.kernels.measures import classify_code_points
from tallymill.llm.kernels.words import WordBatch, code_points, mix64, hash_strings

BUCKET_BITS = 18
FEATURES_TYPE = "array<struct<bucket: int, value: float>>"

_BATCH_ROWS = 32
_EPOCHS, _FEWEST_STEPS = 4, 600
_LEARNING_RATE = 0.5


def hashed_features(texts: pa.Array) -> pa.ListArray:
    """Hash each text's words and word shapes into buckets, weighted by sqrt(bucket count / word count).

    A shape encodes the classes of a word's first, middle and last characters, and whether it repeats
    the previous word. Shapes let the model generalise to unseen words.
    """
    words = WordBatch(texts)
    vocabulary, word_ids = words.distinct()
    codepoints, lengths = code_points(vocabulary)
    classes = classify_code_points(codepoints).astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    shapes = (
        classes[starts] << 7
        | classes[starts + lengths // 2] << 4
        | classes[starts + lengths - 1] << 1
    )
    is_repeat = np.diff(words.owners << 32 | word_ids, prepend=-1) == 0
    hashes = np.concatenate(
        (hash_strings(vocabulary)[word_ids], mix64(shapes[word_ids] + is_repeat + 1))
    )

    feature_keys = np.sort(
        np.tile(words.owners, 2) << BUCKET_BITS
        | (hashes >> 64 - BUCKET_BITS).astype(np.int64)
    )
    run_starts, counts = find_runs(feature_keys)
    text_indices, buckets = np.divmod(feature_keys[run_starts], 1 << BUCKET_BITS)
    values = np.sqrt(counts / words.counts[text_indices]).astype(np.float32)
    entries = pa.StructArray.from_arrays(
        [buckets.astype(np.int32), values], ["bucket", "value"]
    )
    return to_list_array(entries, np.bincount(text_indices, minlength=len(texts)))


def compute_margins(features: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-odds of each row. The last weight is the intercept."""
    buckets, values = (field.to_numpy() for field in features.flatten().flatten())
    return (
        list_sums(weights[buckets] * values, lengths_to_offsets(list_lengths(features)))
        + weights[-1]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(features: pa.ListArray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to labels in [0, 1] with AdaGrad. Rows must already be in random order."""
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    # A positive initial accumulator keeps updates small for rare features.
    sum_squared_gradients = np.ones_like(weights)
    batch_starts = np.arange(0, len(labels), _BATCH_ROWS)
    for start in (
        np.resize(batch_starts, max(_EPOCHS * len(batch_starts), _FEWEST_STEPS))
        if len(labels)
        else ()
    ):
        batch = features[start : start + _BATCH_ROWS]
        errors = (
            sigmoid(compute_margins(batch, weights))
            - labels[start : start + _BATCH_ROWS]
        )
        buckets, values = (field.to_numpy() for field in batch.flatten().flatten())
        active_buckets, inverse = np.unique(np.append(buckets, -1), return_inverse=True)
        gradient = np.bincount(
            inverse,
            np.append(np.repeat(errors, list_lengths(batch)) * values, errors.sum()),
        )
        sum_squared_gradients[active_buckets] += gradient**2
        weights[active_buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(sum_squared_gradients[active_buckets])
        )
    return weights
