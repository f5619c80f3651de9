"""Language identification with a string kernel.

Texts are compared by their shared character n-grams (see ``kernels.spectrum``). Kernel ridge
regression learns a one-vs-rest score per language. The Nystrom approximation keeps training linear in
the data size: texts are compared with only a few hundred landmarks, and the small normal equations
are summed across tasks. Scoring multiplies each batch's presence matrix by a single weight matrix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tallymill.llm.kernels.lists import to_list_array, list_lengths
from tallymill.llm.kernels.spectrum import (
    Landmarks,
    PresenceMatrix,
    build_ngram_presence,
    normalized_matmul,
)
from tallymill.llm.texts import (
    prepare_arrow_batches,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.runtime import MEBIBYTE, get_parallelism, materialize

UNDETERMINED = "und"
# Maximum number of distinct texts per language in the seeded training sample.
TEXTS_PER_LANGUAGE = 3_000
# Landmarks are split evenly across languages, subject to a per-language minimum.
DEFAULT_LANDMARKS = 512
MIN_LANDMARKS = 8
# Limits the model size, which is 1 MiB per language.
MAX_LANGUAGES = 256

# Spark only pushes a top-k limit below the shuffle for small k, so sample in strata of this size.
_TEXTS_PER_STRATUM = 5
_LETTER = r"\p{L}"
_SLICE_BYTES = MEBIBYTE // 4


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: its languages in alphabetical order, with one weight column each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its regression ``score``, clipped to [0, 1], scoring each full text independently.

        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties resolve to the first language. Existing columns with these names are
        replaced; all others are preserved.
        """
        predict_udf = make_text_udf(
            self._predict, "lang_pred string, score double", _SLICE_BYTES
        )
        return with_struct_fields(
            prepare_arrow_batches(docs),
            predict_udf(sanitize_text(), sanitize_text().rlike(_LETTER)),
        )

    def _predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        if self.languages and is_scorable.any():
            presence = build_ngram_presence(texts.filter(is_scorable))
            outputs = normalized_matmul(
                presence,
                lambda buckets: self.weights[buckets].astype(float),
                len(self.languages),
            )
            # Round off floating-point noise, since summation order depends on the other texts in the batch.
            outputs = outputs.round(6)
            predictions[is_scorable] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[is_scorable] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, texts.type), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    num_landmarks: int = DEFAULT_LANDMARKS,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Texts are deduplicated within each language. The model is independent of row order.
    """
    labelled = examples.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    labelled = labelled.withColumn("draw", xxhash64(lit(seed), "lang", "text"))
    sample_keys = materialize(
        _sample_per_language(
            labelled.select("lang", "draw").distinct(), texts_per_language
        )
    )
    languages = sorted(
        row.lang for row in sample_keys.filter("place = 1").take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The examples have more than {MAX_LANGUAGES} different languages"
        )
    if not languages:
        return LanguageModel([], np.empty((0, 0), np.float32))

    sample = labelled.join(broadcast(sample_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    ngrams = make_text_udf(_extract_ngram_buckets, "array<int>", _SLICE_BYTES)(
        "text"
    ).alias("grams")
    sample = (
        prepare_arrow_batches(sample)
        .repartition(get_parallelism(examples.sparkSession))
        .select("lang", "place", ngrams)
    )
    sample = materialize(sample)

    landmark_rows = sample.filter(
        col("place") <= max(num_landmarks // len(languages), MIN_LANDMARKS)
    ).toArrow()
    basis = _to_presence_matrix(
        landmark_rows.sort_by([("lang", "ascending"), ("place", "ascending")])[
            "grams"
        ].combine_chunks()
    )
    equations = _build_normal_equations(sample, basis, languages)
    return LanguageModel(languages, _solve_ridge(Landmarks(basis), equations, ridge))


def _sample_per_language(keys: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` keys per language, ranked in ``place``.

    Stratifying first avoids shuffling all rows of a language to one task.
    """
    num_strata = math.ceil(sample_size / _TEXTS_PER_STRATUM)
    stratified = keys.withColumn("stratum", pmod("draw", lit(num_strata)))
    candidates = get_top_k_per_group(
        stratified, ["lang", "stratum"], ["draw"], sample_size // num_strata
    )
    return get_top_k_per_group(
        candidates.select(keys.columns), ["lang"], ["draw"], sample_size
    )


def _build_normal_equations(
    sample: DataFrame, basis: PresenceMatrix, languages: list[str]
) -> np.ndarray:
    """Compute ``K^T [K Y]``, where ``K`` is the sample-landmark kernel matrix and ``Y`` the one-hot labels."""
    partial_sums = sample.mapInArrow(
        partial(_compute_partial_equations, basis=basis, languages=languages),
        "landmark long, sums array<double>",
    )
    entries = (
        partial_sums.select("landmark", posexplode("sums"))
        .groupBy("landmark", "pos")
        .sum("col")
        .toArrow()
    )
    equations = np.zeros((len(basis.counts), len(basis.counts) + len(languages)))
    rows, columns, sums = (column.to_numpy() for column in entries.columns)
    equations[rows, columns] = sums
    return equations


def _compute_partial_equations(
    batches: Iterator[pa.RecordBatch], basis: PresenceMatrix, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    landmarks = Landmarks(basis)
    equations = np.zeros((landmarks.count, landmarks.count + len(languages)))
    for batch in batches:
        kernel = landmarks.kernel(_to_presence_matrix(batch["grams"]))
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        equations += kernel.T @ np.hstack((kernel, targets))
    yield pa.record_batch(
        {"landmark": np.arange(landmarks.count), "sums": pa.array(list(equations))}
    )


def _solve_ridge(
    landmarks: Landmarks, equations: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression in the landmark subspace, dropping directions with near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks.presence))
    keep_mask = eigenvalues > 1e-8 * eigenvalues.max()
    embedding = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    products, targets = np.hsplit(embedding.T @ equations, [landmarks.count])
    solution = np.linalg.solve(
        products @ embedding + ridge * np.eye(keep_mask.sum()), targets
    )
    return landmarks.fold(embedding @ solution).astype(np.float32)


def _extract_ngram_buckets(texts: pa.Array) -> pa.Array:
    buckets, counts = build_ngram_presence(texts)
    return to_list_array(buckets.astype(np.int32), counts)


def _to_presence_matrix(ngram_lists: pa.ListArray) -> PresenceMatrix:
    return PresenceMatrix(ngram_lists.flatten().to_numpy(), list_lengths(ngram_lists))
