"""Restore capitalisation in lowercased text (truecasing).

A word is capitalised for either of two independent reasons: it is a name, or the previous word
is a trigger that ends a sentence or introduces a name. The model estimates each word's probability
for both roles. Estimates for rare words are smoothed towards those of all rare words of the same shape.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    when,
)

from tallymill.functions.words import ends_in_dot, starts_with_uppercase
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.text.tokens import extract_word_contexts
from tallymill.runtime import materialize

# Weight of the word-shape prior for each role, as a pseudo-count.
_PRIOR_OCCURRENCES = {"name": 0.5, "trigger": 8}
_RARE_COUNT = 5
_MAX_SHAPE_LENGTH = 5


class CaseModel(NamedTuple):
    """Per-``role`` counts (``seen``, ``capitals``) by ``key`` word, and priors (``chance``) by ``shape``."""

    words: DataFrame
    shapes: DataFrame


def fit_case_model(documents: DataFrame) -> CaseModel:
    """Count how often each word is capitalised mid-sentence and how often it precedes a capitalised word.

    The empty string marks the start of a document. Words with no initial cased letter are not training examples.
    """
    cased_words = extract_word_contexts(documents).filter(
        _starts_with_cased_letter(col("word"))
    )
    is_mid_sentence = ~ends_in_dot("prev")
    examples = cased_words.select(
        starts_with_uppercase("word").alias("is_capital"),
        when(is_mid_sentence, col("word")).alias("name"),
        coalesce("prev", lit("")).alias("trigger"),
    )
    word_counts = materialize(
        examples.unpivot("is_capital", list(_PRIOR_OCCURRENCES), "role", "key")
        .dropna()
        .groupBy("role", lower("key").alias("key"))
        .agg(count("*").alias("seen"), count_if("is_capital").alias("capitals"))
    )
    rare_words = word_counts.filter(col("seen") <= _RARE_COUNT)
    prior = (F.sum("capitals") / F.sum("seen")).alias("chance")
    return CaseModel(
        word_counts,
        rare_words.groupBy("role", _word_shape("key").alias("shape")).agg(prior),
    )


def predict_case(documents: DataFrame, model: CaseModel, *keep_cols: str) -> DataFrame:
    """Return each word occurrence in lowercase, with its ``is_capitalized`` label and ``predicted`` value.

    Predictions use only the lowercased words.
    """
    tokens = extract_word_contexts(documents, *keep_cols).select(
        *keep_cols,
        "word_no",
        starts_with_uppercase("word").alias("is_capitalized"),
        lower("word").alias("name"),
        lower(coalesce("prev", lit(""))).alias("trigger"),
    )
    for role in _PRIOR_OCCURRENCES:
        tokens = _with_role_probability(tokens, model, role)

    # Names can follow any word, so attribute only capitalisation above that base rate to the trigger.
    name_counts = model.words.filter(col("role") == "name")
    name_base_rate = (
        name_counts.agg(F.sum("capitals") / (F.sum("seen") + 1)).first()[0] or 0.0
    )
    no_trigger_prob = least(
        (1 - col("trigger_chance")) / (1 - name_base_rate), lit(1.0)
    )
    predicted = _starts_with_cased_letter(col("name")) & (
        no_trigger_prob * (1 - col("name_chance")) < 0.5
    )
    return tokens.select(
        *keep_cols,
        "word_no",
        col("name").alias("word_lower"),
        "is_capitalized",
        predicted.alias("predicted"),
    )


def _with_role_probability(tokens: DataFrame, model: CaseModel, role: str) -> DataFrame:
    """Add the smoothed probability that the word in the column named by ``role`` has that role."""
    word_counts, shape_priors = (
        df.filter(col("role") == role).drop("role") for df in model
    )
    with_counts = join_with_skew_handling(
        tokens, word_counts.withColumnRenamed("key", role), [role], "seen", "left"
    )
    # Safe to broadcast: there are only two shapes per length up to _MAX_SHAPE_LENGTH.
    with_priors = with_counts.join(
        broadcast(shape_priors), _word_shape(role) == col("shape"), "left"
    )
    default_prior = (
        lit(role == "trigger") & ((col(role) == "") | ends_in_dot(role))
    ).cast("double")
    prior_weight = _PRIOR_OCCURRENCES[role]
    smoothed_capitals = coalesce("capitals", lit(0)) + prior_weight * coalesce(
        "chance", default_prior
    )
    smoothed_total = coalesce("seen", lit(0)) + prior_weight
    return with_priors.select(
        *tokens.columns, (smoothed_capitals / smoothed_total).alias(f"{role}_chance")
    )


def _word_shape(word_col: str) -> Column:
    """Return the word's capped length, negated if the word ends in a dot."""
    length = least(F.length(word_col), lit(_MAX_SHAPE_LENGTH))
    return when(ends_in_dot(word_col), -length).otherwise(length)


def _starts_with_cased_letter(word: Column) -> Column:
    return word.rlike(r"\A[\p{IsLowercase}\p{IsUppercase}\p{Lt}]")
