"""Infer abbreviation expansions from a corpus.

The candidates for ``vol.`` are the longer words with the prefix ``vol``. A candidate is accepted on
*contexts* if its neighbours fit the abbreviation's context distribution much better than the
corpus-wide distribution. Otherwise, it is accepted on *spelling* if it accounts for nearly all
occurrences of the prefix. Only lowercase occurrences count, which excludes initials and names.
Words are joined to abbreviations on their prefixes, so the cost scales with the vocabulary size
rather than with the cross product of the two.

The candidates for ``e.g.`` are the bigrams with those initials. A bigram is accepted as a
*phrase* if its words co-occur far more often than expected by chance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    struct,
    translate,
    when,
)

from tallymill.functions.words import (
    matches_pattern,
    starts_with_uppercase,
    without_final_dots,
)
from tallymill.operators.joins import join_with_skew_handling, broadcast_if_small
from tallymill.operators.text.abbreviations import learn_abbreviations_from_counts
from tallymill.operators.text.lists import (
    exceeds_thresholds,
    tally,
    aggregate_word_usage,
)
from tallymill.operators.text.tokens import extract_word_contexts
from tallymill.runtime import materialize

_LOWERCASE_LETTERS = r"[\p{L}\p{M}&&[^\p{IsUppercase}\p{Lt}]]+"
_CONTEXT_COLUMNS = ["side", "neighbour"]

# Assumed fraction of a full word's neighbours drawn from its abbreviation's context distribution.
_SHARED_CONTEXT_RATE = 0.2
# Context evidence must favour a word by 100:1 after adjusting for competing candidates.
_ODDS_THRESHOLD = 100
_DOMINANT_SHARE = 0.8


def expand_abbreviations(documents: DataFrame) -> DataFrame:
    """Return one row per detected abbreviation with its ``expansion``, which is null if inconclusive.

    ``evidence`` is ``contexts``, ``spelling`` or ``phrase``. The other columns describe the best
    ``candidate``, whether or not it was accepted: ``context_score`` is its log-likelihood ratio, and
    ``prefix_share`` is its share of occurrences among all candidates for the abbreviation.
    """
    usage = materialize(aggregate_word_usage(documents))
    abbreviations = (
        tally(usage, ["short", "dotted"])
        .filter(exceeds_thresholds())
        .withColumnRenamed("word_lower", "abbreviation")
    )
    phrases = _select_best_phrases(
        documents, usage, abbreviations.filter("kind = 'dotted'").select("abbreviation")
    )
    best = _select_best_words(documents, usage).unionByName(
        phrases, allowMissingColumns=True
    )
    expansion = when(isnotnull("evidence"), col("candidate")).alias("expansion")
    all_abbreviations = abbreviations.select("abbreviation").join(
        best, "abbreviation", "full"
    )
    return all_abbreviations.select(
        "abbreviation", expansion, *best.drop("abbreviation").columns
    )


def _select_best_phrases(
    documents: DataFrame, usage: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Select the most statistically significant bigram matching each dotted abbreviation's initials."""
    bigrams = extract_word_contexts(documents).select(
        "prev", without_final_dots("word").alias("word")
    )
    initials = concat(left("prev", lit(1)), lit("."), left("word", lit(1)), lit("."))
    matches = bigrams.withColumn("abbreviation", initials).join(
        broadcast_if_small(abbreviations), "abbreviation"
    )
    bigram_counts = matches.groupBy("abbreviation", "prev", "word").count()
    word_counts = usage.groupBy(without_final_dots("word").alias("word")).agg(
        F.sum("count").alias("uses")
    )
    word_counts = word_counts.filter(
        matches_pattern("word", _LOWERCASE_LETTERS) & (length("word") > 1)
    )
    for side in ("prev", "word"):
        bigram_counts = join_with_skew_handling(
            bigram_counts,
            word_counts.toDF(side, f"{side}_uses"),
            [side],
            f"{side}_uses",
        )

    expected = col("prev_uses") / usage.agg(F.sum("count")).scalar() * col("word_uses")
    count = col("count")
    log_likelihood_ratio = when(
        count > expected, count * log(count / expected) - count + expected
    ).otherwise(0)
    candidate = struct(concat_ws(" ", "prev", "word").alias("words"), "count", "score")
    best = bigram_counts.withColumn("score", log_likelihood_ratio).groupBy(
        "abbreviation"
    )
    best = best.agg(
        min_by(candidate, struct(-col("score"), "prev", "word")).alias("best"),
        F.sum(count).alias("rivals"),
    )
    is_significant = (col("best.score") > log(col("rivals") * _ODDS_THRESHOLD)) & (
        col("best.count") > 2
    )
    return best.select(
        "abbreviation",
        when(is_significant, "phrase").alias("evidence"),
        col("best.words").alias("candidate"),
        col("best.count").alias("candidate_count"),
        col("best.score").alias("context_score"),
        (col("best.count") / col("rivals")).alias("prefix_share"),
    )


def _select_best_words(documents: DataFrame, usage: DataFrame) -> DataFrame:
    """Select the best candidate for each single-word abbreviation that has at least one."""
    candidates = materialize(_generate_candidates(usage))
    # Penalise a candidate for neighbours that never occur with the abbreviation.
    context_penalty = 2 * col("count") * math.log(1 - _SHARED_CONTEXT_RATE)
    scored = (
        candidates.join(
            _compute_context_support(documents, usage, candidates),
            ["abbreviation", "word"],
            "left",
        )
        .fillna(0)
        .withColumn("context_score", col("support") + context_penalty)
    )
    ranking_score = log("count") + greatest("context_score", lit(0))
    candidate = struct("word", "count", "shared_contexts", "context_score")
    best = scored.groupBy("abbreviation").agg(
        min_by(candidate, struct(-ranking_score, "word")).alias("best"),
        F.sum("count").alias("prefix_count"),
    )

    prefix_share = col("best.count") / col("prefix_count")
    is_context_match = col("best.context_score") + log(prefix_share) > math.log(
        _ODDS_THRESHOLD
    )
    is_spelling_match = (
        (prefix_share >= _DOMINANT_SHARE)
        & (col("best.count") > 1)
        & (length("abbreviation") > 2)
    )
    return best.select(
        "abbreviation",
        when(is_context_match, "contexts")
        .when(is_spelling_match, "spelling")
        .alias("evidence"),
        col("best.word").alias("candidate"),
        col("best.count").alias("candidate_count"),
        "best.shared_contexts",
        "best.context_score",
        prefix_share.alias("prefix_share"),
    )


def _generate_candidates(usage: DataFrame) -> DataFrame:
    """Pair each ``abbreviation`` with every ``word`` (and its ``count``) that extends it by two or more letters."""
    lowercase_usage = usage.filter(matches_pattern("word", _LOWERCASE_LETTERS + r"\.?"))
    short_stems = (
        tally(lowercase_usage, ["short"])
        .filter(exceeds_thresholds())
        .select(without_final_dots("word_lower").alias("stem"))
    )
    stems = materialize(
        short_stems.union(
            learn_abbreviations_from_counts(lowercase_usage).select("stem")
        ).distinct()
    )
    max_stem_length = stems.agg(F.max(length("stem"))).first()[0] or 1

    full_words = lowercase_usage.filter(
        matches_pattern("word", _LOWERCASE_LETTERS) & (length("word") > 2)
    )
    prefix_lengths = sequence(lit(1), least(length("word") - 2, lit(max_stem_length)))
    prefixes = full_words.withColumn("length", explode(prefix_lengths)).withColumn(
        "stem", left("word", "length")
    )
    matches = prefixes.join(broadcast_if_small(stems), "stem", "left_semi")
    return matches.select(
        concat("stem", lit(".")).alias("abbreviation"), "word", "count"
    )


def _compute_context_support(
    documents: DataFrame, usage: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the contexts shared by each abbreviation and candidate, and compute their ``support`` score."""
    target_words = candidates.select(
        explode(array("abbreviation", "word")).alias("word")
    ).distinct()
    occurrences = join_with_skew_handling(
        extract_word_contexts(documents),
        usage.join(target_words, "word"),
        ["word"],
        "count",
    )
    context_counts = materialize(
        occurrences.unpivot(["word", "count"], ["prev", "next"], *_CONTEXT_COLUMNS)
        .dropna()
        .groupBy(
            "word",
            "count",
            "side",
            _normalize_context_word("neighbour").alias("neighbour"),
        )
        .agg(F.count("*").alias("uses"))
    )

    total_words = usage.agg(F.sum("count")).scalar()
    corpus_counts = usage.groupBy(
        _normalize_context_word("word").alias("neighbour")
    ).agg(F.sum("count").alias("usual"))
    # Add one to the expected count so that a single co-occurrence with a rare word does not inflate the lift.
    lift = col("uses") / (col("usual") / total_words * col("count") + 1)
    abbreviation_contexts = (
        context_counts.filter(col("word").endswith("."))
        .join(corpus_counts, "neighbour")
        .select(
            col("word").alias("abbreviation"), *_CONTEXT_COLUMNS, lift.alias("liking")
        )
    )
    support = col("uses") * log1p(
        col("liking") * _SHARED_CONTEXT_RATE / (1 - _SHARED_CONTEXT_RATE)
    )
    return (
        context_counts.join(candidates.drop("count"), "word")
        .join(abbreviation_contexts, ["abbreviation", *_CONTEXT_COLUMNS])
        .groupBy("abbreviation", "word")
        .agg(F.count("*").alias("shared_contexts"), F.sum(support).alias("support"))
    )


def _normalize_context_word(word_col: str) -> Column:
    """Map capitalised words to one placeholder, and mask digits so same-shaped numbers (e.g. years) match."""
    normalized = translate(without_final_dots(word_col), "123456789", "0" * 9)
    return when(starts_with_uppercase(word_col), "Name").otherwise(normalized)
