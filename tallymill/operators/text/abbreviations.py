"""Detect abbreviations and summarize the contexts they appear in."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    log,
    lower,
    try_divide,
    when,
)

from tallymill.functions.words import (
    classify_abbreviation,
    ends_in_dot,
    has_letter,
    without_final_dots,
)
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.operators.text.tokens import count_words, extract_word_contexts
from tallymill.runtime import materialize

# Chi-square critical value for one degree of freedom at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def filter_abbreviation_candidates(counts: DataFrame) -> DataFrame:
    """Filter case-sensitive word counts to the short and dotted abbreviation patterns, adding their ``kind``."""
    return counts.select(
        "word", classify_abbreviation("word").alias("kind"), "count"
    ).filter(isnotnull("kind"))


def count_abbreviations(documents: DataFrame) -> DataFrame:
    """Count words matching the short or dotted abbreviation patterns, preserving case and ignoring context."""
    return filter_abbreviation_candidates(count_words(documents))


def get_abbreviation_contexts(documents: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent words before and after each abbreviation candidate, in lower case."""
    candidates = extract_word_contexts(documents).filter(
        classify_abbreviation("word").isNotNull()
    )
    neighbours = candidates.unpivot(
        "word", ["prev", "next"], "side", "neighbour"
    ).dropna()
    lowercased = neighbours.withColumns(
        {"word_lower": lower("word"), "neighbour": lower("neighbour")}
    )
    counts = lowercased.groupBy("word_lower", "side", "neighbour").agg(
        count("*").alias("total_count")
    )
    top_neighbours = get_top_k_per_group(
        counts, ["word_lower", "side"], [desc("total_count"), "neighbour"], k
    )
    return top_neighbours.select(
        "word_lower", "side", "place", "neighbour", "total_count"
    )


def learn_abbreviations(
    documents: DataFrame, score_above: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Find stems of any length that end in a dot significantly more often than sentence endings explain."""
    return learn_abbreviations_from_counts(
        materialize(count_words(documents)), score_above
    )


def learn_abbreviations_from_counts(
    counts: DataFrame, score_above: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Like ``learn_abbreviations``, but from precomputed word counts, which are read twice.

    ``score`` is the log-likelihood ratio of the stem's trailing-dot rate against the corpus-wide rate.
    """
    words_with_letters = counts.filter(has_letter("word"))
    dotted_count = F.sum(ends_in_dot("word").cast("int") * col("count"))
    stems = words_with_letters.groupBy(
        without_final_dots(lower("word")).alias("stem")
    ).agg(F.sum("count").alias("total_count"), dotted_count.alias("dotted_count"))
    base_rate = words_with_letters.agg(dotted_count / F.sum("count")).first()[0] or 0.0
    total = col("total_count")
    dotted = col("dotted_count")

    def log_likelihood_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, total * rate))
        ).otherwise(0.0)

    score = 2 * (
        log_likelihood_term(dotted, base_rate)
        + log_likelihood_term(total - dotted, 1 - base_rate)
    )
    scored = stems.filter(dotted / total > max(0.5, base_rate)).withColumn(
        "score", score
    )
    return scored.filter(col("score") > score_above)
