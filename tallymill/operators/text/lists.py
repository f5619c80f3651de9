"""Rule-based word lists: proper names and stable abbreviations.

Each list kind defines its candidate words and a predicate. Matching occurrences count as *hits*,
and a word is listed if most of its occurrences are hits.

capitalized   any word; a hit starts with an uppercase letter; requires more than ten occurrences
short         like ``pp.``; a hit is neither an initial (all uppercase) nor a name (after a capitalized word)
dotted        like ``e.g.``; a hit is not all uppercase
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, lower, when

from tallymill.functions.words import (
    UNICODE_UPPERCASE,
    classify_abbreviation,
    ends_in_dot,
    is_all_uppercase,
    starts_with_uppercase,
)
from tallymill.operators.text.tokens import extract_word_contexts

KINDS = ("capitalized", "short", "dotted")
COUNT_THRESHOLD = 10
SHARE_THRESHOLD = 0.5


def extract_word_occurrences(documents: DataFrame) -> DataFrame:
    """Return one row per occurrence with ``word``, a ``count`` of 1 and an ``after_capital`` flag.

    The flag is 1 if the word ends in a dot and follows a capitalized word, and 0 otherwise.
    """
    after_capital = when(
        ends_in_dot("word") & starts_with_uppercase("prev"), 1
    ).otherwise(0)
    occurrences = extract_word_contexts(documents)
    return occurrences.select(
        "word", lit(1).alias("count"), after_capital.alias("after_capital")
    )


def aggregate_word_usage(documents: DataFrame) -> DataFrame:
    """Sum the output of ``extract_word_occurrences`` per case-sensitive word."""
    sums = (F.sum(name).alias(name) for name in ("count", "after_capital"))
    return extract_word_occurrences(documents).groupBy("word").agg(*sums)


def tally(
    usage: DataFrame,
    kinds: Sequence[str] = KINDS,
    uppercase_pattern: str = UNICODE_UPPERCASE,
) -> DataFrame:
    """Aggregate ``total_count`` and ``hits`` per ``kind`` and ``word_lower``.

    ``usage`` is the output of ``extract_word_occurrences`` or ``aggregate_word_usage``.
    """
    count = col("count")
    abbrev_kind = classify_abbreviation("word")
    candidate_kinds = [
        lit(kind) if kind == "capitalized" else when(abbrev_kind == kind, kind)
        for kind in kinds
    ]
    hits = (
        when(
            col("kind") == "capitalized",
            starts_with_uppercase("word", uppercase_pattern).cast("int") * count,
        )
        .when(is_all_uppercase("word"), 0)
        .when(col("kind") == "short", count - col("after_capital"))
        .otherwise(count)
    )
    candidates = (
        usage if "capitalized" in kinds else usage.filter(abbrev_kind.isin(*kinds))
    )
    return (
        candidates.withColumn("kind", explode(array(candidate_kinds)))
        .filter(isnotnull("kind"))
        .groupBy("kind", lower("word").alias("word_lower"))
        .agg(F.sum(count).alias("total_count"), F.sum(hits).alias("hits"))
    )


def exceeds_thresholds(
    count_above: int = COUNT_THRESHOLD, share_above: float = SHARE_THRESHOLD
) -> Column:
    """Return a predicate for the ``tally`` rows that qualify for their list. Both thresholds are exclusive."""
    is_frequent = (col("kind") != "capitalized") | (col("total_count") > count_above)
    return is_frequent & (col("hits") > share_above * col("total_count"))


def find_capitalized_words(
    documents: DataFrame,
    uppercase_pattern: str = UNICODE_UPPERCASE,
    count_above: int = COUNT_THRESHOLD,
    share_above: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Find likely proper names: frequent words that usually start with an uppercase letter."""
    hit_counts = tally(
        aggregate_word_usage(documents), ["capitalized"], uppercase_pattern
    )
    proper_names = hit_counts.filter(exceeds_thresholds(count_above, share_above))
    return proper_names.select(
        "word_lower", "total_count", col("hits").alias("capitalized_count")
    )


def find_stable_abbreviations(
    documents: DataFrame,
    kinds: Sequence[str] = ("short", "dotted"),
    share_above: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Find words that match an abbreviation pattern and are mostly used as abbreviations, at any frequency."""
    abbreviations = tally(aggregate_word_usage(documents), kinds).filter(
        exceeds_thresholds(share_above=share_above)
    )
    return abbreviations.select(
        "word_lower", "total_count", col("hits").alias("suitable_count")
    )
