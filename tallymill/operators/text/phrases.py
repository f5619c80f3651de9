"""Statistics over word sequences: names, collocations and sentences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    length,
    lower,
    rtrim,
    size,
    split,
    transform,
    when,
)

from tallymill.functions.words import (
    INITIAL,
    INITIALS,
    SURNAME,
    ends_in_dot,
    matches_pattern,
    starts_with_uppercase,
    without_final_dots,
    extract_words,
)
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.text.lists import find_stable_abbreviations
from tallymill.operators.text.tokens import count_occurrences, extract_word_contexts
from tallymill.runtime import materialize

# Length of two joined initials, like "J.R.". A trailing dot on any longer word ends the name.
_MAX_INITIALS_LENGTH = 4


def capitalized_phrases(documents: DataFrame, min_count: int = 2) -> DataFrame:
    """Find phrases of two or more capitalized words, including initials, that occur at least ``min_count`` times."""

    def delimit_word(word: Column) -> Column:
        """Map a word to a text fragment so that joining the fragments puts each phrase on its own line."""
        ends_phrase = ends_in_dot(word) & (length(word) > _MAX_INITIALS_LENGTH)
        separator = when(ends_phrase, "\n").otherwise(" ")
        return when(starts_with_uppercase(word), concat(word, separator)).otherwise(
            "\n"
        )

    lines = split(array_join(transform(extract_words("text"), delimit_word), ""), "\n+")
    phrases = transform(lines, lambda line: without_final_dots(rtrim(line)))
    counts = count_occurrences(
        documents, F.filter(phrases, lambda phrase: phrase.contains(" ")), "phrase"
    )
    return counts.filter(col("total_count") >= min_count).select(
        "phrase",
        size(split("phrase", " ")).alias("word_count"),
        "total_count",
        "line_count",
    )


def initialled_names(documents: DataFrame) -> DataFrame:
    """Count each combination of a surname and one or two preceding initials, joined or space-separated."""
    names = (
        extract_word_contexts(documents)
        .withColumn("surname", without_final_dots("next"))
        .filter(
            ends_in_dot("word")
            & matches_pattern("word", INITIALS)
            & matches_pattern("surname", SURNAME)
        )
    )
    is_spaced = matches_pattern("prev", INITIAL) & matches_pattern("word", INITIAL)
    initials = when(is_spaced, concat("prev", "word")).otherwise(col("word"))
    return names.groupBy("surname", initials.alias("initials")).agg(
        count("*").alias("total_count")
    )


def find_collocations(documents: DataFrame, count_above: int = 10) -> DataFrame:
    """Find frequent lowercased bigrams and their lift, the ratio of observed to expected frequency."""
    bigrams = materialize(
        extract_word_contexts(documents, lower=True)
        .filter(isnotnull("next"))
        .groupBy(col("word").alias("first_word"), col("next").alias("second_word"))
        .agg(count("*").alias("pair_count"))
    )

    is_frequent = col("pair_count") > count_above
    frequent = bigrams.filter(is_frequent)
    for join_key in ("first_word", "second_word"):
        marginals = bigrams.groupBy(join_key).agg(
            F.sum("pair_count").cast("double").alias(f"{join_key}_count"),
            count_if(is_frequent).alias("pairs"),
        )
        frequent = join_with_skew_handling(
            frequent, marginals.filter("pairs > 0"), [join_key], "pairs"
        ).drop("pairs")

    total_bigrams = bigrams.agg(F.sum("pair_count").cast("double")).scalar()
    lift = (
        col("pair_count")
        * total_bigrams
        / (col("first_word_count") * col("second_word_count"))
    )
    return frequent.select(
        "first_word", "second_word", "pair_count", lift.alias("lift")
    )


def compute_sentence_length_histogram(
    documents: DataFrame, id_column: str
) -> DataFrame:
    """Count sentences by their length in words.

    A sentence ends at the end of its document, or at a trailing dot that is not part of initials or
    of a stable abbreviation in this corpus. Only sentence-ending words are shuffled.
    """
    is_last = isnull("next")
    candidates = (
        extract_word_contexts(documents, id_column)
        .filter(is_last | (ends_in_dot("word") & ~matches_pattern("word", INITIALS)))
        .select(
            id_column,
            "word_no",
            is_last.alias("is_last"),
            lower("word").alias("word_lower"),
        )
    )
    joined = join_with_skew_handling(
        candidates,
        find_stable_abbreviations(documents),
        ["word_lower"],
        "total_count",
        "left",
    )
    sentence_ends = joined.filter(col("is_last") | isnull("total_count"))
    previous_end = lag("word_no", default=-1).over(
        Window.partitionBy(id_column).orderBy("word_no")
    )
    sentences = sentence_ends.select(
        (col("word_no") - previous_end).alias("word_count")
    )
    return sentences.groupBy("word_count").agg(count("*").alias("sentence_count"))
