"""Word frequency and word length statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    lower,
    try_divide,
    when,
)

from tallymill.functions.times import bucket_start
from tallymill.functions.words import (
    LATIN,
    detect_alphabet,
    extract_inner_separators,
    matches_pattern,
    starts_with_uppercase,
    extract_words,
)
from tallymill.operators.ordered import with_global_running_totals
from tallymill.operators.ranking import rank_top_k
from tallymill.operators.sketches import distinct_sketch, group_with_salt
from tallymill.operators.text.tokens import count_occurrences, count_words, words


def get_longest_words(documents: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` longest distinct words, measured in code points."""
    vocabulary = words(documents).distinct().withColumn("word_length", length("word"))
    return rank_top_k(vocabulary, "word", "word_length", k)


def mean_word_length(documents: DataFrame) -> DataFrame:
    """Return a single row with the total word count and mean word length."""
    mean_length = avg(length("word"))
    return words(documents).agg(
        count("*").alias("word_count"), mean_length.alias("mean_length")
    )


def get_latin_word_counts(counts: DataFrame) -> DataFrame:
    """Filter case-sensitive counts to words with only ASCII letters and sum them per lowercased word."""
    latin_counts = counts.filter(matches_pattern("word", LATIN))
    return latin_counts.groupBy(lower("word").alias("word_lower")).agg(
        F.sum("count").alias("count")
    )


def get_top_latin_words(documents: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent words with only ASCII letters, ignoring case."""
    return rank_top_k(
        get_latin_word_counts(words(documents).withColumn("count", lit(1))),
        "word_lower",
        "count",
        k,
    )


def count_capitalization(
    documents: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count total and capitalized occurrences per lowercased word, weighting each document by ``weight``."""
    weighted = documents.withColumn("weight", lit(1) if weight is None else weight)
    counts = (
        words(weighted, "weight").groupBy("word").agg(F.sum("weight").alias("count"))
    )
    return counts.groupBy(lower("word").alias("word_lower")).agg(
        F.sum("count").alias("total_count"),
        F.sum(starts_with_uppercase("word").cast("int") * col("count")).alias(
            "capitalized_count"
        ),
    )


def compute_word_frequencies(documents: DataFrame) -> DataFrame:
    """Rank all lowercased words by count, with their document frequency and cumulative share of occurrences."""
    counts = count_occurrences(
        documents, extract_words("text", lower=True), "word_lower"
    )
    ranked, totals = with_global_running_totals(
        counts,
        [desc("total_count"), "word_lower"],
        place=lit(1),
        covered=col("total_count"),
    )
    share = try_divide("covered", lit(totals["covered"]))
    return ranked.withColumn("cumulative_share", share).drop("covered")


def vocabulary_growth(
    documents: DataFrame, id_column: str, num_buckets: int = 100
) -> DataFrame:
    """Compute the growth of the lowercased vocabulary over about ``num_buckets`` equal-width id buckets.

    Returns one row per bucket that contains words, keyed by ``from_id``, with ``new_words`` and running totals.
    """
    min_id, max_id = documents.agg(F.min(id_column), F.max(id_column)).first()
    bucket_width = 1 if min_id is None else (max_id - min_id) // num_buckets + 1
    bucketed = documents.withColumn("from_id", bucket_start(id_column, bucket_width))
    word_counts = (
        words(bucketed, "from_id")
        .groupBy("from_id", lower("word").alias("word"))
        .count()
    )
    is_new = col("from_id") == F.min("from_id").over(Window.partitionBy("word"))
    bucket_counts = (
        word_counts.withColumn("is_new", is_new)
        .groupBy("from_id")
        .agg(F.sum("count").alias("count"), count_if("is_new").alias("new_words"))
    )
    totals = {"word_count": col("count"), "vocabulary_size": col("new_words")}
    return with_global_running_totals(bucket_counts, ["from_id"], **totals)[0].drop(
        "count"
    )


def cut_off_words(documents: DataFrame) -> DataFrame:
    """Count, per ``separator``, the words dropped because only the first word of each raw token is extracted."""
    return count_occurrences(documents, extract_inner_separators("text"), "separator")


def compute_word_length_stats(documents: DataFrame) -> DataFrame:
    """Compute the count and mean, lower median and max length of word occurrences, per alphabet and for ``all``."""
    histogram = (
        count_words(documents)
        .withColumn("alphabet", _explode_with_all_group(detect_alphabet("word")))
        .groupBy("alphabet", length("word").alias("length"))
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("alphabet")
    reaches_median = 2 * F.sum("count").over(window.orderBy("length")) >= F.sum(
        "count"
    ).over(window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy("alphabet")
        .agg(
            F.sum("count").alias("word_count"),
            (F.sum(col("count") * col("length")) / F.sum("count")).alias("mean_length"),
            F.min(when(col("past_half"), col("length"))).alias("median_length"),
            F.max("length").alias("max_length"),
        )
    )


def estimate_vocabulary_size(documents: DataFrame) -> DataFrame:
    """Return the word count and an HLL estimate of distinct lowercased words, per alphabet and for ``all``."""
    sketches = group_with_salt(
        words(documents).withColumn("alphabet", detect_alphabet("word")), ["alphabet"]
    ).agg(count("*").alias("word_count"), distinct_sketch(lower("word")).alias("seen"))
    merged = (
        sketches.withColumn("alphabet", _explode_with_all_group(col("alphabet")))
        .groupBy("alphabet")
        .agg(
            F.sum("word_count").alias("word_count"), hll_union_agg("seen").alias("seen")
        )
    )
    # Union the sketch with itself, because the estimate of a never-merged sketch depends on input order.
    estimate = hll_sketch_estimate(hll_union("seen", "seen"))
    return merged.select("alphabet", "word_count", estimate.alias("distinct_estimate"))


def estimate_frequent_words(documents: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every lowercased word above ``share`` of all occurrences, and none below ``share / 2``.

    Counts are approximate, with an error below ``share / 4`` of all occurrences. Memory use depends only on ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1")
    max_items_tracked = lit(int(12 / share))
    sketches = group_with_salt(
        documents.select(explode(extract_words("text", lower=True)).alias("word"))
    ).agg(
        count("*").alias("word_count"),
        call_function("approx_top_k_accumulate", col("word"), max_items_tracked).alias(
            "sketch"
        ),
    )
    # Spark cannot combine zero sketches. Grouping by a constant makes a corpus without words yield no rows instead.
    merged = sketches.groupBy(lit("corpus")).agg(
        F.sum("word_count").alias("word_count"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / share))
    )
    top_words = merged.select(
        inline(estimates).alias("word_lower", "count_estimate"), "word_count"
    )
    return top_words.filter(col("count_estimate") > 0.75 * share * col("word_count"))


def _explode_with_all_group(group_key: Column) -> Column:
    return explode(array(group_key, lit("all")))
