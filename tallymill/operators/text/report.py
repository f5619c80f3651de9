"""Standard word statistics at corpus, group and document level."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallymill.functions.words import (
    BASIC_UPPERCASE,
    LATIN,
    matches_pattern,
    lowercase_words,
    extract_words,
)
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.operators.text.abbreviations import filter_abbreviation_candidates
from tallymill.operators.text.lists import (
    exceeds_thresholds,
    tally,
    aggregate_word_usage,
)
from tallymill.operators.text.vocabulary import get_latin_word_counts
from tallymill.runtime import materialize


def build_corpus_report(
    documents: DataFrame, basic: bool = False, k: int = 20
) -> DataFrame:
    """Compute six statistics as rows of ``statistic``, ``word``, ``measure`` and ``hits``, scanning the text once.

    ``longest``, ``mean_length`` and ``top_latin`` have one row each. ``capitalized``, ``short`` and
    ``dotted`` contain the ``k`` most frequent words of those lists. The ``basic`` report recognizes only
    basic Latin and Cyrillic uppercase letters, and counts abbreviation candidates case-sensitively,
    regardless of context.
    """
    usage = materialize(aggregate_word_usage(documents))
    length, count = F.length("word"), col("count")
    mean_length = usage.agg(
        (F.sum(length * count) / F.sum(count)).alias("mean")
    ).dropna()
    hit_counts = (
        tally(usage, ["capitalized"], BASIC_UPPERCASE) if basic else tally(usage)
    )
    lists = _to_report_rows(
        hit_counts.filter(exceeds_thresholds()).select(
            "kind", "word_lower", "total_count", "hits"
        )
    )
    if basic:
        lists = lists.union(
            _to_report_rows(
                filter_abbreviation_candidates(usage).select("kind", "word", count)
            )
        )
    order_by = [desc("measure"), "word"]
    sections = [
        _to_report_rows(usage.select(lit("longest"), "word", length))
        .orderBy(order_by)
        .limit(1),
        _to_report_rows(mean_length.select(lit("mean_length"), lit(""), "mean")),
        _to_report_rows(get_latin_word_counts(usage).select(lit("top_latin"), "*"))
        .orderBy(order_by)
        .limit(1),
        get_top_k_per_group(lists, ["statistic"], order_by, k).drop("place"),
    ]
    return reduce(DataFrame.unionByName, sections)


def compute_group_word_stats(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute document count, word count, mean word length, longest word and top Latin word per group."""
    # Each document yields exactly one row whose word_no is 0 or null, so empty documents are counted too.
    occurrences = documents.select(
        *by, posexplode_outer(extract_words("text")).alias("word_no", "word")
    )
    word_counts = occurrences.groupBy(*by, "word").agg(
        count_if(coalesce("word_no", lit(0)) == 0).alias("documents"),
        F.count("word").alias("count"),
    )
    # All non-Latin words collapse into one row per group here, after map-side partial aggregation.
    subtotals = word_counts.groupBy(
        *by, when(matches_pattern("word", LATIN), lower("word")).alias("latin")
    ).agg(
        F.sum("documents").alias("documents"),
        F.sum("count").alias("count"),
        F.sum(F.length("word") * col("count")).alias("characters"),
        F.min(_word_rank_key(col("word"), F.length("word"))).alias("longest"),
    )
    return subtotals.groupBy(*by).agg(
        F.sum("documents").alias("document_count"),
        F.sum("count").alias("word_count"),
        try_divide(F.sum("characters"), F.sum("count")).alias("mean_length"),
        F.min("longest")["word"].alias("longest_word"),
        F.min(_word_rank_key(col("latin"), col("count")))["word"].alias(
            "top_latin_word"
        ),
    )


def compute_document_word_stats(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Compute word statistics per document, using array functions to avoid a shuffle."""
    latin_words = sort_array(
        lowercase_words(F.filter("words", lambda word: matches_pattern(word, LATIN)))
    )
    char_count = F.length(array_join("words", ""))
    longest = array_min(
        transform("words", lambda word: _word_rank_key(word, F.length(word)))
    )
    return documents.select(*keep_columns, extract_words("text").alias("words")).select(
        *keep_columns,
        size("words").cast("long").alias("word_count"),
        size(array_distinct(lowercase_words(col("words"))))
        .cast("long")
        .alias("distinct_words"),
        try_divide(char_count, size("words")).alias("mean_length"),
        longest["word"].alias("longest_word"),
        _most_frequent_word(latin_words).alias("top_latin_word"),
    )


def _to_report_rows(df: DataFrame) -> DataFrame:
    """Map columns by position to the report schema: statistic, word, measure and hits (null if absent)."""
    if "hits" not in df.columns:
        df = df.withColumn("hits", lit(None).cast("long"))
    renamed = df.toDF("statistic", "word", "measure", "hits")
    return renamed.withColumn("measure", col("measure").cast("double"))


def _word_rank_key(word: Column, score: Column) -> Column:
    """Build a sort key that orders by descending score, then by word. Null if the word is null."""
    return when(word.isNotNull(), struct((-score).alias("order"), word.alias("word")))


def _most_frequent_word(sorted_words: Column) -> Column:
    """Return the most frequent word in a sorted array, taking the first on ties."""

    def build_state(
        word: Column, run_length: Column, best: Column, best_run: Column
    ) -> Column:
        return struct(
            word.alias("word"),
            run_length.alias("run"),
            best.alias("best"),
            best_run.alias("best_run"),
        )

    def update_state(acc: Column, word: Column) -> Column:
        run_length = when(acc["word"] == word, acc["run"] + 1).otherwise(1)
        best = when(run_length > acc["best_run"], word).otherwise(acc["best"])
        return build_state(
            word, run_length, best, greatest(run_length, acc["best_run"])
        )

    null_word = lit(None).cast("string")
    return aggregate(
        sorted_words, build_state(null_word, lit(0), null_word, lit(0)), update_state
    )["best"]
