"""Tokenization and word counts. Adjacent words are read from each document's token array to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from tallymill.functions.words import extract_words_with_positions, extract_words


def words(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode documents into one row per ``word`` occurrence, passing through ``keep_columns``."""
    return documents.select(*keep_columns, explode(extract_words("text")).alias("word"))


def count_words(documents: DataFrame, *by: str) -> DataFrame:
    """Return the ``count`` of each case-sensitive ``word``. Case and pattern checks are cheaper after this step."""
    return words(documents, *by).groupBy(*by, "word").count()


def count_words_per_document(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the ``count`` of each ``word_lower`` per document by run-length encoding its sorted words."""

    def get_run_end(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get("words", index + 1)), index + 1)

    sorted_words = documents.select(
        *keep_columns, sort_array(extract_words("text", lower=True)).alias("words")
    )
    runs = sorted_words.withColumn(
        "ends", array_compact(transform("words", get_run_end))
    )
    exploded = runs.select("*", posexplode_outer("ends").alias("run", "end")).filter(
        isnotnull("run")
    )
    start = coalesce(get("ends", col("run") - 1), lit(0))
    count = (col("end") - start).cast("long")
    return exploded.select(
        *keep_columns, get("words", start).alias("word_lower"), count.alias("count")
    )


def extract_word_contexts(
    documents: DataFrame, *keep_columns: str, lower: bool = False
) -> DataFrame:
    """Return ``prev``, ``word`` and ``next`` per occurrence; ``word_no`` is its 0-based index in the document."""
    return _explode_with_neighbours(
        documents, extract_words("text", lower), keep_columns
    )


def tokenize(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``pos``, ``word`` and ``word_length`` per occurrence. Non-word tokens leave gaps in ``pos``."""
    tokens = documents.select(
        *keep_columns, inline(extract_words_with_positions("text"))
    )
    return tokens.withColumn("word_length", length("word"))


def extract_token_neighbours(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``pos``, ``prev``, ``word`` and ``next`` per occurrence. Neighbours skip non-word tokens."""
    tokens = _explode_with_neighbours(
        documents, extract_words_with_positions("text"), keep_columns
    )
    word_columns = (
        col(f"{name}.word").alias(name) for name in ("prev", "word", "next")
    )
    return tokens.select(*keep_columns, "word.pos", *word_columns)


def count_occurrences(
    documents: DataFrame, items: Column, output_column: str
) -> DataFrame:
    """Return the ``total_count`` and document frequency (``line_count``) of each value in the ``items`` arrays.

    Appending each document's distinct items to its full array lets one aggregation compute both
    without shuffling document ids.
    """
    exploded = documents.select(items.alias("items")).select(
        size("items").alias("occurrences"),
        posexplode(concat("items", array_distinct("items"))).alias(
            "index", output_column
        ),
    )
    is_occurrence = col("index") < col("occurrences")
    return exploded.groupBy(output_column).agg(
        count_if(is_occurrence).alias("total_count"),
        count_if(~is_occurrence).alias("line_count"),
    )


def _explode_with_neighbours(
    documents: DataFrame, items: Column, keep_columns: tuple[str, ...]
) -> DataFrame:
    # A non-outer explode would make Spark tokenize a second time just to filter out empty arrays.
    tokenized = documents.select(*keep_columns, items.alias("items"))
    exploded = tokenized.select("*", posexplode_outer("items").alias("word_no", "word"))
    return exploded.filter(isnotnull("word_no")).select(
        *keep_columns,
        "word_no",
        get("items", col("word_no") - 1).alias("prev"),
        "word",
        get("items", col("word_no") + 1).alias("next"),
    )
