"""Grouping of inflected word forms and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, length, struct

from tallymill.functions.words import strip_diacritics
from tallymill.operators.graphs import find_forest_roots
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.text.vocabulary import count_capitalization
from tallymill.runtime import materialize


def group_word_forms(documents: DataFrame, min_length: int = 5) -> DataFrame:
    """Return each lowercased word of at least ``min_length`` code points with its group's label, size and count.

    Two words are linked if dropping the last code point of one or both makes them equal, and groups
    are the connected components. Pairwise edges are never built: each word's parent is its stem
    (the word without its last code point), so each group forms a single tree.
    """

    def stem(column: str) -> Column:
        return left(column, length(column) - 1)

    counts = count_capitalization(documents).filter(length("word_lower") >= min_length)
    vocabulary = materialize(
        counts.select("word_lower", "total_count", stem("word_lower").alias("node"))
    )
    # A stem only has a parent if it is itself a word in the vocabulary.
    stems = vocabulary.select("node").distinct()
    inner_nodes = stems.join(
        vocabulary.select(col("word_lower").alias("node")), "node", "left_semi"
    )
    roots = find_forest_roots(inner_nodes.withColumn("parent", stem("node")))
    members = vocabulary.join(roots, "node", "left").select(
        "word_lower", "total_count", coalesce("root", "node").alias("root")
    )
    groups = members.groupBy("root").agg(
        F.min("word_lower").alias("group_word"),
        count("*").alias("group_size"),
        F.sum("total_count").alias("group_count"),
    )
    return join_with_skew_handling(members, groups, ["root"], "group_size").drop("root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Return lowercased words that differ only in diacritics, each with its group's most frequent spelling."""
    counts = count_capitalization(documents).select("word_lower", "total_count")
    vocabulary = materialize(counts.withColumn("bare", strip_diacritics("word_lower")))
    groups = vocabulary.groupBy("bare").agg(
        F.min(struct(-col("total_count"), "word_lower"))["word_lower"].alias(
            "usual_spelling"
        ),
        count("*").alias("spellings"),
        F.sum("total_count").alias("group_count"),
    )
    return join_with_skew_handling(
        vocabulary, groups.filter(col("spellings") > 1), ["bare"], "spellings"
    ).drop("bare")
