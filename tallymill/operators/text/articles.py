"""Per-article text analysis: TF-IDF keyword extraction and revision diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    broadcast,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    rint,
    size,
)

from tallymill.functions.times import to_epoch_micros
from tallymill.functions.words import has_letter, extract_words
from tallymill.operators.joins import join_with_skew_handling, fits_broadcast
from tallymill.operators.ordered import split_skewed_groups
from tallymill.operators.ranking import get_latest_per_key, get_top_k_per_group
from tallymill.operators.text.tokens import count_words_per_document
from tallymill.runtime import materialize

# Scores that are equal when rounded to this many decimal places rank as ties.
_SCORE_DECIMALS = 9
_BASE_REVISION_ID = -(2**63)


def extract_keywords(documents: DataFrame, id_column: str, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` lowercased words by TF-IDF, ignoring words without a letter.

    ``score`` is the word's count in the document times the log of its inverse document frequency.
    """
    doc_terms = documents.select(
        explode(array_distinct(extract_words("text", lower=True))).alias("word_lower")
    )
    doc_freqs = (
        doc_terms.filter(has_letter("word_lower"))
        .groupBy("word_lower")
        .agg(count("*").alias("line_count"))
    )
    term_freqs = count_words_per_document(documents, id_column)
    score = col("count") * log(documents.count() / col("line_count"))
    scored = join_with_skew_handling(
        term_freqs, doc_freqs, ["word_lower"], "line_count"
    ).withColumn("score", score)
    order_by = [rint(col("score") * 10**_SCORE_DECIMALS).desc(), "word_lower"]
    keywords = get_top_k_per_group(scored, [id_column], order_by, k)
    return keywords.select(
        id_column, "place", "word_lower", "count", "line_count", "score"
    )


def diff_revisions(
    articles: DataFrame, revisions: DataFrame, id_column: str
) -> DataFrame:
    """Return word counts before and after each revision, and counts of distinct words added and removed.

    Use this to detect blanked or rewritten articles before they affect the word counts. A URL's first
    revision is compared with its latest article by ``id_column``, or flagged ``is_new`` if there is none.
    """
    urls = revisions.select("url").distinct()
    candidates = (
        articles.join(broadcast(urls), "url", "left_semi")
        if fits_broadcast(urls)
        else articles
    )
    base_articles = get_latest_per_key(candidates, ["url"], [id_column]).join(
        urls, "url"
    )
    revised = revisions.select(
        "url", to_epoch_micros("revised_at").alias("saved"), "revision_id", "text"
    )
    versions = revised.union(
        base_articles.select("url", lit(_BASE_REVISION_ID), id_column, "text")
    )
    history = split_skewed_groups(
        materialize(versions), ["url"], ["saved", "revision_id"]
    )
    version_pairs = (
        history.with_previous(old_id="revision_id", old_text="text")
        .rows.filter(col("saved") > _BASE_REVISION_ID)
        .withColumns(
            {
                "old": extract_words("old_text", lower=True),
                "new": extract_words("text", lower=True),
            }
        )
    )
    return version_pairs.select(
        "revision_id",
        "url",
        isnull("old_id").alias("is_new"),
        size("old").alias("words_before"),
        size("new").alias("words_after"),
        size(array_except("new", "old")).alias("added_words"),
        size(array_except("old", "new")).alias("removed_words"),
    )
