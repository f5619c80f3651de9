"""Maintain lists of capitalised words and stable abbreviations from a stream of articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.text.lists import (
    exceeds_thresholds,
    tally,
    extract_word_occurrences,
)
from tallymill.runtime import materialize
from tallymill.sources.corpus import parse_articles
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import read_file_stream, write_stream_to_store

WORD_LISTS = Table(
    "word_lists",
    "kind string, word_lower string, total_count bigint, hits bigint",
    key=("kind", "word_lower"),
)


def read_article_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream articles from the dump files that land in a folder."""
    return parse_articles(
        read_file_stream(spark, path, "line string", "text", any_order=True)
    )


def keep_word_lists(
    documents: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``WORD_LISTS``.

    Counts for every word are held in streaming state. Words are added and removed as their counts change.
    """

    def apply_batch(updates: DataFrame, store: Store) -> None:
        # A word with no hits has never been on a list, so there is nothing to upsert or delete.
        updates = materialize(updates.filter("hits > 0"))
        deletes = updates.filter(~exceeds_thresholds()).join(
            store.read(WORD_LISTS), list(WORD_LISTS.key), "left_semi"
        )
        store.revise(WORD_LISTS, updates.filter(exceeds_thresholds()), stale=deletes)

    return write_stream_to_store(
        tally(extract_word_occurrences(documents)),
        folder,
        apply_batch,
        every,
        output_mode="update",
    )
