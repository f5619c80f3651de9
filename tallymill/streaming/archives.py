"""Streaming ingestion of daily archives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, row_number, substring_index, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.archives import TICKS, with_stored_counts
from tallymill.operators.joins import broadcast_if_small
from tallymill.runtime import materialize
from tallymill.sources.archives import (
    DAY_KEY,
    REPORT_SCHEMA,
    identify_archives,
    load_archives,
)
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import read_binary_file_stream, write_stream_to_store

ARCHIVE_REPORTS = Table("verdicts", REPORT_SCHEMA)


def read_archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the paths of ZIP files landing under a folder. Tasks open the files, so they can be any size."""
    return read_binary_file_stream(spark, path, "*.zip").select(
        substring_index("path", "/", -2).alias("archive_path"), col("path").alias("uri")
    )


def ingest_arrivals(
    arrivals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming archive's ticks to ``TICKS`` and its load report to ``ARCHIVE_REPORTS``.

    Each input row has an ``archive_path``, and either a ``uri`` or ``http_status`` and ``content``. A
    day's archives are tried sequentially until one loads, within a batch or across batches. A later
    archive can therefore backfill a failed day, but never duplicates a loaded one.
    """
    sort_key = (
        col("uri") if "uri" in arrivals.columns else xxhash64("http_status", "content")
    )

    def load(archives: DataFrame, store: Store) -> DataFrame:
        result = load_archives(archives, store.draft())
        store.hand_over(result.folder, TICKS)
        return store.append(ARCHIVE_REPORTS, result.report)

    def apply_batch(batch: DataFrame, store: Store) -> None:
        is_loaded = col("status") == "ok"
        pending_days = (
            batch.groupBy(DAY_KEY)
            .count()
            .join(store.read(ARCHIVE_REPORTS).filter(is_loaded), DAY_KEY, "left_anti")
        )
        pending_days = materialize(pending_days)
        candidates = batch.join(broadcast_if_small(pending_days), DAY_KEY)
        load(candidates.filter("count = 1"), store)
        if pending_days.filter("count > 1").isEmpty():
            return
        attempt_order = row_number().over(Window.partitionBy(DAY_KEY).orderBy(sort_key))
        remaining = candidates.filter("count > 1")
        while not (
            remaining := materialize(remaining.withColumn("turn", attempt_order))
        ).isEmpty():
            reports = load(remaining.filter("turn = 1"), store)
            remaining = remaining.filter("turn > 1").join(
                reports.filter(is_loaded), DAY_KEY, "left_anti"
            )

    return write_stream_to_store(
        identify_archives(arrivals), folder, apply_batch, every
    )


def read_ingestion_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archive seen, with a ``loaded`` flag and the count and ID range of its stored ticks."""
    store = Store(spark, folder)
    days = (
        store.read(ARCHIVE_REPORTS)
        .groupBy(DAY_KEY)
        .agg(bool_or(col("status") == "ok").alias("loaded"))
    )
    return with_stored_counts(days, store)
