"""Running totals over a stream of packed integer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.integers import EXACT_DECIMAL_TYPE
from tallymill.operators.integers import compute_dataset_totals
from tallymill.sources.files import qualify_path
from tallymill.sources.listing import list_files_recursively
from tallymill.sources.packed import list_inline_files, list_files
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import read_binary_file_stream, write_stream_to_store

TOTALS = Table(
    "totals",
    "file_count bigint, rejected_count bigint, value_count bigint, "
    f"total_sum {EXACT_DECIMAL_TYPE}, min_value bigint, max_value bigint",
)
EMPTY_FILES = Table("empty_files", "path string")

# Hadoop's suffix for a file that is still being copied.
_COPYING_SUFFIX = "._COPYING_"
_MERGE_AGGREGATES = {
    "file_count": F.sum,
    "rejected_count": F.sum,
    "value_count": F.sum,
    "total_sum": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}


def keep_totals(
    arrivals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the single-row ``TOTALS`` table.

    Each input row has a ``file_name`` and either its ``content`` or, for files of any size, its ``path``.
    """
    return write_stream_to_store(arrivals, folder, _add_to_totals, every)


def start_folder_totals_stream(
    spark: SparkSession, path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Like ``keep_totals``, for the files that land under ``path``.

    Spark triggers a batch for a zero-byte file but emits no row for it. Each batch therefore lists
    these files itself, counts the new ones as rejected, and records them in ``EMPTY_FILES``.
    """
    path = qualify_path(spark, path)

    def apply_batch(batch: DataFrame, store: Store) -> None:
        is_empty = (col("byte_count") == 0) & ~col("path").endswith(_COPYING_SUFFIX)
        empty_files = (
            list_files_recursively(spark, [path])
            .filter(is_empty)
            .join(store.read(EMPTY_FILES), "path", "left_anti")
        )
        arrivals = batch.unionByName(store.append(EMPTY_FILES, empty_files))
        _add_to_totals(arrivals.withColumn("file_name", col("path")), store)

    return write_stream_to_store(
        read_binary_file_stream(spark, path).select("path"), folder, apply_batch, every
    )


def _add_to_totals(arrivals: DataFrame, store: Store) -> None:
    files = (
        list_inline_files(arrivals)
        if "content" in arrivals.columns
        else list_files(store.spark, arrivals)
    )
    partial_totals = store.read(TOTALS).unionByName(compute_dataset_totals(files))
    store.replace(
        TOTALS,
        partial_totals.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items())
        ),
    )
