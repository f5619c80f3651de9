"""Jobs over packed integer files."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, explode, isnotnull, isnull, lit

from tallymill.functions.integers import uint32_rejection_reason
from tallymill.operators.integers import (
    compute_dataset_totals,
    compute_file_totals,
    sort_values,
)
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ordered import with_global_running_totals
from tallymill.sources.packed import (
    RECORD_BYTES,
    list_files,
    read_packed,
    read_packed_arrays,
    validate_files,
    get_skipped_files,
    task_count,
    sum_valid_bytes,
)
from tallymill.sources.packed_writer import (
    write_packed_files,
    write_packed,
    write_random,
)
from tallymill.sources.publishing import resolve_current_paths, replacing

log = logging.getLogger(__name__)

# 2 GiB of records.
DEFAULT_VALUE_COUNT = 536_870_912

_INDEX_NAME = "index"


class PackedOutput(NamedTuple):
    """The number of values written, and the rejected input with a reason for each row."""

    value_count: int
    left_out: DataFrame


class PackedScan(NamedTuple):
    """The records read from valid files, and the skipped files with a reason for each."""

    records: DataFrame
    skipped: DataFrame


def generate(
    spark: SparkSession, folder: str, count: int = DEFAULT_VALUE_COUNT, seed: int = 0
) -> int:
    """Overwrite the dataset in ``folder`` with ``count`` random values and return the number of bytes written."""
    byte_count = write_random(spark, folder, count, seed) * RECORD_BYTES
    log.info("Wrote %d bytes of random values to %s", byte_count, folder)
    return byte_count


def summarize(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Return each file's status and, for valid files, the count, exact sum, minimum and maximum."""
    return compute_file_totals(list_files(spark, paths))


def total(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Return the count, exact sum, minimum and maximum across all files. Raise if any file is invalid."""
    files = list_files(spark, paths)
    validate_files(files)
    return compute_dataset_totals(files).drop("rejected_count")


def scan(spark: SparkSession, paths: Sequence[str] | DataFrame) -> PackedScan:
    """Read files of any size as rows of ``file_name``, ``pos`` and ``value``, skipping invalid files."""
    files = list_files(spark, paths)
    return PackedScan(
        read_packed(files), _log_rejected(get_skipped_files(files), "status", "files")
    )


def export(
    df: DataFrame, folder: str, column: str = "value", id_column: str = "row_id"
) -> PackedOutput:
    """Overwrite the dataset in ``folder`` with an integer column, rejecting values that do not fit in a uint32."""
    validated = df.select(
        id_column, column, uint32_rejection_reason(col(column)).alias("reason")
    )
    value_count = write_packed(validated.filter(isnull("reason")), folder, column)
    log.info("Wrote %d values to %s", value_count, folder)
    return PackedOutput(
        value_count,
        _log_rejected(validated.filter(isnotnull("reason")), "reason", "rows"),
    )


def sort(files: DataFrame, folder: str) -> PackedOutput:
    """Overwrite the dataset in ``folder`` with the input values, sorted ascending across files in name order."""
    num_partitions = task_count(files.sparkSession, sum_valid_bytes(files))
    value_count = write_packed(sort_values(read_packed(files), num_partitions), folder)
    log.info("Wrote %d sorted values to %s", value_count, folder)
    return PackedOutput(
        value_count, _log_rejected(get_skipped_files(files), "status", "files")
    )


def compact(files: DataFrame, folder: str) -> PackedOutput:
    """Compact the listed files, in name order, into a few large files that overwrite the dataset in ``folder``.

    An index of each source file's position is published with the data; see ``read_index``.
    """
    spark = files.sparkSession
    order = ["file_name", "first_pos"]
    chunks = read_packed_arrays(files).repartitionByRange(
        task_count(spark, sum_valid_bytes(files)), *order
    )
    with replacing(spark, folder) as path:
        value_count = write_packed_files(
            chunks.sortWithinPartitions(order).select(explode("values").alias("value")),
            path,
        )
        _build_index(files).write.parquet(f"{path}/{_INDEX_NAME}")
    log.info("Wrote %d values to %s", value_count, folder)
    return PackedOutput(
        value_count, _log_rejected(get_skipped_files(files), "status", "files")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a compacted dataset's index: ``first_pos`` and ``value_count`` for each source ``file_name``."""
    return spark.read.parquet(
        *(f"{path}/{_INDEX_NAME}" for path in resolve_current_paths(spark, folder))
    )


def read_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as a single sequence of ``pos`` and ``value``, concatenating its files in name order."""
    files = list_files(spark, [folder])
    records = join_with_skew_handling(
        read_packed(files), _build_index(files), ["file_name"], "value_count"
    )
    return records.select((col("first_pos") + col("pos")).alias("pos"), "value")


def _build_index(files: DataFrame) -> DataFrame:
    """Compute each valid file's start position when the files are concatenated in name order."""
    value_count = call_function("div", col("byte_count"), lit(RECORD_BYTES)).alias(
        "value_count"
    )
    sizes = files.filter(col("status") == "ok").select("file_name", value_count)
    offsets, _ = with_global_running_totals(
        sizes, ["file_name"], end=col("value_count")
    )
    return offsets.select(
        "file_name", (col("end") - col("value_count")).alias("first_pos"), "value_count"
    )


def _log_rejected(
    rejected: DataFrame, reason_column: str, item_label: str
) -> DataFrame:
    for reason, count in sorted(rejected.groupBy(reason_column).count().collect()):
        log.warning("Left out %d %s: %s", count, item_label, reason)
    return rejected
