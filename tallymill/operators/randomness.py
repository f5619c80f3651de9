"""Checks that detect packed files whose values are not independent and random.

Each check takes a file list, computes a few statistics per block and aggregates them per file.
"""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count_if,
    lag,
    lit,
    sqrt,
    when,
    xxhash64,
)

from tallymill.operators.joins import join_with_skew_handling
from tallymill.runtime import materialize
from tallymill.sources.packed import RECORD_BYTES, compute_block_stats

# Uniformity test parameters: the number of equal-width bins, the minimum sample size for an expected
# count of five per bin, and the chi-square critical value for 15 degrees of freedom at p = 0.001.
NUM_BINS = 16
MIN_SAMPLE_SIZE = 80
CHI_SQUARE_THRESHOLD = 37.697
# Two-tailed critical z-score at p = 0.001.
Z_SCORE_THRESHOLD = 3.291

_BIN_SHIFT = 28


def uniformity_check(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Return each valid file's histogram and chi-square statistic, and whether it fails the uniformity test."""

    def compute_histogram(values: np.ndarray) -> np.ndarray:
        return np.bincount(values >> _BIN_SHIFT, minlength=NUM_BINS)

    bin_cols = [f"bin_{index}" for index in range(NUM_BINS)]
    blocks = compute_block_stats(files, compute_histogram, bin_cols, block_bytes)
    file_stats = blocks.groupBy("file_name").agg(
        F.sum("value_count").alias("value_count"),
        array(*map(F.sum, bin_cols)).alias("bin_counts"),
    )
    expected = col("value_count") / NUM_BINS
    sum_of_squares = aggregate(
        "bin_counts", lit(0.0), lambda acc, count: acc + (count - expected) ** 2
    )
    is_suspect = when(
        col("value_count") >= MIN_SAMPLE_SIZE, col("chi_square") > CHI_SQUARE_THRESHOLD
    )
    return file_stats.withColumn("chi_square", sum_of_squares / expected).withColumn(
        "suspect", is_suspect
    )


def bit_usage(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """For each valid file, count how many of the 32 bits vary and how many trailing values are zero.

    These reveal the two usual causes of a failed uniformity check: a generator with too few
    bits, and a preallocated file that was only partially written.
    """

    def compute_bit_stats(values: np.ndarray) -> tuple:
        or_mask = np.bitwise_or.reduce(values)
        and_mask = np.bitwise_and.reduce(values)
        return or_mask, and_mask, len(values) - (values[::-1] != 0).argmax()

    blocks = compute_block_stats(
        files, compute_bit_stats, ["ever", "always", "written"], block_bytes
    )
    written_count = F.max(
        when(col("ever") != 0, col("first_pos") + col("written")).otherwise(0)
    )
    return blocks.groupBy("file_name").agg(
        F.sum("value_count").alias("value_count"),
        bit_count(bit_or("ever").bitwiseXOR(bit_and("always"))).alias("changing_bits"),
        (F.sum("value_count") - written_count).alias("trailing_zeros"),
    )


def check_order_randomness(
    files: DataFrame, block_bytes: int | None = None
) -> DataFrame:
    """Count increases and decreases between consecutive values in each valid file. Sorted files never decrease.

    Uniform values are not necessarily independent. ``deviation`` is the z-score of ``rises - falls``
    under a random ordering, and ``suspect`` is null for files too short to test.
    """

    def compute_order_stats(values: np.ndarray) -> tuple:
        previous, current = values[:-1], values[1:]
        return (
            values[0],
            values[-1],
            np.count_nonzero(current > previous),
            np.count_nonzero(current < previous),
        )

    blocks = compute_block_stats(
        files, compute_order_stats, ["first", "last", "rises", "falls"], block_bytes
    )
    boundary_diff = col("first") - lag("last").over(
        Window.partitionBy("file_name").orderBy("first_pos")
    )
    blocks_with_diff = blocks.withColumn("seam", boundary_diff)
    file_stats = blocks_with_diff.groupBy("file_name").agg(
        F.sum("value_count").alias("value_count"),
        (F.sum("rises") + count_if(col("seam") > 0)).alias("rises"),
        (F.sum("falls") + count_if(col("seam") < 0)).alias("falls"),
    )
    z_score = (col("rises") - col("falls")) / sqrt((col("value_count") + 1) / 3)
    is_suspect = when(
        col("value_count") >= MIN_SAMPLE_SIZE, F.abs(z_score) > Z_SCORE_THRESHOLD
    )
    return file_stats.withColumns({"deviation": z_score, "suspect": is_suspect})


def find_duplicate_files(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Return valid files that duplicate another. ``original_name`` is the smallest name with the same content.

    Each file's 128-bit fingerprint combines the hashes and offsets of its blocks, so files of any
    size can be compared without shuffling their content.
    """

    def hash_block(values: np.ndarray) -> np.ndarray:
        return np.frombuffer(hashlib.blake2b(values, digest_size=16).digest(), np.int64)

    hash_cols = ["low", "high"]
    blocks = compute_block_stats(files, hash_block, hash_cols, block_bytes)
    file_hashes = materialize(
        blocks.groupBy("file_name").agg(
            (F.sum("value_count") * RECORD_BYTES).alias("byte_count"),
            *(bit_xor(xxhash64(name, "first_pos")).alias(name) for name in hash_cols),
        )
    )
    fingerprint = ["byte_count", *hash_cols]
    hash_groups = file_hashes.groupBy(fingerprint).agg(
        F.min("file_name").alias("original_name"), F.count("*").alias("files")
    )
    duplicates = join_with_skew_handling(
        file_hashes, hash_groups.filter(col("files") > 1), fingerprint, "files"
    )
    return duplicates.filter("file_name != original_name").select(
        "file_name", "original_name", "byte_count"
    )
