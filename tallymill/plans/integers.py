"""Queries over ``packed_files`` and ``raw_integers``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad

from tallymill.jobs import packed
from tallymill.operators import integers, randomness
from tallymill.plans.sql_parts import INTEGER_TOTAL_AGGS, PACKED_RECORDS
from tallymill.runtime import scratch_folder
from tallymill.sources.inputs import read_input_table
from tallymill.sources.packed import (
    RECORD_BYTES,
    list_inline_files,
    list_files,
    read_packed,
)
from tallymill.sources.tables import write_table

SEED = 42


def _read_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_inline_files(read_input_table(spark, folder, "packed_files"))


def generate_packed_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write a random dataset the size of ``packed_files`` and return its summary statistics."""
    byte_count = (
        _read_packed_files(spark, folder).agg(F.sum("byte_count")).first()[0] or 0
    )
    output_dir = scratch_folder(spark, "generated")
    bytes_written = packed.generate(spark, output_dir, byte_count // RECORD_BYTES, SEED)
    return integers.compute_dataset_totals(list_files(spark, [output_dir])).select(
        "value_count",
        lit(bytes_written).cast("long").alias("byte_count"),
        "total_sum",
        "min_value",
        "max_value",
    )


def random_uint32_values(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one seeded random uint32 value per row of ``raw_integers``."""
    return integers.generate_random_values(
        spark, read_input_table(spark, folder, "raw_integers").count(), SEED
    )


def exact_integer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, exact sum, min and max of ``raw_integers``, whose sum overflows 64 bits."""
    return integers.compute_integer_stats(
        read_input_table(spark, folder, "raw_integers")
    )


EXACT_INTEGER_STATS_SQL = (
    f"SELECT count(value) AS value_count, {INTEGER_TOTAL_AGGS} FROM raw_integers"
)


def packed_dataset_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact sum, min and max across valid packed files, and count rejected files."""
    return integers.compute_dataset_totals(_read_packed_files(spark, folder))


PACKED_DATASET_TOTALS_SQL = f"""
    SELECT count(DISTINCT file_name) AS file_count,
           (SELECT count(*) FROM packed_files) - file_count AS rejected_count,
           count(*) AS value_count, {INTEGER_TOTAL_AGGS}
    FROM {PACKED_RECORDS}"""


def export_packed_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``raw_integers`` as packed files, save rejected rows separately and return the exported records."""
    output_dir = scratch_folder(spark, "exported")
    export_result = packed.export(
        read_input_table(spark, folder, "raw_integers"), f"{output_dir}/values"
    )
    write_table(export_result.left_out, f"{output_dir}/rejected")
    records = read_packed(list_files(spark, [f"{output_dir}/values"]))
    return records.select(
        "value", lpad(F.hex("value"), 2 * RECORD_BYTES, "0").alias("record_hex")
    )


EXPORT_PACKED_INTEGERS_SQL = """
    SELECT value, printf('%08X', value) AS record_hex
    FROM raw_integers WHERE value BETWEEN 0 AND 4294967295"""


def sort_packed_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all packed values into new packed files and read them back in order."""
    output_dir = scratch_folder(spark, "sorted")
    packed.sort(_read_packed_files(spark, folder), output_dir)
    return packed.read_sequence(spark, output_dir)


SORT_PACKED_INTEGERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY value) - 1 AS pos, value FROM {PACKED_RECORDS}"""


def compact_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the packed files into a few large files and return the stored index of source file offsets."""
    output_dir = scratch_folder(spark, "compacted")
    packed.compact(_read_packed_files(spark, folder), output_dir)
    return packed.read_index(spark, output_dir)


COMPACT_PACKED_FILES_SQL = f"""
    SELECT file_name, min(place) AS first_pos, count(*) AS value_count
    FROM (SELECT *, row_number() OVER (ORDER BY file_name, pos) - 1 AS place FROM {PACKED_RECORDS})
    GROUP BY file_name"""


def packed_uniformity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each packed file's histogram and run a chi-square test for uniformity."""
    return randomness.uniformity_check(_read_packed_files(spark, folder))


PACKED_UNIFORMITY_CHECK_SQL = f"""
    SELECT *,
           list_sum([pow(n - value_count / 16, 2) / (value_count / 16) FOR n IN bin_counts]) AS chi_square,
           CASE WHEN value_count >= 80 THEN chi_square > 37.697 END AS suspect
    FROM (SELECT file_name, value_count, [coalesce(bins[bin], 0)::BIGINT FOR bin IN range(16)] AS bin_counts
          FROM (SELECT file_name, count(*) AS value_count, histogram(value // 268435456) AS bins
                FROM {PACKED_RECORDS} GROUP BY ALL))"""


def packed_bit_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the varying bit positions and trailing zero records in each packed file."""
    return randomness.bit_usage(_read_packed_files(spark, folder))


PACKED_BIT_USAGE_SQL = f"""
    WITH tails AS (
        SELECT *, max(value) OVER (PARTITION BY file_name ORDER BY pos DESC) = 0 AS in_tail
        FROM {PACKED_RECORDS})
    SELECT file_name, count(*) AS value_count,
           bit_count(bit_or(value) & bit_or(~value))::INT AS changing_bits,
           count(*) FILTER (in_tail) AS trailing_zeros
    FROM tails GROUP BY file_name"""


def packed_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run a difference-sign test on each packed file to detect non-random ordering."""
    return randomness.check_order_randomness(_read_packed_files(spark, folder))


PACKED_ORDER_CHECK_SQL = f"""
    SELECT file_name, count(*) AS value_count,
           count(*) FILTER (step > 0) AS rises, count(*) FILTER (step < 0) AS falls,
           (rises - falls) / sqrt((value_count + 1) / 3) AS deviation,
           CASE WHEN value_count >= 80 THEN abs(deviation) > 3.291 END AS suspect
    FROM (SELECT *, value - lag(value) OVER (PARTITION BY file_name ORDER BY pos) AS step
          FROM {PACKED_RECORDS})
    GROUP BY file_name"""


def duplicate_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate packed files, whose values would be double-counted."""
    return randomness.find_duplicate_files(_read_packed_files(spark, folder))


DUPLICATE_PACKED_FILES_SQL = """
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_name,
           octet_length(content) AS byte_count
    FROM packed_files WHERE byte_count > 0 AND byte_count % 4 = 0 QUALIFY file_name <> original_name"""


def packed_exact_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles 0 through 100 of all packed values."""
    return integers.compute_exact_percentiles(
        read_packed(_read_packed_files(spark, folder))
    )


PACKED_EXACT_PERCENTILES_SQL = f"""
    WITH ranked AS (SELECT row_number() OVER (ORDER BY value) AS value_rank, value FROM {PACKED_RECORDS})
    SELECT percentile::INT AS percentile, value_rank, value
    FROM range(101) AS wanted(percentile)
    JOIN ranked ON value_rank = greatest(1, (percentile * (SELECT count(*) FROM ranked) + 99) // 100)"""


def approx_packed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count and quartiles of all packed values."""
    return integers.compute_approx_profile(
        read_packed(_read_packed_files(spark, folder))
    )
