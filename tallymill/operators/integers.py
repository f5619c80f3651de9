"""Generate, profile and sort large integer datasets."""

import bisect
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftright,
)

from tallymill.functions.integers import EXACT_DECIMAL_TYPE, exact_sum, random_uint32
from tallymill.operators.sketches import (
    distinct_sketch,
    group_with_salt,
    merged_quantile_sketch,
    quantile_sketch,
    quantiles_from_sketch,
)
from tallymill.sources.packed import RECORD_BYTES, compute_block_stats, task_count

_RANGE_SHIFT = 20
_PERCENTILE_TARGET_SCHEMA = pa.schema(
    {
        "percentile": pa.int32(),
        "value_rank": pa.int64(),
        "range": pa.int64(),
        "rank_in_range": pa.int64(),
    }
)


def generate_random_values(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` rows of ``pos`` and a uniform 32-bit ``value``, reproducible across clusters and retries."""
    if count < 0:
        raise ValueError(f"Cannot make {count} values")
    positions = spark.range(0, count, 1, task_count(spark, count * RECORD_BYTES))
    return positions.select(
        col("id").alias("pos"), random_uint32("id", seed).alias("value")
    )


def compute_integer_stats(df: DataFrame, column: str = "value") -> DataFrame:
    """Return one row with the count, exact sum, min and max of a column's non-null values."""
    return df.agg(
        F.count(column).alias("value_count"),
        exact_sum(col(column)).alias("total_sum"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def compute_file_totals(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Return each listed packed file's status and, for valid files, the count, exact sum, min and max."""
    stats = _get_file_and_block_stats(files, block_bytes)
    metadata_aggs = [F.max(name).alias(name) for name in ("status", "byte_count")]
    return stats.groupBy("file_name").agg(
        *metadata_aggs, F.sum("value_count").alias("value_count"), *_total_aggs()
    )


def compute_dataset_totals(
    files: DataFrame, block_bytes: int | None = None
) -> DataFrame:
    """Return one row with the valid and rejected file counts and the totals over all values."""
    return _get_file_and_block_stats(files, block_bytes).agg(
        count_if(col("status") == "ok").alias("file_count"),
        count_if(col("status") != "ok").alias("rejected_count"),
        coalesce(F.sum("value_count"), lit(0)).alias("value_count"),
        *_total_aggs(),
    )


def compute_exact_percentiles(records: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles 0 to 100 of unsigned 32-bit values without a global sort.

    The first pass builds a histogram of 4096 equal-width ranges to locate each target rank.
    The second counts individual values in the target ranges only. Each range has at most
    about a million distinct values, regardless of its row count.
    """
    values = records.select("value", shiftright("value", _RANGE_SHIFT).alias("range"))
    targets = _locate_percentile_targets(
        dict(values.groupBy("range").count().collect())
    )
    candidates = values.filter(col("range").isin(targets["range"].to_pylist()))
    counts = candidates.groupBy("range", "value").count()
    ranked = counts.withColumn(
        "last_rank", F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    )
    matches_rank = col("rank_in_range").between(
        col("last_rank") - col("count") + 1, col("last_rank")
    )
    targets_df = broadcast(records.sparkSession.createDataFrame(targets))
    return (
        ranked.join(targets_df, "range")
        .filter(matches_rank)
        .select("percentile", "value_rank", "value")
    )


def compute_approx_profile(records: DataFrame) -> DataFrame:
    """Return one row with the exact count, approximate distinct count and approximate quartiles."""
    hll_sketch = distinct_sketch(col("value")).alias("seen")
    partial_sketches = group_with_salt(records).agg(
        *quantile_sketch("value", "bigint"), hll_sketch
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("seen"))
    merged = partial_sketches.agg(
        *merged_quantile_sketch("bigint"), distinct_estimate.alias("distinct_estimate")
    )
    quartiles = quantiles_from_sketch("bigint", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return merged.select("value_count", "distinct_estimate", *quartiles)


def sort_values(records: DataFrame, partitions: int) -> DataFrame:
    """Sort values in ascending order across partitions. Salting lets a very frequent value span several."""
    partitioned = records.select(
        "value", F.hash("file_name", "pos").alias("tie")
    ).repartitionByRange(partitions, "value", "tie")
    return partitioned.select("value").sortWithinPartitions("value")


def _locate_percentile_targets(histogram: dict[int, int]) -> pa.Table:
    """Return the global rank, histogram range and rank within that range for each of the 101 percentiles."""
    ranges = sorted(histogram)
    offsets = list(itertools.accumulate((histogram[key] for key in ranges), initial=0))
    targets = []
    for percentile in range(101) if histogram else []:
        rank = max(1, (percentile * offsets[-1] + 99) // 100)
        index = bisect.bisect_left(offsets, rank) - 1
        targets.append(
            dict(
                zip(
                    _PERCENTILE_TARGET_SCHEMA.names,
                    (percentile, rank, ranges[index], rank - offsets[index]),
                )
            )
        )
    return pa.Table.from_pylist(targets, _PERCENTILE_TARGET_SCHEMA)


def _get_file_and_block_stats(files: DataFrame, block_bytes: int | None) -> DataFrame:
    """Return one status row per file and one totals row per block. A block's sum fits in 64 bits."""

    def compute_totals(values: np.ndarray) -> tuple:
        return values.sum(dtype=np.int64), values.min(), values.max()

    blocks = compute_block_stats(
        files, compute_totals, ["total_sum", "min_value", "max_value"], block_bytes
    )
    return files.select("file_name", "status", "byte_count").unionByName(
        blocks, allowMissingColumns=True
    )


def _total_aggs() -> list[Column]:
    return [
        F.sum(col("total_sum").cast(EXACT_DECIMAL_TYPE)).alias("total_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
