"""Approximate aggregates using Spark's mergeable sketches, in one pass and bounded memory.

Sketches are merged in two stages, first within salt buckets of input partitions and then across
buckets, so that no task has to merge one sketch from every split of a very large input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

_NUM_SALT_BUCKETS = 512
# This size keeps the normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# With this many index bits, a distinct count has a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16


def group_with_salt(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group on ``by`` plus a salt derived from the partition ID, for the first aggregation stage."""
    return df.withColumn("_lane", spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *by, "_lane"
    )


def estimate_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact ``value_count`` and its approximate quantiles at ``probabilities``.

    Each quantile is a value from the group. ``column`` must be ``bigint`` or ``double``; nulls are ignored.
    """
    dtype = dict(df.dtypes)[column]
    partial_sketches = group_with_salt(df.filter(isnotnull(column)), by).agg(
        *quantile_sketch(column, dtype)
    )
    merged = partial_sketches.groupBy(*by).agg(*merged_quantile_sketch(dtype))
    return merged.select(
        *by, "value_count", *quantiles_from_sketch(dtype, probabilities)
    )


def distinct_sketch(value: Column) -> Column:
    """Build a salt bucket's HLL sketch, for distinct counts via ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return hll_sketch_agg(value, _DISTINCT_SKETCH_BITS)


def quantile_sketch(column: str, dtype: str) -> list[Column]:
    """Return the count and KLL sketch aggregates for a salt bucket."""
    sketch = call_function(
        f"kll_sketch_agg_{dtype}", col(column), lit(_QUANTILE_SKETCH_SIZE)
    )
    return [count(column).alias("value_count"), sketch.alias("quantile_sketch")]


def merged_quantile_sketch(dtype: str) -> list[Column]:
    """Return the aggregates that merge counts and KLL sketches across salt buckets."""
    sketch = call_function(
        f"kll_merge_agg_{dtype}", col("quantile_sketch"), lit(_QUANTILE_SKETCH_SIZE)
    )
    return [
        coalesce(F.sum("value_count"), lit(0)).alias("value_count"),
        sketch.alias("quantile_sketch"),
    ]


def quantiles_from_sketch(
    dtype: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one column per quantile from the merged sketch, with null values if the sketch is empty."""
    quantiles = call_function(
        f"kll_sketch_get_quantile_{dtype}",
        col("quantile_sketch"),
        lit(list(probabilities.values())),
    )
    has_values = col("value_count") > 0
    return [
        when(has_values, quantiles[index]).alias(name)
        for index, name in enumerate(probabilities)
    ]
