"""Bounded lookback windows over candles that avoid shuffling a pair's whole series into one partition."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from tallymill.functions.times import (
    bucket_index,
    to_epoch_micros,
    parse_interval_micros,
)
from tallymill.runtime import materialize

# Number of time buckets per chunk of a series. The ``stretch`` column holds the chunk index.
STRETCH_BUCKETS = 4_096


def lookback_window() -> WindowSpec:
    """Return the window spec for columns passed to ``with_lookback_columns``."""
    return Window.partitionBy("pair", "stretch").orderBy("timestamp")


def with_lookback_columns(
    candles: DataFrame, interval: str, count: int, **columns: Column
) -> DataFrame:
    """Add columns over ``lookback_window`` that need at most ``count`` preceding candles of their pair.

    The last ``count`` candles before each chunk, regardless of age, are replicated into it as
    temporary overlap rows.
    """
    bucket = bucket_index(to_epoch_micros("timestamp"), parse_interval_micros(interval))
    chunked = materialize(
        candles.withColumn("stretch", bucket_index(bucket, STRETCH_BUCKETS))
    )

    def take_latest(candle_array: Column) -> Column:
        return F.slice(sort_array(candle_array, asc=False), 1, count)

    candle = struct("timestamp", *candles.drop("pair", "timestamp").columns)
    chunk_tails = chunked.groupBy("pair", "stretch").agg(
        take_latest(collect_list(candle)).alias("tail")
    )
    preceding_window = (
        Window.partitionBy("pair").orderBy("stretch").rowsBetween(-max(count, 1), -1)
    )
    lookbacks = chunk_tails.withColumn(
        "before", take_latest(flatten(collect_list("tail").over(preceding_window)))
    )
    overlap_rows = lookbacks.select(
        "pair", "stretch", lit(True).alias("is_visitor"), inline("before")
    )
    padded_chunks = chunked.unionByName(
        overlap_rows, allowMissingColumns=True
    ).withColumns(columns)
    return padded_chunks.filter(isnull("is_visitor")).drop("is_visitor", "stretch")
