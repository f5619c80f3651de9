"""Detect price spikes: trades priced far from the exact median for their pair and hour.

The median lies between an hour's low and high, so most hours can be pruned using those alone.
Prices are counted and sorted only for the remaining hours, using deduplicated, priced trades.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least

from tallymill.functions.times import HOUR, bucket_start, to_timestamp_ntz
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ordered import running_sum, split_skewed_groups
from tallymill.operators.trades.id_sets import count_distinct_trades
from tallymill.operators.trades.ticks import filter_priced_ticks
from tallymill.runtime import materialize

_HOUR_KEY = ["pair", "hour"]


def detect_price_spikes(
    ticks: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Return the trades priced outside the given multiples of their hourly median."""
    spikes = _flag_spikes(ticks, min_ratio, max_ratio).filter("is_spike")
    timestamp = to_timestamp_ntz("timestamp").alias("timestamp")
    return spikes.select(
        "pair", "trade_id", timestamp, "price", "median_price", "hour_trades"
    ).distinct()


def remove_price_spikes(
    ticks: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Drop price spikes and unpriced ticks, leaving the remaining rows unchanged."""
    return (
        _flag_spikes(ticks, min_ratio, max_ratio)
        .filter("is_spike IS NOT TRUE")
        .select(ticks.columns)
    )


def _flag_spikes(ticks: DataFrame, min_ratio: float, max_ratio: float) -> DataFrame:
    """Return the priced ticks with an ``is_spike`` flag, which is null for pruned hours."""
    priced_ticks = filter_priced_ticks(ticks).withColumn(
        "hour", bucket_start("timestamp", HOUR)
    )
    ranges = priced_ticks.groupBy(_HOUR_KEY).agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count("*").alias("rows"),
    )
    candidates = ranges.filter(
        (col("high") > max_ratio * col("low")) | (col("low") < min_ratio * col("high"))
    )
    medians = _compute_hourly_medians(
        join_with_skew_handling(priced_ticks, candidates, _HOUR_KEY, "rows")
    )
    price = col("price")
    median = col("median_price")
    is_spike = (price > max_ratio * median) | (price < min_ratio * median)
    return join_with_skew_handling(
        priced_ticks, medians, _HOUR_KEY, "rows", "left"
    ).withColumn("is_spike", is_spike)


def _compute_hourly_medians(ticks: DataFrame) -> DataFrame:
    """Compute the exact median price per pair and hour by averaging the middle prices.

    A middle price has at least half of the hour's trades at or below it, and at least half at or above it.
    """
    num_trades = col("num_trades")
    price_counts = materialize(
        count_distinct_trades(ticks, [*_HOUR_KEY, "rows", "price"])
    )
    cumulative_counts = split_skewed_groups(
        price_counts, _HOUR_KEY, ["price"]
    ).with_running(
        at_most=running_sum(num_trades), at_least=running_sum(num_trades, backward=True)
    )
    hour_trades = col("at_most") + col("at_least") - num_trades
    middle_prices = cumulative_counts.rows.filter(
        2 * least("at_most", "at_least") >= hour_trades
    )
    return middle_prices.groupBy(*_HOUR_KEY, "rows").agg(
        avg("price").alias("median_price"), F.max(hour_trades).alias("hour_trades")
    )
