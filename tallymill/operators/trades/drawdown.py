"""Tick-level maximum drawdown per pair.

Hourly highs and lows give lower and upper bounds on the drawdown within each hour. Only hours
that may contain the maximum are then scanned at tick level, so most ticks are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    struct,
    when,
)

from tallymill.functions.times import HOUR, bucket_start, to_timestamp_ntz
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ordered import running_max
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.operators.trades.ticks import (
    TRADE_ORDER,
    group_in_trade_order,
    filter_priced_ticks,
)
from tallymill.runtime import materialize


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each pair's largest peak-to-trough decline, choosing the earliest on ties."""
    bucketed_ticks = filter_priced_ticks(ticks).withColumn(
        "hour", bucket_start("timestamp", HOUR)
    )
    candidates = join_with_skew_handling(
        bucketed_ticks, _find_candidate_hours(bucketed_ticks), ["pair", "hour"], "rows"
    )
    trades = group_in_trade_order(
        materialize(candidates.select("pair", *TRADE_ORDER, "price")), "price"
    )
    trades_with_peak = trades.with_running(
        peak=running_max(_peak_sort_key("price", "timestamp"))
    ).rows
    drawdowns = trades_with_peak.withColumn(
        "max_drawdown", 1 - col("price") / col("peak.price")
    )
    return get_top_k_per_group(
        drawdowns, ["pair"], [desc("max_drawdown"), *TRADE_ORDER], 1
    ).select(
        "pair",
        "max_drawdown",
        col("peak.price").alias("peak_price"),
        to_timestamp_ntz(-col("peak.earliness")).alias("peak_time"),
        col("price").alias("trough_price"),
        to_timestamp_ntz("timestamp").alias("trough_time"),
    )


def _find_candidate_hours(bucketed_ticks: DataFrame) -> DataFrame:
    """Find the hours that may contain each pair's maximum drawdown trough, plus the hours of their prior peaks."""
    pair_window = Window.partitionBy("pair")
    preceding_window = pair_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = pair_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hourly_stats = (
        bucketed_ticks.groupBy("pair", "hour")
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            count("*").alias("rows"),
        )
        .withColumn(
            "peak", F.max(_peak_sort_key("high", "hour")).over(preceding_window)
        )
    )
    pair_lower_bound = F.max(1 - col("low") / col("peak.price")).over(pair_window)
    hour_upper_bound = 1 - col("low") / greatest("peak.price", "high")
    next_candidate_peak = last(
        when(col("may_hold_trough"), col("peak")), ignorenulls=True
    ).over(following_window)
    return (
        hourly_stats.withColumn(
            "may_hold_trough", hour_upper_bound >= coalesce(pair_lower_bound, lit(0))
        )
        .withColumn("holds_peak", -next_candidate_peak["earliness"] == col("hour"))
        .filter(col("may_hold_trough") | col("holds_peak"))
        .select("pair", "hour", "rows")
    )


def _peak_sort_key(price_column: str, time_column: str) -> Column:
    """Return a sort key whose maximum is the earliest occurrence of the highest price."""
    return struct(
        col(price_column).alias("price"), (-col(time_column)).alias("earliness")
    )
