"""Per-trade volume-weighted average price (VWAP) benchmarks.

A sliding window would re-aggregate its trades for every row. Instead, time is split into buckets
as wide as the trailing interval, so each window is a prefix of one bucket plus a suffix of the
previous one. To cover the suffix, each trade emits an expiry event at the last timestamp whose
window includes it. Two running sums then yield all windows in linear time. Nothing is
subtracted, so a very large trade causes no precision loss for the small trades that follow.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tallymill.functions.times import (
    DAY,
    bucket_start,
    parse_interval_micros,
    to_timestamp_ntz,
)
from tallymill.functions.trades import notional
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ordered import OrderedGroups, running_sum, split_skewed_groups
from tallymill.operators.trades.ticks import (
    TRADE_ORDER,
    filter_priced_ticks,
    without_copies,
)
from tallymill.runtime import materialize

_BENCHMARK_COLUMNS = ["day_vwap", "trailing_vwap"]


def running_vwap(ticks: DataFrame, trailing_interval: str = "5m") -> DataFrame:
    """Return each trade with its cumulative daily VWAP and its VWAP over the trailing interval.

    Both include all trades with the same timestamp. Only deduplicated trades with a positive
    price and quantity are used. The interval must divide a day evenly.
    """
    width = parse_interval_micros(trailing_interval)
    if DAY % width:
        raise ValueError(
            f"The trailing interval {trailing_interval!r} does not divide a day"
        )
    valid_ticks = (
        filter_priced_ticks(ticks)
        .filter(col("quantity") > 0)
        .select("pair", *TRADE_ORDER, "price", "quantity")
    )
    events = _build_trade_and_expiry_events(valid_ticks, width)
    trades = (
        _compute_vwap_by_timestamp(valid_ticks, width)
        if events.crowded
        else _with_benchmarks(events)
    )
    return trades.select(
        "pair",
        "trade_id",
        to_timestamp_ntz("timestamp").alias("timestamp"),
        "price",
        *_BENCHMARK_COLUMNS,
    )


def _compute_vwap_by_timestamp(ticks: DataFrame, width: int) -> DataFrame:
    """Compute VWAPs from per-timestamp aggregates, for when one timestamp has too many ticks for a single task."""
    trades = without_copies(ticks, "price", "quantity")
    join_key = ["pair", "timestamp"]
    aggregated = trades.groupBy(join_key).agg(
        F.min("trade_id").alias("trade_id"),
        (F.sum(notional()) / F.sum("quantity")).alias("price"),
        F.sum("quantity").alias("quantity"),
        count("*").alias("trades"),
    )
    benchmarks = _with_benchmarks(
        _build_trade_and_expiry_events(materialize(aggregated), width)
    )
    return join_with_skew_handling(
        trades,
        benchmarks.select(*join_key, "trades", *_BENCHMARK_COLUMNS),
        join_key,
        "trades",
    )


def _build_trade_and_expiry_events(trades: DataFrame, width: int) -> OrderedGroups:
    """Emit a trade event and an expiry event for each trade, grouped by bucket and pair.

    A trade exactly at the start of its bucket expires within that bucket and needs no expiry event.
    """
    is_trade = col("is_trade")
    timestamp = col("timestamp")
    events = (
        trades.withColumn("is_trade", explode(lit([True, False])))
        .filter(is_trade | (timestamp > bucket_start(timestamp, width)))
        .withColumn(
            "timestamp", when(is_trade, timestamp).otherwise(timestamp + (width - 1))
        )
        .withColumn("bucket", bucket_start(timestamp, width))
    )
    return split_skewed_groups(events, ["bucket", "pair"], ["timestamp"])


def _with_benchmarks(events: OrderedGroups) -> DataFrame:
    """Add ``day_vwap`` and ``trailing_vwap`` to each trade.

    Both start from the current bucket's running sums. The daily VWAP adds the day's prior buckets,
    while the trailing VWAP adds the bucket's pending expiry events.
    """
    is_trade = col("is_trade")
    running_sums = {}
    for name, value in _amount_columns().items():
        running_sums[f"begun_{name}"] = running_sum(when(is_trade, value))
        running_sums[f"echoed_{name}"] = running_sum(
            when(~is_trade, value), backward=True
        )
    trades = (
        events.without_copies("trade_id")
        .with_running(**running_sums)
        .rows.filter(is_trade)
    )
    prior_totals = _sum_prior_intraday_buckets(
        events.where(is_trade).without_copies("trade_id")
    )

    def compute_vwap(prefix: str) -> Column:
        amount, quantity = (
            col(f"begun_{name}") + col(f"{prefix}_{name}") for name in _amount_columns()
        )
        return amount / quantity

    # The trades are already partitioned by block, so this join does not shuffle them.
    joined = trades.join(prior_totals, events.block_key)
    return joined.withColumns(
        {"day_vwap": compute_vwap("earlier"), "trailing_vwap": compute_vwap("echoed")}
    )


def _sum_prior_intraday_buckets(trades: OrderedGroups) -> DataFrame:
    """For each block, sum notional and quantity over the pair's prior buckets on the same day."""
    day_window = Window.partitionBy("pair", bucket_start("bucket", DAY)).orderBy(
        "bucket"
    )
    prior_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    return trades.rows.groupBy(trades.block_key).agg(
        *(
            coalesce(F.sum(F.sum(value)).over(prior_window), lit(0)).alias(
                f"earlier_{name}"
            )
            for name, value in _amount_columns().items()
        )
    )


def _amount_columns() -> dict[str, Column]:
    return {"amount": notional(), "quantity": col("quantity")}
