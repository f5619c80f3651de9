"""Metrics based on changes between consecutive priced trades, each computed in one ordered pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    median,
    when,
)

from tallymill.functions.times import (
    bucket_start,
    parse_interval_micros,
    to_utc_date,
    to_timestamp_ntz,
)
from tallymill.functions.trades import total
from tallymill.operators.trades.ticks import (
    TRADE_ORDER,
    group_in_trade_order,
    filter_priced_ticks,
)

# Quantize bid-ask bounces to this many steps per unit, so the median runs over few distinct values.
_BOUNCE_GRID = 1 << 24


def effective_spreads(ticks: DataFrame) -> DataFrame:
    """Estimate the bid-ask spread as a fraction of the price for every pair and day with ticks.

    Buyer-maker trades execute at the bid and all others at the ask, so the price moves by the spread
    when the side changes (bid-ask bounce). The estimate is the day's median bounce, which is robust to
    jumps and spikes. Bounces in the wrong direction are clamped to 0. Only priced trades with a known
    side are used, and the spread is null for days on which the side never changes.
    """
    price = col("price")
    prev_price = col("earlier_price")
    at_bid = col("is_buyer_maker")
    lagged_trades = _with_previous_trade(
        ticks.filter(at_bid.isNotNull()), "price", "is_buyer_maker"
    )
    same_side = at_bid == col("earlier_is_buyer_maker")
    relative_change = 2 * (price - prev_price) / (price + prev_price)
    rounded = (
        floor(
            when(at_bid, -relative_change).otherwise(relative_change) * _BOUNCE_GRID
            + 0.5
        )
        / _BOUNCE_GRID
    )
    bounce = when(~same_side, greatest(rounded, lit(0.0)))
    day_key = ["pair", to_utc_date("timestamp").alias("trade_date")]
    daily_stats = lagged_trades.groupBy(*day_key).agg(
        count(same_side).alias("step_count"),
        avg(same_side.cast("int")).alias("same_side_share"),
        count(bounce).alias("bounce_count"),
        median(bounce).alias("spread"),
    )
    all_days = (
        ticks.select(*day_key)
        .distinct()
        .join(daily_stats, ["pair", "trade_date"], "left")
    )
    return all_days.fillna(0, ["step_count", "bounce_count"])


def time_weighted_prices(ticks: DataFrame, interval: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) and price change count for each bucket with trades.

    The last price is carried forward into each bucket. A pair's first bucket starts at its first trade.
    """
    width = parse_interval_micros(interval)
    start = bucket_start("timestamp", width)
    price = col("price")
    prev_price = col("earlier_price")
    remaining_micros = start + width - col("timestamp")
    # Weight the carried-forward price by the full bucket width and each change by the time remaining.
    carryover = total(when(col("earlier_timestamp") < start, prev_price * width))
    weighted_changes = F.sum((price - coalesce(prev_price, lit(0))) * remaining_micros)
    duration = coalesce(F.max(when(prev_price.isNull(), remaining_micros)), lit(width))
    buckets = _with_previous_trade(ticks, "price").groupBy("pair", start.alias("start"))
    bucket_stats = buckets.agg(
        ((carryover + weighted_changes) / duration).alias("twap"),
        count_if(price != prev_price).alias("changes"),
    )
    return bucket_stats.select(
        "pair", to_timestamp_ntz("start").alias("timestamp"), "twap", "changes"
    )


def _with_previous_trade(ticks: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate priced trades and add the previous trade's ID, timestamp and ``columns`` as ``earlier_<name>``."""
    lag_columns = {f"earlier_{name}": name for name in (*TRADE_ORDER, *columns)}
    lagged_ticks = (
        group_in_trade_order(filter_priced_ticks(ticks), *columns)
        .with_previous(**lag_columns)
        .rows
    )
    return lagged_ticks.filter(~col("trade_id").eqNullSafe(col("earlier_trade_id")))
