"""Markouts: price changes at fixed horizons after each trade.

This is an as-of self-join of the trades, done in one ordered pass to avoid a range join. If each
day of a pair fits in one task, a look-ahead window finds the future prices. For skewed pairs,
each trade is exploded into one probe row per horizon, which costs more rows but lets the pass be
split at any point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tallymill.functions.times import DAY, SECOND, bucket_index
from tallymill.functions.trades import total, trade_type
from tallymill.operators.joins import join_with_skew_handling, broadcast_if_small
from tallymill.operators.ordered import (
    get_max_unsplit_group_rows,
    last_non_null,
    split_skewed_groups,
)
from tallymill.operators.trades.ticks import TRADE_ORDER, filter_priced_ticks
from tallymill.runtime import materialize

_MARKOUT_COLUMNS = [
    "pair",
    "is_buyer_maker",
    "price",
    "horizon_seconds",
    "due",
    "later_price",
]


def compute_markouts(
    ticks: DataFrame, horizons: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Summarize post-trade price changes per pair, maker side and horizon in seconds.

    Uses deduplicated, priced trades. A trade is excluded from horizons that end after the pair's last trade.
    """
    horizons = sorted(set(horizons))
    if not horizons or horizons[0] <= 0:
        raise ValueError("Give one or more positive horizons")
    priced_ticks = filter_priced_ticks(ticks).select(
        "pair", *TRADE_ORDER, "price", "is_buyer_maker"
    )
    pair_stats = materialize(_summarize_pairs(priced_ticks))
    row_count, max_daily_rows = pair_stats.agg(
        total("rows"), F.max("busiest_day")
    ).first()
    skew_threshold = get_max_unsplit_group_rows(ticks.sparkSession, row_count)
    if row_count and max_daily_rows > skew_threshold:
        skewed_pairs = broadcast_if_small(
            pair_stats.filter(col("busiest_day") > skew_threshold).select("pair")
        )
        unskewed = _get_future_prices_by_window(
            priced_ticks.join(skewed_pairs, "pair", "left_anti"), horizons
        )
        markouts = unskewed.unionByName(
            _get_future_prices_asof(
                priced_ticks.join(skewed_pairs, "pair", "left_semi"), horizons
            )
        )
    else:
        markouts = _get_future_prices_by_window(priced_ticks, horizons)

    return (
        join_with_skew_handling(markouts, pair_stats, ["pair"], "rows")
        .filter(col("due") <= col("last_time"))
        .groupBy("pair", trade_type().alias("trade_type"), "horizon_seconds")
        .agg(
            count("*").alias("num_trades"),
            count_if(col("later_price") > col("price")).alias("rises"),
            count_if(col("later_price") < col("price")).alias("falls"),
            avg(col("later_price") / col("price")).alias("mean_ratio"),
        )
    )


def _summarize_pairs(ticks: DataFrame) -> DataFrame:
    daily_stats = ticks.groupBy("pair", bucket_index("timestamp", DAY)).agg(
        F.max("timestamp").alias("last_time"), count("*").alias("rows")
    )
    return daily_stats.groupBy("pair").agg(
        F.max("last_time").alias("last_time"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("busiest_day"),
    )


def _replicate_to_earlier_days(ticks: DataFrame, lookahead_micros: int) -> DataFrame:
    """Emit each tick for its own ``day`` and for every earlier day within ``lookahead_micros`` of it."""
    timestamp = col("timestamp")
    days = sequence(
        bucket_index(timestamp - lookahead_micros, DAY), bucket_index(timestamp, DAY)
    )
    return ticks.withColumn("day", explode(days))


def _get_future_prices_by_window(
    ticks: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Look up the price at each horizon using expanding window frames, which Spark evaluates in linear time."""
    day_window = Window.partitionBy("pair", "day")
    trade_order_window = day_window.orderBy(*TRADE_ORDER)
    numbered_ticks = _replicate_to_earlier_days(
        ticks, max(horizons) * SECOND
    ).withColumns(
        {
            "number": row_number().over(trade_order_window),
            "earlier_id": lag("trade_id").over(trade_order_window),
        }
    )

    def get_price_at_horizon(horizon: int) -> Column:
        horizon_window = day_window.orderBy("timestamp").rangeBetween(
            Window.unboundedPreceding, horizon * SECOND
        )
        future_price = max_by("price", "number").over(horizon_window)
        return struct(
            lit(horizon).alias("horizon_seconds"), future_price.alias("later_price")
        )

    is_duplicate = col("trade_id").eqNullSafe(col("earlier_id"))
    return (
        numbered_ticks.withColumn(
            "answers", array(*map(get_price_at_horizon, horizons))
        )
        .filter((col("day") == bucket_index("timestamp", DAY)) & ~is_duplicate)
        .select("*", inline_outer("answers"))
        .withColumn("due", _horizon_timestamp())
        .select(_MARKOUT_COLUMNS)
    )


def _get_future_prices_asof(ticks: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Forward-fill the last trade price into one probe row per horizon. Rows at horizon 0 are the trades themselves."""
    horizon = col("horizon_seconds")
    probes = ticks.withColumn(
        "horizon_seconds", explode(lit([0, *horizons]))
    ).withColumn("due", _horizon_timestamp())
    filled_probes = (
        split_skewed_groups(
            probes.drop("timestamp"), ["pair"], ["due", "horizon_seconds", "trade_id"]
        )
        .with_running(later_price=last_non_null(when(horizon == 0, col("price"))))
        .without_copies()
    )
    return filled_probes.rows.filter(horizon > 0).select(_MARKOUT_COLUMNS)


def _horizon_timestamp() -> Column:
    return col("timestamp") + col("horizon_seconds").cast("long") * SECOND
