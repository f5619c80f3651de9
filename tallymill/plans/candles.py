"""Queries that build candles and bars from ``trade_ticks``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.jobs import bars as bar_jobs
from tallymill.operators.trades import activity, candles
from tallymill.operators.trades.range_bars import build_range_bars
from tallymill.operators.trades.spikes import remove_price_spikes
from tallymill.operators.trades.ticks import without_copies
from tallymill.plans.sql_parts import (
    CANDLE_AGGS,
    PRICED_TRADES,
    OHLC_AGGS,
    SIDE_BAR_AGGS,
    TRADE_TYPE,
    TRADES,
    bars_sql,
)
from tallymill.plans.ticks import PRICE_SPIKES_SQL
from tallymill.runtime import scratch_folder
from tallymill.sources.inputs import read_input_table, get_table_path

SEED = 42
# Chart intervals mapped to their SQL interval literals.
ZOOM_LEVELS = {
    "500ms": "0.5 seconds",
    "1s": "1 second",
    "5m": "5 minutes",
    "1h": "1 hour",
    "3d": "3 days",
}


def build_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Write one-minute candles, each with a randomly sampled price, and return the output table."""
    paths = [get_table_path(folder, "trade_ticks")]
    return bar_jobs.build_candles(
        spark, paths, "1m", scratch_folder(spark, "candles"), SEED
    ).table


# Reference query for the candles, excluding the sampled price.
MINUTE_CANDLES_SQL = f"FROM {bars_sql('trade_ticks', '1 minute')}"


def build_side_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write five-minute bars per maker side and return the output table."""
    paths = [get_table_path(folder, "trade_ticks")]
    return bar_jobs.build_side_bars(
        spark, paths, "5m", scratch_folder(spark, "side-bars")
    ).table


BUILD_SIDE_BARS_SQL = f"""
    WITH labelled AS (SELECT *, {TRADE_TYPE} AS trade_type FROM trade_ticks)
    FROM {bars_sql("labelled", "5 minutes", SIDE_BAR_AGGS, "pair, trade_type")}"""


def candles_all_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write candles for every zoom level and return their union."""
    paths = [get_table_path(folder, "trade_ticks")]
    tables = bar_jobs.build_zoom_levels(
        spark, paths, list(ZOOM_LEVELS), scratch_folder(spark, "zoom")
    )
    labelled_tables = (
        df.select(lit(interval).alias("interval_name"), "*")
        for interval, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_tables)


CANDLES_ALL_INTERVALS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS interval_name, * FROM {bars_sql('trade_ticks', sql_interval)}"
    for name, sql_interval in ZOOM_LEVELS.items()
)


def gap_filled_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled hourly candle series per pair."""
    return candles.build_gap_filled_candles(
        read_input_table(spark, folder, "trade_ticks"), "1h"
    )


GAP_FILLED_CANDLES_SQL = f"""
    WITH traded AS {bars_sql(PRICED_TRADES, "1 hour")},
    hours AS (
        SELECT pair, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS hour
        FROM traded GROUP BY pair),
    matched AS (
        SELECT traded.*, hour, hour > timestamp AS is_filled
        FROM hours ASOF JOIN traded ON hours.pair = traded.pair AND hour >= timestamp)
    SELECT pair, hour AS timestamp,
           if(is_filled, close, high) AS high, if(is_filled, close, low) AS low,
           if(is_filled, close, open) AS open, close,
           if(is_filled, 0, num_trades) AS num_trades, if(is_filled, 0, volume) AS volume, is_filled
    FROM matched"""


def clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build five-minute candles from priced trades after removing price spikes and duplicates."""
    trades = without_copies(
        remove_price_spikes(read_input_table(spark, folder, "trade_ticks")),
        "price",
        "quantity",
    )
    return candles.candles(trades, "5m")


CLEAN_CANDLES_SQL = f"""
    WITH clean AS (FROM {PRICED_TRADES} ANTI JOIN ({PRICE_SPIKES_SQL}) USING (pair, trade_id))
    FROM {bars_sql("clean", "5 minutes")}"""


def trade_count_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build bars of 100 trades each."""
    return activity.trade_count_bars(
        read_input_table(spark, folder, "trade_ticks"), 100
    )


TRADE_COUNT_BARS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY pair ORDER BY time, trade_id) - 1 AS number
        FROM {PRICED_TRADES})
    SELECT pair, number // 100 AS bar_no, min(time) AS start_time, max(time) AS end_time, {CANDLE_AGGS}
    FROM numbered GROUP BY ALL"""


def notional_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build bars with a notional of about 10,000 quote units each."""
    return activity.notional_bars(
        read_input_table(spark, folder, "trade_ticks"), 10_000
    )


NOTIONAL_BARS_SQL = f"""
    WITH sized AS (SELECT *, coalesce(floor(price * quantity), 0)::BIGINT AS size FROM {PRICED_TRADES}),
    summed AS (
        SELECT *, sum(size) OVER (PARTITION BY pair ORDER BY time, trade_id) - size AS earlier FROM sized)
    SELECT pair, (earlier // 10000)::BIGINT AS bar_no, min(time) AS start_time, max(time) AS end_time,
           {OHLC_AGGS}, count(*) AS num_trades, sum(size)::BIGINT AS amount
    FROM summed GROUP BY ALL"""


def range_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build bars that close once their price range reaches 1%."""
    return build_range_bars(read_input_table(spark, folder, "trade_ticks"), 1.01)


def taker_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct taker orders from their fills."""
    return activity.taker_orders(read_input_table(spark, folder, "trade_ticks"))


TAKER_ORDERS_SQL = f"""
    WITH fills AS (
        SELECT *, {TRADE_TYPE} AS trade_type,
               lag((trade_id + 1, time, trade_type)) OVER (PARTITION BY pair ORDER BY trade_id)
                   IS DISTINCT FROM (trade_id, time, trade_type) AS is_first
        FROM {TRADES}),
    numbered AS (SELECT *, count_if(is_first) OVER (PARTITION BY pair ORDER BY trade_id) AS number FROM fills)
    SELECT pair, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id,
           trade_type, time AS timestamp,
           coalesce(sum(quantity), 0) AS quantity, coalesce(sum(price * quantity), 0) AS quote_qty,
           max(price) AS high, min(price) AS low, count(DISTINCT price) AS price_levels
    FROM numbered GROUP BY pair, number, trade_type, time"""
