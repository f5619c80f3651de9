"""Queries that compute technical indicators from ``trade_ticks`` candles and compare trading pairs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.trades import breakouts, correlation, indicators
from tallymill.plans.candles import GAP_FILLED_CANDLES_SQL
from tallymill.plans.sql_parts import PRICED_TRADES, bars_sql
from tallymill.sources.inputs import read_input_table


def _read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_input_table(spark, folder, "trade_ticks")


def daily_pair_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pairs by trade count and by price gain for each day."""
    return indicators.rank_pairs_daily(_read_ticks(spark, folder))


DAILY_PAIR_RANKING_SQL = f"""
    SELECT timestamp::DATE AS trade_date, pair, num_trades, open, close, close / open AS price_ratio,
           num_trades / sum(num_trades) OVER (PARTITION BY timestamp) AS trade_share,
           rank() OVER (PARTITION BY timestamp ORDER BY num_trades DESC)::INT AS activity_rank,
           rank() OVER (PARTITION BY timestamp ORDER BY close / open DESC)::INT AS gain_rank
    FROM {bars_sql(PRICED_TRADES, "1 day")}"""


def moving_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-period moving average, Bollinger Bands and Donchian channel on five-minute candles."""
    return indicators.compute_moving_bands(_read_ticks(spark, folder), "5m")


MOVING_PRICE_BANDS_SQL = f"""
    WITH spans AS (
        SELECT pair, timestamp, close, count(*) OVER recent AS size,
               avg(close) OVER recent AS moving_mean,
               moving_mean + 2 * list_stddev_pop(list(close) OVER recent) AS upper_band,
               moving_mean - 2 * list_stddev_pop(list(close) OVER recent) AS lower_band,
               max(high) OVER recent AS channel_high, min(low) OVER recent AS channel_low
        FROM {bars_sql(PRICED_TRADES, "5 minutes")}
        WINDOW recent AS (PARTITION BY pair ORDER BY timestamp ROWS 19 PRECEDING))
    SELECT * EXCLUDE (size) FROM spans WHERE size = 20
    UNION ALL BY NAME SELECT pair, timestamp, close FROM spans WHERE size < 20"""


def exponential_candle_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of one-minute closes."""
    return indicators.compute_emas(_read_ticks(spark, folder), "1m")


def strength_and_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) on five-minute candles."""
    return indicators.compute_rsi_and_atr(_read_ticks(spark, folder), "5m")


def heikin_ashi_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-minute Heikin-Ashi candles for trend charts."""
    return indicators.compute_heikin_ashi(_read_ticks(spark, folder), "5m")


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realized volatility per pair from five-minute closes."""
    return indicators.realized_volatility(_read_ticks(spark, folder), "5m")


REALIZED_VOLATILITY_SQL = f"""
    WITH moves AS (
        SELECT pair, timestamp::DATE AS trade_date,
               ln(close / lag(close) OVER (PARTITION BY pair, trade_date ORDER BY timestamp)) AS move
        FROM {bars_sql(PRICED_TRADES, "5 minutes")})
    SELECT pair, trade_date, count(*) AS return_count, sqrt(sum(move * move)) AS volatility,
           max(abs(move)) AS largest_move
    FROM moves WHERE move IS NOT NULL GROUP BY ALL"""


def pair_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of hourly log returns across trading pairs."""
    return correlation.compute_return_correlations(_read_ticks(spark, folder))


HOURLY_RETURNS_SQL = f"""
    SELECT pair, timestamp, ln(close / lag(close) OVER (PARTITION BY pair ORDER BY timestamp)) AS move
    FROM ({GAP_FILLED_CANDLES_SQL}) QUALIFY move IS NOT NULL"""

PAIR_RETURN_CORRELATION_SQL = f"""
    WITH moves AS ({HOURLY_RETURNS_SQL})
    SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS common_hours,
           CASE WHEN min(a.move) = max(a.move) OR min(b.move) = max(b.move) THEN NULL
                WHEN abs(corr(a.move, b.move)) < 1e-9 THEN 0 ELSE corr(a.move, b.move) END AS correlation
    FROM moves AS a JOIN moves AS b ON a.timestamp = b.timestamp AND a.pair < b.pair
    GROUP BY a.pair, b.pair HAVING common_hours >= 24"""


def correlated_pair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group pairs into connected components of the return correlation graph."""
    return correlation.find_correlated_groups(_read_ticks(spark, folder))


CORRELATED_PAIR_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([pair_a, pair_b]) AS origin, unnest([pair_b, pair_a]) AS target
        FROM ({PAIR_RETURN_CORRELATION_SQL}) WHERE correlation > 0.5),
    reach AS (
        SELECT pair, pair AS reached FROM trade_ticks WHERE price > 0
        UNION SELECT pair, target FROM reach JOIN links ON reached = origin)
    SELECT pair, min(reached) AS group_pair, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE origin = pair) AS link_count
    FROM reach GROUP BY pair"""


def backtest_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a breakout strategy with lookbacks of 12, 48 and 288 five-minute closes."""
    return breakouts.backtest_breakouts(_read_ticks(spark, folder), "5m", (12, 48, 288))
