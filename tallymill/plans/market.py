"""Queries that compute tick-level price and order flow metrics from ``trade_ticks``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.trades import drawdown, flow, markouts, rhythm, steps, vwap
from tallymill.plans.sql_parts import (
    PRICED_TRADES,
    SIDE_QUANTITY_AGGS,
    TRADE_TYPE,
    TRADES,
    bars_sql,
)
from tallymill.sources.inputs import read_input_table

SEED = 42


def _read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_input_table(spark, folder, "trade_ticks")


def order_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly buyer-maker and seller-maker quantities, with running totals."""
    return flow.compute_order_flow_balance(_read_ticks(spark, folder), "1h")


ORDER_FLOW_BALANCE_SQL = f"""
    SELECT *, buyer_quantity / nullif(buyer_quantity + seller_quantity, 0) AS buyer_share,
           sum(buyer_quantity) OVER so_far AS running_buyer_quantity,
           sum(seller_quantity) OVER so_far AS running_seller_quantity
    FROM {bars_sql(TRADES, "1 hour", SIDE_QUANTITY_AGGS)}
    WINDOW so_far AS (PARTITION BY pair ORDER BY timestamp)"""


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each pair's daily quantity into 20 price bins, by maker side."""
    return flow.compute_volume_profile(_read_ticks(spark, folder))


VOLUME_PROFILE_SQL = f"""
    WITH ranged AS (
        SELECT *, min(price) OVER own_day AS day_low, max(price) OVER own_day AS day_high
        FROM {PRICED_TRADES} WINDOW own_day AS (PARTITION BY pair, time::DATE))
    SELECT pair, time::DATE AS trade_date,
           if(day_high = day_low, 0, least(19, floor((price - day_low) / (day_high - day_low) * 20)))::INT
               AS price_bin,
           day_low, day_high, count(*) AS num_trades, {SIDE_QUANTITY_AGGS}
    FROM ranged GROUP BY ALL"""


def largest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten trades by notional value for each pair and maker side."""
    return flow.get_largest_trades(_read_ticks(spark, folder))


LARGEST_TRADES_SQL = f"""
    SELECT pair, {TRADE_TYPE} AS trade_type,
           row_number() OVER (PARTITION BY pair, trade_type ORDER BY price * quantity DESC, trade_id)::INT
               AS place,
           trade_id, time AS timestamp, price, quantity, price * quantity AS notional
    FROM {TRADES} WHERE notional IS NOT NULL QUALIFY place <= 10"""


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate trade size quantiles for each pair and maker side."""
    return flow.estimate_trade_size_quantiles(_read_ticks(spark, folder))


def sample_ticks_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three trades per pair and hour using a fixed seed."""
    return flow.sample_trades_per_hour(_read_ticks(spark, folder), 3, SEED)


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the day-to-date and trailing five-minute volume-weighted average price (VWAP) at each trade."""
    return vwap.running_vwap(_read_ticks(spark, folder))


RUNNING_VWAP_SQL = f"""
    SELECT pair, trade_id, time AS timestamp, price,
           sum(price * quantity) OVER today / sum(quantity) OVER today AS day_vwap,
           sum(price * quantity) OVER recent / sum(quantity) OVER recent AS trailing_vwap
    FROM {PRICED_TRADES} WHERE quantity > 0
    WINDOW today AS (PARTITION BY pair, time::DATE ORDER BY time),
           recent AS (PARTITION BY pair ORDER BY epoch_us(time) RANGE 299999999 PRECEDING)"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown for each pair."""
    return drawdown.max_drawdown(_read_ticks(spark, folder))


MAX_DRAWDOWN_SQL = f"""
    WITH trades AS (
        SELECT *, max(price) OVER (PARTITION BY pair ORDER BY time, trade_id) AS peak FROM {PRICED_TRADES}),
    troughs AS (
        SELECT * FROM trades
        QUALIFY row_number() OVER (PARTITION BY pair ORDER BY 1 - price / peak DESC, time, trade_id) = 1)
    SELECT pair, 1 - price / peak AS max_drawdown, peak AS peak_price,
           (SELECT min(time) FROM trades WHERE pair = troughs.pair AND price = troughs.peak) AS peak_time,
           price AS trough_price, time AS trough_time
    FROM troughs"""


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-second, one-minute and one-hour markouts for each pair and maker side."""
    return markouts.compute_markouts(_read_ticks(spark, folder))


TRADE_MARKOUTS_SQL = f"""
    WITH trades AS (SELECT *, max(time) OVER (PARTITION BY pair) AS last_time FROM {PRICED_TRADES}),
    probes AS (
        SELECT *, time + to_seconds(horizon_seconds) AS due
        FROM (SELECT *, unnest([1, 60, 3600]) AS horizon_seconds FROM trades) WHERE due <= last_time),
    quotes AS (SELECT pair, time AS due, arg_max(price, trade_id) AS later FROM trades GROUP BY ALL)
    SELECT pair, {TRADE_TYPE} AS trade_type, horizon_seconds, count(*) AS num_trades,
           count(*) FILTER (later > price) AS rises, count(*) FILTER (later < price) AS falls,
           avg(later / price) AS mean_ratio
    FROM probes ASOF JOIN quotes USING (pair, due) GROUP BY ALL"""


def effective_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each pair's daily effective spread from bid-ask bounce."""
    return steps.effective_spreads(_read_ticks(spark, folder))


EFFECTIVE_SPREADS_SQL = f"""
    WITH steps AS (
        SELECT *, time::DATE AS trade_date, is_buyer_maker = lag(is_buyer_maker) OVER trades AS same_side,
               if(is_buyer_maker, price, lag(price) OVER trades) AS bid,
               if(is_buyer_maker, lag(price) OVER trades, price) AS ask,
               floor(2 * (ask - bid) / (ask + bid) * 16777216 + 0.5) / 16777216 AS gap
        FROM {PRICED_TRADES} WHERE is_buyer_maker IS NOT NULL
        WINDOW trades AS (PARTITION BY pair ORDER BY time, trade_id))
    SELECT pair, trade_date, count(same_side) AS step_count, avg(same_side::INT) AS same_side_share,
           count(*) FILTER (NOT same_side) AS bounce_count,
           median(greatest(gap, 0)) FILTER (NOT same_side) AS spread
    FROM (SELECT DISTINCT pair, time::DATE AS trade_date FROM {TRADES})
    LEFT JOIN steps USING (pair, trade_date) GROUP BY ALL"""


def time_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's hourly time-weighted average price (TWAP), which is robust to brief spikes."""
    return steps.time_weighted_prices(_read_ticks(spark, folder), "1h")


TIME_WEIGHTED_PRICES_SQL = f"""
    WITH held AS (
        SELECT pair, price, date_trunc('hour', time) AS hour, lag(price) OVER trades AS earlier,
               if(lag(time) OVER trades < hour, timestamp - epoch_us(hour), 0) AS waited,
               epoch_us(least(lead(time) OVER trades, hour + INTERVAL 1 HOUR)) - timestamp AS lasted
        FROM {PRICED_TRADES} WINDOW trades AS (PARTITION BY pair ORDER BY time, trade_id))
    SELECT pair, hour AS timestamp,
           sum(coalesce(earlier, 0) * waited + price * lasted) / sum(waited + lasted) AS twap,
           count(*) FILTER (price <> earlier) AS changes
    FROM held GROUP BY ALL"""


def intraday_trade_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's average distribution of trades by hour of day."""
    return rhythm.compute_intraday_curves(_read_ticks(spark, folder))


INTRADAY_TRADE_CURVES_SQL = f"""
    WITH weighted AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY pair, time::DATE)
                    / count(DISTINCT time::DATE) OVER (PARTITION BY pair) AS weight
        FROM {TRADES})
    SELECT *, sum(share) OVER (PARTITION BY pair ORDER BY hour_of_day) AS cumulative_share
    FROM (SELECT pair, hour(time)::INT AS hour_of_day, count(*) AS num_trades, sum(weight) AS share
          FROM weighted GROUP BY ALL)"""


def activity_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours when a pair's trade count exceeds three times its average over the previous 24 hours."""
    return rhythm.activity_surges(_read_ticks(spark, folder))


ACTIVITY_SURGES_SQL = f"""
    WITH hours AS {bars_sql(TRADES, "1 hour", "count(*) AS num_trades")}
    SELECT *, coalesce(sum(num_trades) OVER day_before, 0) / 24 AS usual_trades
    FROM hours
    WINDOW day_before AS (
        PARTITION BY pair ORDER BY timestamp RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE CURRENT ROW)
    QUALIFY num_trades > 3 * usual_trades
        AND timestamp >= min(timestamp) OVER (PARTITION BY pair) + INTERVAL 24 HOUR"""
