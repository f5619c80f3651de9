"""Queries that fit a model to ``trade_ticks``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import betas, forecast, impact, shapes, sides
from tallymill.plans.indicators import HOURLY_RETURNS_SQL
from tallymill.plans.sql_parts import (
    PRICED_TRADES,
    OHLC_AGGS,
    SIDE_QUANTITY_AGGS,
    bars_sql,
)
from tallymill.sources.inputs import read_input_table

# Train/test split: models are trained on data before this date and evaluated on the rest.
FIRST_HELD_OUT_DAY = dt.date(2025, 1, 11)


def fit_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each pair's hourly log return on the seller-maker share of traded quantity."""
    return impact.estimate_price_impact(read_input_table(spark, folder, "trade_ticks"))


FIT_PRICE_IMPACT_SQL = f"""
    WITH hours AS (
        SELECT pair, ln(close / open) AS y, seller_quantity / (buyer_quantity + seller_quantity) AS x
        FROM {bars_sql(PRICED_TRADES, "1 hour", OHLC_AGGS + "," + SIDE_QUANTITY_AGGS)}
        WHERE buyer_quantity + seller_quantity > 0),
    lines AS (
        SELECT pair, count(*) AS hour_count,
               if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope,
               avg(y) - slope * avg(x) AS intercept,
               if(min(x) < max(x) AND min(y) < max(y), pow(corr(x, y), 2), NULL) AS r_squared
        FROM hours GROUP BY pair HAVING hour_count >= 24)
    SELECT pair, hour_count,
           if(abs(slope) < 1e-12, 0, slope) AS slope,
           if(abs(intercept) < 1e-12, 0, intercept) AS intercept,
           if(r_squared < 1e-12, 0, r_squared) AS r_squared
    FROM lines"""


def market_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's beta against the mean hourly return of all other pairs."""
    return betas.market_betas(read_input_table(spark, folder, "trade_ticks"))


MARKET_BETAS_SQL = f"""
    SELECT pair, count(market) AS hour_count,
           if(min(market) < max(market), covar_pop(move, market) / var_pop(market), NULL) AS beta,
           if(beta IS NOT NULL AND min(move) < max(move), pow(corr(move, market), 2), NULL) AS r_squared
    FROM (SELECT DISTINCT pair FROM trade_ticks) LEFT JOIN (
        SELECT own.pair, own.move, avg(other.move) AS market
        FROM ({HOURLY_RETURNS_SQL}) own JOIN ({HOURLY_RETURNS_SQL}) other USING (timestamp)
        WHERE own.pair <> other.pair GROUP BY own.pair, timestamp, own.move) USING (pair)
    GROUP BY pair"""


def predict_trade_side(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that the buyer was the maker for each held-out trade."""
    return sides.predict_sides(
        read_input_table(spark, folder, "trade_ticks"), FIRST_HELD_OUT_DAY
    )


def forecast_hourly_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast hourly trade counts per pair for the held-out period."""
    return forecast.forecast_trade_counts(
        read_input_table(spark, folder, "trade_ticks"), FIRST_HELD_OUT_DAY
    )


def cluster_candle_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each hourly candle to the nearest of six shape clusters."""
    return shapes.candle_shapes(read_input_table(spark, folder, "trade_ticks"), "1h")
