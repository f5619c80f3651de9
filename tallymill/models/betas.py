"""Estimate the market beta of each trading pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from tallymill.operators.trades.correlation import compute_hourly_returns


def market_betas(ticks: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each pair's hourly returns on the mean return of all other pairs.

    Unlike a correlation matrix, this scales linearly with the number of pairs. ``hour_count`` is
    the number of hours with both returns, and ``r_squared`` is the fraction of the pair's variance
    explained by the market. Undefined statistics are null.
    """
    # Sum as decimals so that subtracting the pair's own return leaves no floating-point error.
    pair_return = col("log_return").cast("decimal(24, 20)")
    hour_window = Window.partitionBy("hour")
    market_return = try_divide(
        (F.sum(pair_return).over(hour_window) - pair_return).cast("double"),
        count(pair_return).over(hour_window) - 1,
    )
    returns = (
        compute_hourly_returns(ticks)
        .withColumn("market", market_return)
        .filter(isnotnull("market"))
    )
    market_varies, pair_varies = (
        F.min(name) < F.max(name) for name in ("market", "log_return")
    )
    regressions = returns.groupBy("pair").agg(
        count("*").alias("hour_count"),
        when(market_varies, regr_slope("log_return", "market")).alias("beta"),
        when(market_varies & pair_varies, regr_r2("log_return", "market")).alias(
            "r_squared"
        ),
    )
    return (
        ticks.select("pair")
        .distinct()
        .join(regressions, "pair", "left")
        .fillna(0, "hour_count")
    )
