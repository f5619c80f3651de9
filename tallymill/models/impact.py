"""Estimate the price impact of the imbalance between buyer-maker and seller-maker volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tallymill.functions.trades import side_quantities
from tallymill.operators.trades.candles import candles
from tallymill.operators.trades.ticks import filter_priced_ticks, without_copies

_EPSILON = 1e-12


def estimate_price_impact(ticks: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit a per-pair least-squares regression of hourly log return on the sellers' share of volume.

    A statistic is null if it is undefined because the share or the return is constant.
    """
    trades = without_copies(
        filter_priced_ticks(ticks), "price", "quantity", "is_buyer_maker"
    )
    total_quantity = col("buyer_quantity") + col("seller_quantity")
    hourly_candles = (
        candles(trades, "1h", sums=side_quantities())
        .filter(total_quantity > 0)
        .withColumns(
            {
                "x": col("seller_quantity") / total_quantity,
                "y": log(col("close") / col("open")),
            }
        )
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    regressions = hourly_candles.groupBy("pair").agg(
        count("*").alias("hour_count"),
        when(x_varies, _zero_if_negligible(regr_slope("y", "x"))).alias("slope"),
        when(x_varies, _zero_if_negligible(regr_intercept("y", "x"))).alias(
            "intercept"
        ),
        when(x_varies & y_varies, _zero_if_negligible(regr_r2("y", "x"))).alias(
            "r_squared"
        ),
    )
    return regressions.filter(col("hour_count") >= min_hours)


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
