"""Predict the maker side of trades whose flag is missing.

The features are the direction of the latest price change, the size of the trade's own price
change and the time since the previous trade. The model is the buyer-maker rate per feature
combination, smoothed towards the rate for the direction alone when a combination is rare.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    signum,
    try_divide,
    when,
)

from tallymill.functions.times import day_start_micros
from tallymill.operators.ordered import last_non_null
from tallymill.operators.trades.ticks import group_in_trade_order, filter_priced_ticks
from tallymill.runtime import materialize

_FEATURE_COLUMNS = ["direction", "step", "pause"]
_MAGNITUDE_BUCKETS = 10
# At this many trades, a feature combination's observed rate has the same weight as the prior.
_PRIOR_TRADES = 50


def predict_sides(ticks: DataFrame, first_day: dt.date) -> DataFrame:
    """Return the probability that the buyer was the maker for every priced trade from ``first_day`` on.

    The model is trained only on flags before that day, so later labels cannot leak into it.
    """
    is_past = (col("timestamp") < day_start_micros(first_day)).alias("is_past")
    features = _build_features(ticks).select(
        "pair", "trade_id", "is_buyer_maker", is_past, *_FEATURE_COLUMNS
    )
    trades = materialize(features)
    train_counts = materialize(
        trades.filter("is_past")
        .groupBy(_FEATURE_COLUMNS)
        .agg(
            count("is_buyer_maker").alias("trades"),
            count_if("is_buyer_maker").alias("buyers"),
        )
    )
    priors = train_counts.groupBy("direction").agg(
        try_divide(F.sum("buyers"), F.sum("trades")).alias("share")
    )
    smoothed_buyers = coalesce("buyers", lit(0)) + _PRIOR_TRADES * coalesce(
        "share", lit(0.5)
    )
    probability = smoothed_buyers / (coalesce("trades", lit(0)) + _PRIOR_TRADES)
    # Safe to broadcast: with three directions and eleven magnitudes, the model has at most 363 rows.
    return (
        trades.filter("not is_past")
        .join(broadcast(train_counts), _FEATURE_COLUMNS, "left")
        .join(broadcast(priors), "direction", "left")
        .select(
            "pair", "trade_id", "is_buyer_maker", probability.alias("buyer_probability")
        )
    )


def _build_features(ticks: DataFrame) -> DataFrame:
    price = col("price")
    prev_price = col("earlier_price")
    trades = (
        group_in_trade_order(filter_priced_ticks(ticks), "price", "is_buyer_maker")
        .with_previous(earlier_price="price", earlier_time="timestamp")
        .without_copies("is_buyer_maker")
        .with_running(
            direction=last_non_null(
                when(price != prev_price, signum(price - prev_price))
            )
        )
    )
    return trades.rows.withColumns(
        {
            "direction": coalesce(col("direction").cast("int"), lit(0)),
            "step": _order_of_magnitude(F.abs(price / prev_price - 1) * 1e6, base=4),
            "pause": _order_of_magnitude(
                col("timestamp") - col("earlier_time"), base=10
            ),
        }
    )


def _order_of_magnitude(value: Column, base: int) -> Column:
    """Return a log-scale bucket: 0 for zero or null, otherwise 1 to ``_MAGNITUDE_BUCKETS``."""
    exponent = log(float(base), 1 + coalesce(value, lit(0)))
    return ceil(least(exponent, lit(_MAGNITUDE_BUCKETS))).cast("int")
