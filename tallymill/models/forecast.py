"""Forecast each pair's trade count one hour ahead.

A single linear model is shared by all pairs. It predicts *activity*, ``log(1 + trades)``, from the
pair's historical mean, its trailing averages, the previous hour's market activity and the hour of day.
"""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sequence,
    when,
)

from tallymill.functions.times import HOUR, day_start_micros, to_timestamp_ntz
from tallymill.operators.trades.rhythm import count_hourly_trades
from tallymill.runtime import materialize

_RECENT_HOURS = (1, 2, 6, 24, 72)
_FEATURES = ["level", *(f"last_{hours}" for hours in _RECENT_HOURS), "market", "rhythm"]


def forecast_trade_counts(ticks: DataFrame, start_date: dt.date) -> DataFrame:
    """Return actual hourly trade counts and their one-hour-ahead forecasts from ``start_date`` onwards.

    The model is trained on the hours before that date. Pairs with no trades in that period are excluded.
    """
    is_training = col("hour") < day_start_micros(start_date) // HOUR
    features = materialize(
        _with_features(_compute_hourly_activity(ticks, is_training), is_training)
    )
    predicted_activity = _fit_linear_model(features.filter(is_training))
    return features.filter(~is_training).select(
        "pair",
        to_timestamp_ntz(col("hour") * HOUR).alias("timestamp"),
        "num_trades",
        expm1(greatest(predicted_activity, lit(0.0))).alias("predicted_trades"),
    )


def _compute_hourly_activity(ticks: DataFrame, is_training: Column) -> DataFrame:
    """Return zero-filled hourly activity over the input's full time range for each pair with training data."""
    counts = materialize(count_hourly_trades(ticks))
    hour_bounds = (
        lit(bound).cast("long")
        for bound in counts.agg(F.min("hour"), F.max("hour")).first()
    )
    pairs = counts.filter(is_training).select("pair").distinct()
    hourly_grid = pairs.withColumn("hour", explode(sequence(*hour_bounds))).join(
        counts, ["pair", "hour"], "left"
    )
    return hourly_grid.fillna(0, "num_trades").withColumn(
        "activity", log1p("num_trades")
    )


def _with_features(hourly_activity: DataFrame, is_training: Column) -> DataFrame:
    pair_window = Window.partitionBy("pair")
    baseline = avg(when(is_training, col("activity"))).over(pair_window)
    windows = {
        f"last_{hours}": pair_window.orderBy("hour").rowsBetween(-hours, -1)
        for hours in _RECENT_HOURS
    }
    rolling_means = {
        name: coalesce(avg("activity").over(window), baseline)
        for name, window in windows.items()
    }
    features = materialize(
        hourly_activity.withColumns(
            {"level": baseline, **rolling_means, "clock": pmod("hour", lit(24))}
        )
    )

    market = features.groupBy("hour").agg(
        avg(col("last_1") - col("level")).alias("market")
    )
    training_df = features.filter(is_training)
    seasonality = training_df.groupBy("clock").agg(
        avg(col("activity") - col("level")).alias("rhythm")
    )
    # Scale by recent activity, since market-wide effects move active pairs more than thinly traded ones.
    scaled_effects = {
        name: coalesce(name, lit(0)) * col("last_72") for name in ("market", "rhythm")
    }
    # Safe to broadcast: the seasonality table has at most 24 rows, one per hour of day.
    return (
        features.join(market, "hour")
        .join(broadcast(seasonality), "clock", "left")
        .withColumns(scaled_effects)
    )


def _fit_linear_model(training_df: DataFrame) -> Column:
    """Fit a lightly regularised linear model and return it as a column expression over the features."""
    if training_df.isEmpty():
        return lit(0.0)
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training_df
    )
    model = LinearRegression(labelCol="activity", regParam=1e-4, solver="normal").fit(
        assembled
    )
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, _FEATURES)
    )
    return sum(terms, lit(model.intercept))
