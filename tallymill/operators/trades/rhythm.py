"""Intraday activity profiles and surge detection, both based on hourly trade counts per pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from tallymill.functions.times import HOUR, bucket_index, to_timestamp_ntz
from tallymill.operators.trades.id_sets import count_distinct_trades

_HOURS_PER_DAY = 24


def count_hourly_trades(ticks: DataFrame) -> DataFrame:
    """Count distinct trades as ``num_trades`` per ``pair`` and ``hour`` since the Unix epoch."""
    return count_distinct_trades(
        ticks.withColumn("hour", bucket_index("timestamp", HOUR)), ["pair", "hour"]
    )


def compute_intraday_curves(ticks: DataFrame) -> DataFrame:
    """Compute each UTC hour's share of a pair's daily trades, and the cumulative share through that hour.

    Days with trades are weighted equally, so a single busy day does not dominate the curve.
    """
    day_window = Window.partitionBy("pair", bucket_index("hour", _HOURS_PER_DAY))
    hourly_totals = (
        count_hourly_trades(ticks)
        .withColumn("share", col("num_trades") / F.sum("num_trades").over(day_window))
        .groupBy(
            "pair", pmod("hour", lit(_HOURS_PER_DAY)).cast("int").alias("hour_of_day")
        )
        .agg(F.sum("num_trades").alias("num_trades"), F.sum("share").alias("share"))
    )
    pair_window = Window.partitionBy("pair")
    shares = hourly_totals.withColumn(
        "share", col("share") / F.sum("share").over(pair_window)
    )
    return shares.withColumn(
        "cumulative_share", F.sum("share").over(pair_window.orderBy("hour_of_day"))
    )


def activity_surges(ticks: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return the hours in which a pair's trade count exceeds ``factor`` times its mean over the prior 24 hours.

    Hours without trades count towards the mean, so any trade after 24 inactive hours is a surge.
    A pair's first 24 hours are excluded because they lack a full baseline.
    """
    pair_window = Window.partitionBy("pair")
    trailing_count = F.sum("num_trades").over(
        pair_window.orderBy("hour").rangeBetween(-_HOURS_PER_DAY, -1)
    )
    with_baseline = count_hourly_trades(ticks).withColumns(
        {
            "usual_trades": coalesce(trailing_count, lit(0)) / _HOURS_PER_DAY,
            "age": col("hour") - F.min("hour").over(pair_window),
        }
    )
    num_trades = col("num_trades")
    is_surge = num_trades > factor * col("usual_trades")
    surges = with_baseline.filter(is_surge & (col("age") >= _HOURS_PER_DAY))
    return surges.select(
        "pair",
        to_timestamp_ntz(col("hour") * HOUR).alias("timestamp"),
        num_trades,
        "usual_trades",
    )
