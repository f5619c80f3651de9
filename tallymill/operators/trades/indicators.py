"""Technical indicators over candles.

Ticks are first aggregated into candles, whose prices are unaffected by duplicates. Window
functions then run over one chunk of a pair's candles at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    rank,
    row_number,
    sqrt,
    stddev_pop,
    to_date,
    try_divide,
    when,
)

from tallymill.functions.times import to_utc_date
from tallymill.operators.trades.candles import PRICE_COLUMNS, candles
from tallymill.operators.trades.history import lookback_window, with_lookback_columns
from tallymill.operators.trades.id_sets import count_distinct_trades
from tallymill.operators.trades.smoothing import EmaSpec, with_emas
from tallymill.operators.trades.ticks import filter_priced_ticks


def compute_moving_bands(
    ticks: DataFrame, interval: str, span: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Return each close with the moving average, Bollinger Bands and Donchian channel of the last ``span`` candles.

    Empty buckets are skipped. The indicators are null until a pair has ``span`` candles.
    """
    rolling_window = lookback_window().rowsBetween(1 - span, 0)
    mean = avg("close").over(rolling_window)
    band_offset = num_stddevs * stddev_pop("close").over(rolling_window)
    indicators = {
        "moving_mean": mean,
        "upper_band": mean + band_offset,
        "lower_band": mean - band_offset,
        "channel_high": F.max("high").over(rolling_window),
        "channel_low": F.min("low").over(rolling_window),
    }
    has_full_window = row_number().over(lookback_window()) >= span
    masked_indicators = {
        name: when(has_full_window, value) for name, value in indicators.items()
    }
    bands = with_lookback_columns(
        _compute_ohlc(ticks, interval), interval, span - 1, **masked_indicators
    )
    return bands.select("pair", "timestamp", "close", *masked_indicators)


def compute_emas(
    ticks: DataFrame, interval: str, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Return each close with an exponential moving average ``ema_<span>`` per span, over the pair's whole history.

    Each EMA is seeded with the first close and uses a smoothing factor of ``2 / (span + 1)``.
    """
    if min(spans) < 2:
        raise ValueError("A span must be at least 2")
    ema_specs = {f"ema_{span}": EmaSpec("close", 2 / (span + 1)) for span in spans}
    closes = candles(filter_priced_ticks(ticks), interval).select(
        "pair", "timestamp", "close"
    )
    return with_emas(closes, interval, **ema_specs)


def compute_rsi_and_atr(ticks: DataFrame, interval: str, span: int = 14) -> DataFrame:
    """Return each candle's close with the relative strength index and the average true range.

    ``rsi`` is the average gain as a percentage of average gain plus loss, or null while both are zero.
    ``atr`` averages each candle's range, extended to include the previous close. Both use a smoothing
    factor of ``1 / span``. A pair's first candle uses its own open as the previous close.
    """
    if span < 2:
        raise ValueError("A span must be at least 2")
    prev_close = coalesce(lag("close").over(lookback_window()), "open")
    change_columns = {
        "gain": greatest(col("close") - prev_close, lit(0)),
        "loss": greatest(prev_close - col("close"), lit(0)),
        "range": greatest("high", prev_close) - least("low", prev_close),
    }
    changes = with_lookback_columns(
        _compute_ohlc(ticks, interval), interval, 1, **change_columns
    ).drop("open", "high", "low")
    smoothed = with_emas(
        changes,
        interval,
        **{f"mean_{name}": EmaSpec(name, 1 / span) for name in change_columns},
    )
    rsi = 100 * try_divide("mean_gain", col("mean_gain") + col("mean_loss"))
    return smoothed.select(
        "pair", "timestamp", "close", rsi.alias("rsi"), col("mean_range").alias("atr")
    )


def compute_heikin_ashi(ticks: DataFrame, interval: str) -> DataFrame:
    """Compute Heikin-Ashi candles, which close at the OHLC mean and open at the midpoint of the previous body."""
    ohlc = _compute_ohlc(ticks, interval).withColumn(
        "mean", sum(map(col, PRICE_COLUMNS)) / len(PRICE_COLUMNS)
    )
    prev_mean = coalesce(
        lag("mean").over(lookback_window()), (col("open") + col("close")) / 2
    )
    lagged = with_lookback_columns(ohlc, interval, 1, earlier=prev_mean)
    smoothed = with_emas(lagged, interval, start=EmaSpec("earlier", 0.5))
    return smoothed.select(
        "pair",
        "timestamp",
        greatest("high", "start").alias("high"),
        least("low", "start").alias("low"),
        col("start").alias("open"),
        col("mean").alias("close"),
    )


def realized_volatility(ticks: DataFrame, interval: str) -> DataFrame:
    """Compute daily realized volatility per pair: the root sum of squared intraday close-to-close log returns."""
    closes = candles(filter_priced_ticks(ticks), interval).withColumn(
        "trade_date", to_date("timestamp")
    )
    prev_close = lag("close").over(
        Window.partitionBy("pair", "trade_date").orderBy("timestamp")
    )
    abs_returns = closes.withColumn(
        "move", F.abs(log(col("close") / prev_close))
    ).filter(isnotnull("move"))
    return abs_returns.groupBy("pair", "trade_date").agg(
        count("*").alias("return_count"),
        sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
        F.max("move").alias("largest_move"),
    )


def rank_pairs_daily(ticks: DataFrame) -> DataFrame:
    """Rank each day's pairs by distinct priced trade count and by close-to-open ratio. Ties share a rank."""
    day_key = ["trade_date", "pair"]
    daily_candles = candles(filter_priced_ticks(ticks), "1d").withColumn(
        "trade_date", to_date("timestamp")
    )
    counts = count_distinct_trades(
        filter_priced_ticks(ticks).withColumn("trade_date", to_utc_date("timestamp")),
        day_key,
    )
    daily_stats = counts.join(daily_candles.select(*day_key, "open", "close"), day_key)
    date_window = Window.partitionBy("trade_date")
    return daily_stats.withColumn(
        "price_ratio", col("close") / col("open")
    ).withColumns(
        {
            "trade_share": col("num_trades") / F.sum("num_trades").over(date_window),
            "activity_rank": rank().over(date_window.orderBy(desc("num_trades"))),
            "gain_rank": rank().over(date_window.orderBy(desc("price_ratio"))),
        }
    )


def _compute_ohlc(ticks: DataFrame, interval: str) -> DataFrame:
    return candles(filter_priced_ticks(ticks), interval).select(
        "pair", "timestamp", *PRICE_COLUMNS
    )
