"""Backtesting of a breakout strategy over each pair's price history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    substring_index,
    when,
)

from tallymill.operators.ordered import split_skewed_groups
from tallymill.operators.trades.candles import candles
from tallymill.operators.trades.history import lookback_window, with_lookback_columns
from tallymill.operators.trades.ticks import filter_priced_ticks
from tallymill.runtime import materialize

_BACKTEST_KEY = ["pair", "lookback"]
_SIGNAL_ORDER = ["timestamp", "is_forced"]


def backtest_breakouts(
    ticks: DataFrame, interval: str, lookbacks: Sequence[int]
) -> DataFrame:
    """Backtest buying new highs and selling new lows for each pair and lookback, ignoring fees.

    A close above all of the previous ``lookback`` closes is a buy signal, and one below them all is a
    sell signal. Any open position is sold at the last close. ``wins`` counts the profitable ``round_trips``,
    ``growth`` is the product of all exit/entry price ratios, and ``hold_growth`` is the buy-and-hold ratio.

    A signal only triggers a trade if it differs from the previous one, so no sequential simulation is needed.
    """
    if not lookbacks or min(lookbacks) < 1:
        raise ValueError("Give one or more lookbacks of at least 1")
    signal_columns = {
        f"buys_{lookback}": _breakout_signal(lookback) for lookback in lookbacks
    }
    closes = candles(filter_priced_ticks(ticks), interval).select(
        "pair", "timestamp", "close"
    )
    closes = with_lookback_columns(closes, interval, max(lookbacks), **signal_columns)
    backtests = closes.groupBy("pair").agg(
        F.max("timestamp").alias("timestamp"),
        max_by("close", "timestamp").alias("close"),
        (max_by("close", "timestamp") / min_by("close", "timestamp")).alias(
            "hold_growth"
        ),
    )
    backtests = backtests.withColumn("lookback", explode(lit(sorted(set(lookbacks)))))

    signals = closes.unpivot(
        ["pair", "timestamp", "close"], list(signal_columns), "lookback", "buys"
    ).dropna()
    signals = signals.withColumns(
        {
            "lookback": substring_index("lookback", "_", -1).cast("int"),
            "is_forced": lit(False),
        }
    )
    forced_exits = backtests.drop("hold_growth").withColumns(
        {"buys": lit(False), "is_forced": lit(True)}
    )
    trades = _with_previous(signals.unionByName(forced_exits), "buys").filter(
        "buys != coalesce(previous, false)"
    )
    exits = _with_previous(trades.drop("previous"), "close").filter("not buys")
    metrics = exits.groupBy(_BACKTEST_KEY).agg(
        count("*").alias("round_trips"),
        count_if(col("close") > col("previous")).alias("wins"),
        product(col("close") / col("previous")).alias("growth"),
    )
    results = backtests.join(metrics, _BACKTEST_KEY, "left").fillna(
        {"round_trips": 0, "wins": 0, "growth": 1.0}
    )
    return results.select(*metrics.columns, "hold_growth")


def _breakout_signal(lookback: int) -> Column:
    """Return a column that is true for a buy signal, false for a sell signal and null otherwise."""
    preceding = lookback_window().rowsBetween(-lookback, -1)
    close = col("close")
    signal = when(close > F.max(close).over(preceding), True).when(
        close < F.min(close).over(preceding), False
    )
    return when(row_number().over(lookback_window()) > lookback, signal)


def _with_previous(signals: DataFrame, column: str) -> DataFrame:
    ordered_groups = split_skewed_groups(
        materialize(signals), _BACKTEST_KEY, _SIGNAL_ORDER
    )
    return ordered_groups.with_previous(previous=column).rows.select(
        *signals.columns, "previous"
    )
