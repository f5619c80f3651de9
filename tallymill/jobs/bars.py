"""Jobs that build tables from tick files. Each run overwrites the previous output of the same name."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import parse_interval_micros
from tallymill.operators.trades.candles import candles, downsample_candles, side_bars
from tallymill.operators.trades.ticks import label_ticks
from tallymill.sources.tables import write_table
from tallymill.sources.ticks import REQUIRED_FIELDS, read_ticks

log = logging.getLogger(__name__)


class StoredBars(NamedTuple):
    """The output folder, the written table, and its row count."""

    folder: str
    table: DataFrame
    row_count: int


def build_candles(
    spark: SparkSession,
    paths: Sequence[str],
    interval: str,
    output: str,
    seed: int = 0,
    time_unit: str = "us",
    unique_ids: bool = True,
) -> StoredBars:
    """Write each pair's candles to ``<output>/candles_<interval>``. See ``candles`` for the options."""
    parse_interval_micros(interval)
    bars = candles(
        read_ticks(spark, paths, time_unit), interval, seed=seed, unique_ids=unique_ids
    )
    return _write_bars(bars, output, "candles", interval)


def build_side_bars(
    spark: SparkSession,
    paths: Sequence[str],
    interval: str,
    output: str,
    time_unit: str = "us",
) -> StoredBars:
    """Write each pair's bars per maker side to ``<output>/side_bars_<interval>``."""
    parse_interval_micros(interval)
    ticks = read_ticks(
        spark, paths, time_unit, required=(*REQUIRED_FIELDS, "is_buyer_maker")
    )
    return _write_bars(side_bars(ticks, interval), output, "side_bars", interval)


def build_zoom_levels(
    spark: SparkSession, paths: Sequence[str], intervals: Sequence[str], output: str
) -> dict[str, DataFrame]:
    """Write candles at several intervals to ``<output>/zoom_<interval>``, and return them keyed by interval.

    Each level is downsampled from the coarsest written level whose interval evenly divides its own,
    so usually only the finest level scans the ticks.
    """
    widths = {
        interval.strip(): parse_interval_micros(interval) for interval in intervals
    }
    ticks = read_ticks(spark, paths)
    levels: dict[str, DataFrame] = {}
    for interval in sorted(widths, key=widths.get):
        sources = [
            table
            for finer_interval, table in levels.items()
            if widths[interval] % widths[finer_interval] == 0
        ]
        bars = (
            downsample_candles(sources[-1], interval)
            if sources
            else candles(ticks, interval)
        )
        levels[interval] = write_table(bars, f"{output}/zoom_{interval}")
    return levels


def write_labelled_ticks(
    spark: SparkSession, paths: Sequence[str], folder: str
) -> DataFrame:
    """Write ticks with typed timestamps and side labels, partitioned by day, and return the written table."""
    return write_table(
        label_ticks(read_ticks(spark, paths)), folder, partition_by="trade_date"
    )


def _write_bars(
    bars: DataFrame, output: str, bar_type: str, interval: str
) -> StoredBars:
    folder = f"{output}/{bar_type}_{interval.strip()}"
    table = write_table(bars, folder)
    result = StoredBars(folder, table, table.count())
    log.info("Wrote %d rows to %s", result.row_count, folder)
    return result
