"""Range bars: candles that close as soon as their high reaches a given multiple of their low.

Each bar's start depends on all preceding bars, but a high-volume pair must not be processed by a
single task. The only state a block of ticks needs is the number, low and high of the bar that is
open at its start. That bar can only close at a tick that sets a new high or low for the block,
which allows a three-step algorithm:

1. For each block, list those few ticks and the exit state if the open bar closed at each one.
2. Scan each pair's transitions, without reading ticks, to find every block's entry state.
3. Build each block's bars independently, then merge the partial bars that span blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by

from tallymill.functions.times import to_timestamp_ntz
from tallymill.operators.ordered import BLOCK_COL, OrderedGroups
from tallymill.operators.trades.ticks import (
    TRADE_ORDER,
    group_in_trade_order,
    filter_priced_ticks,
)
from tallymill.runtime import create_empty_df, repartition_by_keys

_BLOCK_KEY = ["pair", BLOCK_COL]
_TRANSITIONS_SCHEMA = (
    f"pair string, {BLOCK_COL} int, low array<double>, high array<double>, "
    "closed_bars array<bigint>, exit_low array<double>, exit_high array<double>"
)
_ENTRY_STATE_SCHEMA = (
    f"pair string, {BLOCK_COL} int, number bigint, low double, high double"
)
_PARTIAL_BARS_SCHEMA = (
    f"pair string, {BLOCK_COL} int, bar_no bigint, start_time bigint, end_time bigint, "
    "high double, low double, open double, close double, num_trades bigint"
)


class _OpenBar(NamedTuple):
    number: int = 0
    low: float = np.inf
    high: float = 0.0


def build_range_bars(ticks: DataFrame, ratio: float) -> DataFrame:
    """Aggregate each pair's deduplicated, priced trades into bars that close when ``high >= ratio * low``."""
    if not ratio > 1:
        raise ValueError("The ratio of high to low must be above 1")
    groups = group_in_trade_order(filter_priced_ticks(ticks), "price")
    # Steps 1 and 3 share this shuffle.
    blocks = repartition_by_keys(
        groups.rows.select(*_BLOCK_KEY, *TRADE_ORDER, "price"), _BLOCK_KEY, groups.tasks
    )

    def build_block_bars(block: pa.Table, entry_state: pa.Table) -> pa.Table:
        state_rows = entry_state.select(_OpenBar._fields).to_pylist()
        open_bar = _OpenBar(**state_rows[0]) if state_rows else _OpenBar()
        return (
            _build_partial_bars(block, open_bar, ratio)
            if block.num_rows
            else pa.table({})
        )

    entry_states = _find_open_bars(groups, blocks, ratio).groupBy(_BLOCK_KEY)
    partial_bars = (
        blocks.groupBy(_BLOCK_KEY)
        .cogroup(entry_states)
        .applyInArrow(build_block_bars, _PARTIAL_BARS_SCHEMA)
    )
    return partial_bars.groupBy("pair", "bar_no").agg(
        to_timestamp_ntz(F.min("start_time")).alias("start_time"),
        to_timestamp_ntz(F.max("end_time")).alias("end_time"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        min_by("open", BLOCK_COL).alias("open"),
        max_by("close", BLOCK_COL).alias("close"),
        F.sum("num_trades").alias("num_trades"),
        (F.max("high") >= ratio * F.min("low")).alias("is_complete"),
    )


def _find_open_bars(
    groups: OrderedGroups, blocks: DataFrame, ratio: float
) -> DataFrame:
    """Return the open bar at the start of each block, excluding each pair's first block."""
    if not groups.cut_count:
        return create_empty_df(blocks.sparkSession, _ENTRY_STATE_SCHEMA)

    def compute_transitions(block: pa.Table) -> pa.Table:
        return _compute_block_transitions(block, ratio)

    def propagate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _propagate_entry_states(batches, ratio)

    transitions = (
        groups.before_last_block(blocks)
        .groupBy(_BLOCK_KEY)
        .applyInArrow(compute_transitions, _TRANSITIONS_SCHEMA)
    )
    return (
        transitions.repartition("pair")
        .sortWithinPartitions(_BLOCK_KEY)
        .mapInArrow(propagate, _ENTRY_STATE_SCHEMA)
    )


def _extract_sorted_trades(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the timestamps and prices of a block's trades, sorted and deduplicated."""
    times, ids, prices = (block[name].to_numpy() for name in (*TRADE_ORDER, "price"))
    order = np.lexsort((ids, times))
    unique_indices = order[np.append(True, ids[order[1:]] != ids[order[:-1]])]
    return times[unique_indices], prices[unique_indices]


def find_closing_indices(prices: np.ndarray, ratio: float) -> np.ndarray:
    """Return the closing index of a bar opened at each tick, or ``len(prices)`` if it never closes.

    All bars are extended at once by whole nodes of a min/max segment tree, first moving up the
    levels and then down. The padding values ensure that no bar extends past the last tick.
    """
    padding = (0, (1 << len(prices).bit_length()) - len(prices))
    levels = [
        (np.pad(prices, padding), np.pad(prices, padding, constant_values=np.inf))
    ]
    while (levels[-1][1] < ratio * levels[-1][0]).any():
        lows, highs = levels[-1]
        levels.append(
            (np.minimum(lows[::2], lows[1::2]), np.maximum(highs[::2], highs[1::2]))
        )
    end_indices = np.arange(len(prices))
    low = prices.copy()
    high = prices.copy()

    def extend_bars(level: int, is_aligned: np.ndarray) -> None:
        bars = np.flatnonzero(is_aligned)
        nodes = end_indices[bars] >> level
        new_low = np.minimum(low[bars], levels[level][0][nodes])
        new_high = np.maximum(high[bars], levels[level][1][nodes])
        stays_open = new_high < ratio * new_low
        extended = bars[stays_open]
        low[extended], high[extended] = new_low[stays_open], new_high[stays_open]
        end_indices[extended] += 1 << level

    for level in range(len(levels) - 1):
        extend_bars(level, end_indices & ((2 << level) - 1) == 1 << level)
    top_level = max(len(levels) - 2, 0)
    for level in (top_level, *range(top_level, -1, -1)):
        extend_bars(level, end_indices & ((1 << level) - 1) == 0)
    return end_indices


def _find_closing_index(
    open_bar: _OpenBar, lows: np.ndarray, highs: np.ndarray, ratio: float
) -> int:
    """Return the index of the first running low/high that closes ``open_bar``, or ``len(lows)`` if none does."""
    return int(
        np.count_nonzero(
            np.maximum(highs, open_bar.high) < ratio * np.minimum(lows, open_bar.low)
        )
    )


def _compute_block_transitions(block: pa.Table, ratio: float) -> pa.Table:
    """Step 1: list the running lows and highs that could close an open bar, with the exit state for each."""
    _, prices = _extract_sorted_trades(block)
    num_trades = len(prices)
    closing_indices = np.append(find_closing_indices(prices, ratio), num_trades)

    # Use pointer doubling to follow the chain of bars from each start index to the final open bar.
    closed_bars = (closing_indices < num_trades).astype(np.int64)
    last_start = np.where(
        closing_indices < num_trades, closing_indices + 1, np.arange(num_trades + 1)
    )
    while closed_bars[last_start].any():
        closed_bars = closed_bars + closed_bars[last_start]
        last_start = last_start[last_start]

    # A bar that is already open closes no later than one that opens at the first tick.
    prefix = prices[: closing_indices[0] + 1]
    lows = np.minimum.accumulate(prefix)
    highs = np.maximum.accumulate(prefix)
    extrema_indices = np.flatnonzero(
        (np.diff(lows, prepend=np.inf) != 0) | (np.diff(highs, prepend=0) != 0)
    )
    exit_bar_starts = last_start[extrema_indices + 1]
    transitions = {
        "low": lows[extrema_indices],
        "high": highs[extrema_indices],
        "closed_bars": 1 + closed_bars[extrema_indices + 1],
        "exit_low": np.minimum.accumulate(np.append(prices, np.inf)[::-1])[::-1][
            exit_bar_starts
        ],
        "exit_high": np.maximum.accumulate(np.append(prices, 0)[::-1])[::-1][
            exit_bar_starts
        ],
    }
    keys = {"pair": block["pair"][:1], BLOCK_COL: block[BLOCK_COL][:1]}
    return pa.table(keys | {name: [values] for name, values in transitions.items()})


def _propagate_entry_states(
    batches: Iterator[pa.RecordBatch], ratio: float
) -> Iterator[pa.RecordBatch]:
    """Step 2: apply each block's transitions to its entry state to get the next block's entry state."""
    pair, bar = None, _OpenBar()
    for batch in batches:
        entry_states = []
        for transitions in batch.to_pandas().itertuples():
            if transitions.pair != pair:
                pair, bar = transitions.pair, _OpenBar()
            index = _find_closing_index(bar, transitions.low, transitions.high, ratio)
            if index < len(transitions.low):
                bar_number = bar.number + transitions.closed_bars[index]
                bar = _OpenBar(
                    bar_number,
                    transitions.exit_low[index],
                    transitions.exit_high[index],
                )
            else:
                bar = _OpenBar(
                    bar.number,
                    min(bar.low, transitions.low[-1]),
                    max(bar.high, transitions.high[-1]),
                )
            entry_states.append(bar)
        next_block_keys = {
            "pair": batch["pair"],
            BLOCK_COL: batch[BLOCK_COL].to_numpy() + 1,
        }
        yield pa.record_batch(
            next_block_keys | dict(zip(_OpenBar._fields, zip(*entry_states)))
        )


def _build_partial_bars(block: pa.Table, open_bar: _OpenBar, ratio: float) -> pa.Table:
    """Step 3: build a block's bars, the first of which continues ``open_bar``."""
    times, prices = _extract_sorted_trades(block)
    closing_indices = find_closing_indices(prices, ratio)
    bar_ends = [
        _find_closing_index(
            open_bar,
            np.minimum.accumulate(prices),
            np.maximum.accumulate(prices),
            ratio,
        )
    ]
    while bar_ends[-1] + 1 < len(prices):
        bar_ends.append(closing_indices[bar_ends[-1] + 1])
    last_indices = np.minimum(bar_ends, len(prices) - 1)
    first_indices = np.append(0, last_indices[:-1] + 1)
    return pa.table(
        {
            "pair": block["pair"][: len(first_indices)],
            BLOCK_COL: block[BLOCK_COL][: len(first_indices)],
            "bar_no": open_bar.number + np.arange(len(first_indices)),
            "start_time": times[first_indices],
            "end_time": times[last_indices],
            "high": np.maximum.reduceat(prices, first_indices),
            "low": np.minimum.reduceat(prices, first_indices),
            "open": prices[first_indices],
            "close": prices[last_indices],
            "num_trades": last_indices - first_indices + 1,
        }
    )
