"""OHLCV candles and per-side bars over fixed time intervals.

Buckets are half-open, aligned to 1970-01-01 UTC and labelled by their start. Empty buckets
produce no row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions.times import (
    bucket_start,
    to_epoch_micros,
    parse_interval_micros,
    to_timestamp_ntz,
)
from tallymill.functions.trades import SIDES, notional, total, trade_type
from tallymill.operators.trades.ticks import filter_priced_ticks, without_copies

PRICE_COLUMNS = ["high", "low", "open", "close"]
CANDLE_VALUES_SCHEMA = "high double, low double, open double, close double, num_trades bigint, volume double"
# Sort keys of a candle's first and last trade.
CANDLE_BOUNDS_SCHEMA = ", ".join(
    f"{bound} struct<timestamp: bigint, trade_id: bigint>"
    for bound in ("opened", "closed")
)


def candles(
    ticks: DataFrame,
    interval: str,
    by: Sequence[str] = ("pair",),
    seed: int | None = None,
    sums: Mapping[str, Column] | None = None,
    unique_ids: bool = True,
) -> DataFrame:
    """Compute OHLC prices, non-null price count and notional volume per bucket, without deduplicating.

    With a ``seed``, ``random`` is the price of one deterministically sampled row. ``sums`` maps
    extra output columns to expressions to sum. Disable ``unique_ids`` if an id can be null or have
    several prices; such ties are then broken by price. Ticks with a null timestamp are dropped.
    """
    sums = sums or {}
    partial_candles = build_partial_candles(
        ticks,
        interval,
        by,
        *([] if seed is None else [_weighted_sample_key(seed, by).alias("draw")]),
        *(total(amount).alias(name) for name, amount in sums.items()),
        ties=[] if unique_ids and seed is None else ["price"],
    )
    sample_aggs = {} if seed is None else {"random": min_by("open", "draw")}
    extra_aggs = sample_aggs | {name: F.sum(name) for name in sums}
    merged = merge_partial_candles(
        partial_candles, by, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return merged.select(
        *by, "timestamp", *PRICE_COLUMNS, *sample_aggs, "num_trades", "volume", *sums
    )


def build_partial_candles(
    ticks: DataFrame,
    interval: str,
    by: Sequence[str],
    *aggregates: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate ticks into one or more partial candles per bucket, with ``opened`` and ``closed`` sort keys.

    Timestamp and id together exceed 64 bits, and ordering by both would force a sort-based
    aggregation of all ticks. Instead, ticks are also grouped by the high bits of their id, which
    rarely differ within a bucket. The rest of the sort key fits one long, allowing hash aggregation.
    """
    interval_micros = parse_interval_micros(interval)
    num_id_bits = 63 - (interval_micros - 1).bit_length()
    low_id_mask = (1 << num_id_bits) - 1
    trade_id = col("trade_id").cast("long")
    low_id = coalesce(trade_id.bitwiseAND(low_id_mask), lit(0))
    keyed_ticks = ticks.filter(isnotnull("timestamp")).withColumns(
        {
            "start": bucket_start("timestamp", interval_micros),
            "high_id": trade_id - low_id,
            "place": shiftleft(pmod("timestamp", lit(interval_micros)), num_id_bits)
            + low_id,
        }
    )

    def unpack_sort_key(packed_key: Column) -> Column:
        return struct(
            (col("start") + shiftright(packed_key, num_id_bits)).alias("timestamp"),
            (col("high_id") + packed_key.bitwiseAND(low_id_mask)).alias("trade_id"),
            *ties,
        )

    partial_candles = keyed_ticks.groupBy(*by, "start", "high_id", *ties).agg(
        *_candle_aggs(col("place")),
        unpack_sort_key(F.min("place")).alias("opened"),
        unpack_sort_key(F.max("place")).alias("closed"),
        *aggregates,
    )
    return partial_candles.withColumn("timestamp", to_timestamp_ntz("start")).drop(
        "start", "high_id", *ties
    )


def merge_partial_candles(
    partial_candles: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial candles of disjoint trades into one candle per bucket. The result can be merged again."""
    return partial_candles.groupBy(*by, "timestamp").agg(
        *_candle_merge_aggs("opened", "closed"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
        *aggregates,
    )


def downsample_candles(
    source_candles: DataFrame, interval: str, by: Sequence[str] = ("pair",)
) -> DataFrame:
    """Downsample candles to ``interval``, which must be a multiple of the source interval."""
    start = bucket_start(to_epoch_micros("timestamp"), parse_interval_micros(interval))
    merged = source_candles.groupBy(*by, start.alias("start")).agg(
        *_candle_merge_aggs("timestamp", "timestamp")
    )
    return merged.withColumn("start", to_timestamp_ntz("start")).withColumnRenamed(
        "start", "timestamp"
    )


def build_rolling_candles(
    step_candles: DataFrame, step: str, num_steps: int, by: Sequence[str] = ("pair",)
) -> DataFrame:
    """Merge candles at interval ``step`` into sliding windows of ``num_steps`` steps, labelled by ``window_end``.

    Only candles are replicated across the overlapping windows, never ticks.
    """
    step_micros = lit(parse_interval_micros(step)).cast("long")
    start = to_epoch_micros("timestamp")
    window_ends = sequence(
        start + step_micros, start + num_steps * step_micros, step_micros
    )
    windows = step_candles.withColumn("window_end", explode(window_ends))
    merged = windows.groupBy(*by, "window_end").agg(
        *_candle_merge_aggs("timestamp", "timestamp")
    )
    return merged.withColumn("window_end", to_timestamp_ntz("window_end"))


def build_gap_filled_candles(ticks: DataFrame, interval: str) -> DataFrame:
    """Build candles per pair, forward-filling empty buckets with the last close and flagging them ``is_filled``.

    Uses deduplicated, priced trades.
    """
    interval_micros = lit(parse_interval_micros(interval)).cast("long")
    sparse_candles = candles(
        without_copies(filter_priced_ticks(ticks), "price", "quantity"), interval
    )
    start = to_epoch_micros("timestamp")
    next_start = coalesce(
        lead(start).over(Window.partitionBy("pair").orderBy("timestamp")),
        start + interval_micros,
    )
    spans = sparse_candles.withColumns(
        {"start": start, "end": next_start - interval_micros}
    )
    buckets = spans.withColumn(
        "bucket", explode(sequence("start", "end", interval_micros))
    )
    is_filled = col("bucket") > col("start")
    return buckets.select(
        "pair",
        to_timestamp_ntz("bucket").alias("timestamp"),
        *(
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in PRICE_COLUMNS
        ),
        *(
            when(is_filled, 0).otherwise(col(name)).alias(name)
            for name in ("num_trades", "volume")
        ),
        is_filled.alias("is_filled"),
    )


def side_bars(
    ticks: DataFrame, interval: str, by: Sequence[str] = ("pair",)
) -> DataFrame:
    """Compute VWAP, quantity, notional and tick count per maker side and bucket.

    Ticks are not deduplicated. The price is null where no quantity was traded.
    """
    single_trade_bars = ticks.filter(isnotnull("timestamp")).withColumns(
        {
            "trade_type": trade_type(),
            "timestamp": bucket_start("timestamp", parse_interval_micros(interval)),
            "quote_qty": notional(),
            "num_trades": lit(1),
        }
    )
    return merge_side_bars(single_trade_bars, by).withColumn(
        "timestamp", to_timestamp_ntz("timestamp")
    )


def merge_side_bars(bars: DataFrame, by: Sequence[str] = ("pair",)) -> DataFrame:
    """Merge partial bars of disjoint trades into one bar per maker side and bucket."""
    return bars.groupBy(*by, "trade_type", "timestamp").agg(
        try_divide(total("quote_qty"), total("quantity")).alias("price"),
        total("quantity").alias("quantity"),
        total("quote_qty").alias("quote_qty"),
        F.sum("num_trades").alias("num_trades"),
    )


def with_side_amounts(pair_candles: DataFrame, pair_side_bars: DataFrame) -> DataFrame:
    """Add each maker side's notional volume to candles of the same interval."""
    side_amounts = pair_side_bars.groupBy("pair", "timestamp").agg(
        *(
            total(when(col("trade_type") == side, col("quote_qty"))).alias(
                f"{side}_quote_qty"
            )
            for side in SIDES
        )
    )
    return pair_candles.join(side_amounts, ["pair", "timestamp"])


def _weighted_sample_key(seed: int, by: Sequence[str]) -> Column:
    """Return an exponentially distributed key whose minimum per bucket samples a price weighted by row count."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *by, "start", "price"), 11
    )
    return -log((hash_bits + 1) / (1 << 53)) / count("*")


def _candle_aggs(sort_key: Column) -> list[Column]:
    """Return the candle aggregates. Open and close are the first and last price by ``sort_key``, even if null."""
    return [
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        min_by("price", sort_key).alias("open"),
        max_by("price", sort_key).alias("close"),
        count("price").alias("num_trades"),
        total(notional()).alias("volume"),
    ]


def _candle_merge_aggs(open_sort_key: str, close_sort_key: str) -> list[Column]:
    return [
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        min_by("open", open_sort_key).alias("open"),
        max_by("close", close_sort_key).alias("close"),
        F.sum("num_trades").alias("num_trades"),
        F.sum("volume").alias("volume"),
    ]
