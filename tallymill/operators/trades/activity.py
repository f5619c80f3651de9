"""Activity-based trade aggregations: notional bars, trade count bars, taker orders and sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    when,
)

from tallymill.functions.times import (
    bucket_index,
    bucket_start,
    to_epoch_micros,
    parse_interval_micros,
    to_timestamp_ntz,
)
from tallymill.functions.trades import notional, total, trade_type
from tallymill.operators.ordered import running_sum, split_skewed_groups
from tallymill.operators.trades.history import STRETCH_BUCKETS
from tallymill.operators.trades.ticks import group_in_trade_order, filter_priced_ticks
from tallymill.runtime import materialize


def notional_bars(ticks: DataFrame, notional_per_bar: int) -> DataFrame:
    """Build OHLC bars of about ``notional_per_bar`` each from deduplicated priced trades.

    Notional amounts are truncated to integers and summed exactly. A trade is assigned to the bar
    in which it starts, so a large trade leaves gaps in the bar numbers.
    """
    if notional_per_bar <= 0:
        raise ValueError("The amount of a bar must be positive")
    amount = coalesce(notional().cast("long"), lit(0))
    # Sum quotients and remainders separately so that a pair's total can exceed 64 bits without overflow.
    quotient = bucket_index(amount, notional_per_bar)
    remainder = pmod(amount, lit(notional_per_bar))
    trades = (
        group_in_trade_order(filter_priced_ticks(ticks), "price", "quantity")
        .without_copies()
        .with_running(
            wholes=running_sum(quotient),
            rests=running_sum(remainder),
            number=running_sum(lit(1)),
        )
    )
    bar_no = (
        col("wholes")
        - quotient
        + bucket_index(col("rests") - remainder, notional_per_bar)
    )
    bars = trades.rows.groupBy("pair", bar_no.alias("bar_no"))
    return bars.agg(*_bar_aggs("number"), F.sum(amount).alias("amount"))


def trade_count_bars(ticks: DataFrame, trades_per_bar: int) -> DataFrame:
    """Build OHLC bars of ``trades_per_bar`` deduplicated priced trades. A pair's last bar may have fewer."""
    if trades_per_bar <= 0:
        raise ValueError("The number of trades in a bar must be positive")
    trades = group_in_trade_order(
        filter_priced_ticks(ticks), "price", "quantity"
    ).without_copies("price", "quantity")
    numbered = trades.with_running(number=running_sum(lit(1))).rows
    bars = numbered.groupBy(
        "pair", bucket_index(col("number") - 1, trades_per_bar).alias("bar_no")
    )
    return bars.agg(*_bar_aggs("number"), total(notional()).alias("volume"))


def taker_orders(ticks: DataFrame) -> DataFrame:
    """Reconstruct taker orders from runs of consecutive trade ids with the same pair, timestamp and maker side."""
    group_keys = ["timestamp", "pair", "trade_type"]
    fills = ticks.withColumn("trade_type", trade_type()).select(
        *group_keys, "trade_id", "price", "quantity"
    )
    deduplicated = split_skewed_groups(fills, group_keys, ["trade_id"]).without_copies()
    numbered = deduplicated.with_running(number=running_sum(lit(1)))
    # Gaps and islands: trade id minus row number is constant within a run, so it identifies the run.
    run_id = (col("trade_id") - (col("number") - 1)).alias("run")
    price_levels = numbered.rows.groupBy(*group_keys, run_id, "price").agg(
        F.min("trade_id").alias("first_trade_id"),
        F.max("trade_id").alias("last_trade_id"),
        F.sum("quantity").alias("quantity"),
        F.sum(notional()).alias("quote_qty"),
    )
    orders = price_levels.groupBy(*group_keys, "run").agg(
        F.min("first_trade_id").alias("first_trade_id"),
        F.max("last_trade_id").alias("last_trade_id"),
        total("quantity").alias("quantity"),
        total("quote_qty").alias("quote_qty"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        count("price").alias("price_levels"),
    )
    key_columns = ["pair", "first_trade_id", "last_trade_id", "trade_type"]
    timestamp = to_timestamp_ntz("timestamp").alias("timestamp")
    return orders.select(
        *key_columns, timestamp, "quantity", "quote_qty", "high", "low", "price_levels"
    )


def sessionize_trades(ticks: DataFrame, pause: str) -> DataFrame:
    """Group each pair's ticks into sessions (bursts), starting a new one after a gap longer than ``pause``."""
    return merge_bursts(build_partial_bursts(ticks, pause), pause)


def build_partial_bursts(ticks: DataFrame, pause: str) -> DataFrame:
    """Pre-aggregate ticks into one partial burst per pair and time bucket of width ``pause``.

    No gap within a bucket can exceed ``pause``, so its ticks belong to the same burst. The number
    of partial bursts per pair is bounded by the time range, regardless of the number of trades.
    """
    bucket = bucket_start("timestamp", parse_interval_micros(pause))
    partial_bursts = ticks.groupBy("pair", bucket.alias("bucket")).agg(
        to_timestamp_ntz(F.min("timestamp")).alias("start_time"),
        to_timestamp_ntz(F.max("timestamp")).alias("end_time"),
        count("*").alias("num_trades"),
        total(notional()).alias("volume"),
    )
    return partial_bursts.drop("bucket")


def merge_bursts(bursts: DataFrame, pause: str) -> DataFrame:
    """Merge each pair's bursts that overlap or are at most ``pause`` apart.

    Bursts are first merged within time partitions (``stretch``). Each burst is replicated, with null
    totals, to any later partition that it or its trailing ``pause`` reaches. As a result, at most two
    merged bursts per partition cross a boundary, and only those need a second merge.
    """
    pause_micros = parse_interval_micros(pause)
    first_partition = bucket_index(
        bucket_index(to_epoch_micros("start_time"), pause_micros), STRETCH_BUCKETS
    )
    last_partition = bucket_index(
        bucket_index(to_epoch_micros("end_time"), pause_micros) + 1, STRETCH_BUCKETS
    )
    replicated = bursts.select(
        "*",
        posexplode_outer(sequence(first_partition, last_partition)).alias(
            "visit", "stretch"
        ),
    )
    totals = {
        name: when(col("visit") > 0, None).otherwise(col(name))
        for name in ("num_trades", "volume")
    }
    per_partition = _merge_bursts_within_groups(
        replicated.withColumns(totals), ["pair", "stretch"], pause_micros
    )
    per_partition = materialize(
        per_partition.withColumn("crosses", ~first_partition.eqNullSafe(last_partition))
    )
    cross_partition = _merge_bursts_within_groups(
        per_partition.filter("crosses"), ["pair"], pause_micros
    )
    return cross_partition.union(
        per_partition.filter("not crosses").select(cross_partition.columns)
    )


def _merge_bursts_within_groups(
    bursts: DataFrame, by: list[str], pause: int
) -> DataFrame:
    window = Window.partitionBy(by).orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = to_epoch_micros("start_time") - to_epoch_micros(max_previous_end) > pause
    numbered = bursts.withColumn("is_new", is_new).withColumn(
        "burst", count_if("is_new").over(window)
    )
    return _merged(numbered, [*by, "burst"]).drop("burst")


def _merged(bursts: DataFrame, by: list[str]) -> DataFrame:
    return bursts.groupBy(by).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("num_trades").alias("num_trades"),
        F.sum("volume").alias("volume"),
    )


def _bar_aggs(order_column: str) -> list[Column]:
    return [
        to_timestamp_ntz(F.min("timestamp")).alias("start_time"),
        to_timestamp_ntz(F.max("timestamp")).alias("end_time"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        min_by("price", order_column).alias("open"),
        max_by("price", order_column).alias("close"),
        count("*").alias("num_trades"),
    ]
