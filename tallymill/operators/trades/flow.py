"""Order flow analytics: traded volume by side, price level and trade size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions.times import (
    HOUR,
    bucket_start,
    parse_interval_micros,
    to_utc_date,
    to_timestamp_ntz,
)
from tallymill.functions.trades import notional, side_quantities, total, trade_type
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.operators.sketches import estimate_quantiles
from tallymill.operators.trades.id_sets import bitmap_cardinality, build_id_bitmaps
from tallymill.operators.trades.ticks import (
    TRADE_ORDER,
    filter_priced_ticks,
    without_copies,
)

_SIDE_KEY = ["pair", "trade_type"]
_BUCKETS_PER_RANK = 8


def compute_order_flow_balance(ticks: DataFrame, interval: str) -> DataFrame:
    """Compute each maker side's quantity and running total per bucket, along with the buyer share."""
    quantity_columns = side_quantities()
    start = bucket_start("timestamp", parse_interval_micros(interval))
    buckets = (
        without_copies(ticks, "quantity", "is_buyer_maker")
        .groupBy("pair", start.alias("start"))
        .agg(
            *(
                total(quantity).alias(name)
                for name, quantity in quantity_columns.items()
            )
        )
    )
    total_quantity = col("buyer_quantity") + col("seller_quantity")
    cumulative_window = (
        Window.partitionBy("pair")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.select(
        "pair",
        to_timestamp_ntz("start").alias("timestamp"),
        *quantity_columns,
        try_divide("buyer_quantity", total_quantity).alias("buyer_share"),
        *(
            F.sum(name).over(cumulative_window).alias(f"running_{name}")
            for name in quantity_columns
        ),
    )


def compute_volume_profile(ticks: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute trade count and per-side quantity in equal-width price bins between each day's low and high."""
    day_key = ["pair", "trade_date"]
    dated_ticks = filter_priced_ticks(ticks).withColumn(
        "trade_date", to_utc_date("timestamp")
    )
    daily_ranges = dated_ticks.groupBy(day_key).agg(
        F.min("price").alias("day_low"),
        F.max("price").alias("day_high"),
        count("*").alias("rows"),
    )
    trades = without_copies(
        dated_ticks, "trade_date", "price", "quantity", "is_buyer_maker"
    )
    normalized_price = try_divide(
        col("price") - col("day_low"), col("day_high") - col("day_low")
    )
    price_bin = least(
        floor(coalesce(normalized_price, lit(0)) * num_bins), lit(num_bins - 1)
    ).cast("int")
    return (
        join_with_skew_handling(trades, daily_ranges, day_key, "rows")
        .groupBy(*day_key, price_bin.alias("price_bin"), "day_low", "day_high")
        .agg(
            count("*").alias("num_trades"),
            *(
                total(quantity).alias(name)
                for name, quantity in side_quantities().items()
            ),
        )
    )


def get_largest_trades(ticks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest trades by notional per pair and maker side, breaking ties by lowest id."""
    trades = _with_trade_sizes(ticks).select(
        *_SIDE_KEY, *TRADE_ORDER, "price", "quantity", "notional"
    )
    largest_trades = _get_top_k_trades(trades, _SIDE_KEY, "notional", k)
    timestamp = to_timestamp_ntz("timestamp").alias("timestamp")
    return largest_trades.select(
        *_SIDE_KEY, "place", "trade_id", timestamp, "price", "quantity", "notional"
    )


def estimate_trade_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile notional per pair and maker side."""
    quantiles = estimate_quantiles(
        _with_trade_sizes(ticks),
        _SIDE_KEY,
        "notional",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return quantiles.withColumnRenamed("value_count", "num_trades")


def sample_trades_per_hour(ticks: DataFrame, k: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``k`` distinct trades per pair and hour, using a seeded hash of the trade id."""
    hour = bucket_start("timestamp", HOUR).alias("hour")
    sample_key = xxhash64(lit(seed).cast("long"), "pair", "trade_id").alias("draw")
    candidates = ticks.select("pair", hour, "trade_id", "price", "quantity", sample_key)
    return _get_top_k_trades(candidates, ["pair", "hour"], "draw", k).select(
        "pair",
        to_timestamp_ntz("hour").alias("timestamp"),
        col("place").alias("sample_no"),
        col("group_trades").alias("hour_trades"),
        "trade_id",
        "price",
        "quantity",
    )


def _get_top_k_trades(
    ticks: DataFrame, by: Sequence[str], score_column: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` trades by score, with their rank (``place``) and the ``group_trades`` count.

    A first pass buckets the trades by id and takes each bucket's maximum score. These maxima belong
    to distinct trades, so the k-th largest is a lower bound for the top k. Only the few rows at or
    above it need to be deduplicated and sorted.
    """
    buckets = (
        build_id_bitmaps(
            ticks, by, F.max(score_column).alias("best"), count("*").alias("rows")
        )
        .groupBy(*by, pmod("id_word", lit(_BUCKETS_PER_RANK * k)))
        .agg(
            F.max("best").alias("best"),
            F.sum("rows").alias("rows"),
            bitmap_cardinality().alias("trades"),
        )
    )
    ranked_buckets = buckets.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(desc("best")))
    )
    group_stats = ranked_buckets.groupBy(*by).agg(
        F.max(when(col("place") == k, col("best"))).alias("floor"),
        F.sum("rows").alias("rows"),
        F.sum("trades").alias("group_trades"),
    )
    is_candidate = isnull("floor") | (col(score_column) >= col("floor"))
    candidates = (
        join_with_skew_handling(ticks, group_stats, by, "rows")
        .filter(is_candidate)
        .drop("floor", "rows")
    )
    return get_top_k_per_group(
        candidates.distinct(), by, [desc(score_column), "trade_id"], k
    )


def _with_trade_sizes(ticks: DataFrame) -> DataFrame:
    valid_ticks = ticks.dropna(subset=["price", "quantity"])
    return valid_ticks.withColumns({"trade_type": trade_type(), "notional": notional()})
