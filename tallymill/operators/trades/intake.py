"""Data quality checks to review before loading incoming data into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_add,
    try_subtract,
    unix_date,
    when,
)

from tallymill.functions.times import (
    HOUR,
    bucket_start,
    to_epoch_micros,
    parse_interval_micros,
    to_utc_date,
    to_timestamp_ntz,
)
from tallymill.functions.trades import notional, total
from tallymill.operators.joins import fits_broadcast
from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.trades.id_sets import (
    filter_by_id_bitmaps,
    bitmap_cardinality,
    build_id_bitmaps,
)
from tallymill.operators.trades.ticks import (
    MESSAGE_ORDER,
    TRADE_KEY,
    TRADE_VALUE_COLUMNS,
)
from tallymill.sources.archives import DAY_KEY


def audit_archives(ticks: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Compute quality metrics per pair and day in ``loaded_days``, from ticks with their archive's ``trade_date``.

    ``strays`` counts ticks timestamped on another day; a day full of them indicates the wrong time unit.
    ``skipped_ids`` is the gap between the previous day's last id and this day's first. It is
    negative if the two days overlap, and null if the previous day has no ids.
    """
    count_aggs = {
        "row_count": count("*"),
        "null_ids": count_if(isnull("trade_id")),
        "null_times": count_if(isnull("timestamp")),
        "strays": count_if(to_utc_date("timestamp") != col("trade_date")),
    }
    id_range_aggs = [
        F.min("trade_id").alias("low_id"),
        F.max("trade_id").alias("high_id"),
    ]
    bitmaps = build_id_bitmaps(
        ticks,
        DAY_KEY,
        *(agg.alias(name) for name, agg in count_aggs.items()),
        *id_range_aggs,
    )
    daily_stats = bitmaps.groupBy(DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in count_aggs),
        coalesce(bitmap_cardinality(), lit(0)).alias("ids"),
        F.min("low_id").alias("low_id"),
        F.max("high_id").alias("high_id"),
    )
    daily_stats = (
        loaded_days.select(DAY_KEY)
        .join(daily_stats, DAY_KEY, "left")
        .fillna(0, [*count_aggs, "ids"])
    )
    prev_day_window = (
        Window.partitionBy("pair").orderBy(unix_date("trade_date")).rangeBetween(-1, -1)
    )
    expected_id = try_add(F.max("high_id").over(prev_day_window), lit(1))
    return daily_stats.select(
        *DAY_KEY,
        *count_aggs,
        (col("row_count") - col("null_ids") - col("ids")).alias("repeated_ids"),
        try_subtract("low_id", expected_id).alias("skipped_ids"),
    )


def delivery_changes(ticks: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize per pair the changes that upserting ``updates`` would make, without applying them.

    Uses the latest message for each trade. A corrected trade can be counted under several columns. The
    amounts are the notional of the new and corrected trades, and of the versions that they replace.
    """
    update_bitmaps = build_id_bitmaps(updates, ["pair"])
    candidates = (
        filter_by_id_bitmaps(ticks, broadcast(update_bitmaps))
        if fits_broadcast(update_bitmaps)
        else ticks
    )
    values = struct(*TRADE_VALUE_COLUMNS)
    existing_trades = candidates.dropDuplicates(TRADE_KEY).select(
        *TRADE_KEY, values.alias("old")
    )
    is_new = isnull("old")
    is_duplicate = col("old").eqNullSafe(values)

    def count_corrections(name: str) -> Column:
        return count_if(~is_new & ~col(name).eqNullSafe(col(f"old.{name}")))

    joined = get_latest_per_key(updates, TRADE_KEY, MESSAGE_ORDER).join(
        existing_trades, TRADE_KEY, "left"
    )
    return joined.groupBy("pair").agg(
        count_if(is_new).alias("new_trades"),
        count_if(is_duplicate).alias("repeated_trades"),
        count_if(~is_new & ~is_duplicate).alias("corrected_trades"),
        count_corrections("price").alias("corrected_prices"),
        count_corrections("quantity").alias("corrected_quantities"),
        count_corrections("timestamp").alias("corrected_times"),
        total(when(~is_duplicate, notional())).alias("added_amount"),
        total(when(~is_duplicate, col("old.price") * col("old.quantity"))).alias(
            "removed_amount"
        ),
    )


def compute_late_arrival_rates(
    messages: DataFrame, grace_periods: Sequence[str]
) -> DataFrame:
    """Compute the count and share of messages arriving over each grace period after their trade, per arrival hour.

    This shows how long a bar must stay open to capture most trades. Messages are not deduplicated.
    """
    received_micros = to_epoch_micros("received_at")
    delay = received_micros - col("timestamp")
    late_counts = (
        struct(
            lit(period).alias("grace"),
            count_if(delay > parse_interval_micros(period)).alias("late_count"),
        )
        for period in grace_periods
    )
    return (
        messages.groupBy(bucket_start(received_micros, HOUR).alias("hour"))
        .agg(count("*").alias("message_count"), array(*late_counts).alias("outcomes"))
        .select(
            to_timestamp_ntz("hour").alias("received_hour"),
            "message_count",
            inline("outcomes"),
        )
        .withColumn("late_share", col("late_count") / col("message_count"))
    )
