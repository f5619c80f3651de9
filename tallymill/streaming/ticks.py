"""Streaming aggregations over ticks that may arrive out of order and arbitrarily late.

Ticks with a null timestamp cannot be assigned to a bucket or burst, and are dropped.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import (
    bucket_index,
    bucket_start,
    to_epoch_micros,
    parse_interval_micros,
    to_utc_date,
)
from tallymill.operators.joins import broadcast_if_small, join_null_safe
from tallymill.operators.trades.activity import build_partial_bursts, merge_bursts
from tallymill.operators.trades.candles import (
    CANDLE_BOUNDS_SCHEMA,
    CANDLE_VALUES_SCHEMA,
    build_partial_candles,
    merge_partial_candles,
    build_rolling_candles,
)
from tallymill.operators.trades.id_sets import (
    ID_BITMAP_SCHEMA,
    build_id_bitmaps,
    prune_id_bitmaps,
    exclude_seen_ticks,
)
from tallymill.operators.trades.ticks import without_copies
from tallymill.runtime import materialize
from tallymill.sources.store import Store, Table, collect_partition_values
from tallymill.sources.tables import RowFilter
from tallymill.streaming.runner import write_stream_to_store, require_same_interval


def _define_daily_table(
    name: str, columns: str, upsert_key: str | None = None, unique: bool = False
) -> Table:
    key = ("day", "pair", upsert_key) if upsert_key else ()
    return Table(
        name,
        f"pair string, {columns}, day date",
        partition_by="day",
        key=key,
        unique=unique,
    )


CANDLES = _define_daily_table(
    "candles",
    f"timestamp timestamp_ntz, {CANDLE_VALUES_SCHEMA}, {CANDLE_BOUNDS_SCHEMA}",
    "timestamp",
)
COUNTED_IDS = _define_daily_table("counted_ids", ID_BITMAP_SCHEMA)
HOURLY_CANDLES = _define_daily_table(
    "hours",
    f"timestamp timestamp_ntz, {CANDLE_VALUES_SCHEMA}, {CANDLE_BOUNDS_SCHEMA}",
    "timestamp",
)
DAY_TICKER = _define_daily_table(
    "ticker", f"window_end timestamp_ntz, {CANDLE_VALUES_SCHEMA}"
)
# Bursts are partitioned by the day they end.
BURSTS = _define_daily_table(
    "bursts",
    "start_time timestamp_ntz, end_time timestamp_ntz, num_trades bigint, volume double",
    "start_time",
    unique=True,
)

# Width of the time buckets used to join new ticks to nearby bursts, as a multiple of the inactivity gap (``pause``).
_GAPS_PER_BUCKET = 16
_PAIR_DAY_KEYS = ["day", "pair"]
_ONE_DAY = dt.timedelta(days=1)


def keep_candles(
    ticks: DataFrame, folder: str, interval: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``CANDLES``, counting each trade once no matter how often or how late it arrives.

    With unbounded lateness, no watermark can evict deduplication state. So the job stores one bit per
    trade in ``COUNTED_IDS`` instead of a state entry, and each batch reads only the bitmaps for its own days.
    Bitmaps whose ID range contains none of the batch's IDs are pruned before merging.
    """
    day = to_utc_date(bucket_start("timestamp", parse_interval_micros(interval)))

    def apply_batch(batch: DataFrame, store: Store) -> None:
        require_same_interval(store, interval)
        batch_ids = materialize(build_id_bitmaps(batch, _PAIR_DAY_KEYS))
        days = collect_partition_values(batch_ids, "day")
        seen_ids = prune_id_bitmaps(store.read(COUNTED_IDS, days), batch_ids)
        new_trades = exclude_seen_ticks(
            without_copies(batch, "day", "price", "quantity"), seen_ids
        )
        _upsert_candles(new_trades, interval, store, CANDLES, days)
        store.append(COUNTED_IDS, batch_ids)

    return write_stream_to_store(
        _drop_null_timestamps(ticks).withColumn("day", day), folder, apply_batch, every
    )


def keep_day_ticker(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Update ``DAY_TICKER`` with a rolling 24-hour candle ending on each hour. Ticks are not deduplicated.

    Each batch is merged into hourly candles first, so a tick updates one row instead of 24.
    """

    def apply_batch(batch: DataFrame, store: Store) -> None:
        days = collect_partition_values(batch, "day")
        _upsert_candles(batch, "1h", store, HOURLY_CANDLES, days)
        window_end_days = {*days, *(day + _ONE_DAY for day in days)}
        hourly_candles = store.read(
            HOURLY_CANDLES, {*window_end_days, *(day - _ONE_DAY for day in days)}
        )
        windows = build_rolling_candles(hourly_candles, "1h", 24).withColumn(
            "day", to_date("window_end")
        )
        store.replace(
            DAY_TICKER,
            windows.filter(col("day").isin(window_end_days)),
            window_end_days,
        )

    return write_stream_to_store(
        _drop_null_timestamps(ticks).withColumn("day", to_utc_date("timestamp")),
        folder,
        apply_batch,
        every,
    )


def keep_bursts(
    ticks: DataFrame, folder: str, pause: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``BURSTS``. A late tick can extend a burst or merge two. Ticks are not deduplicated."""
    pause_micros = parse_interval_micros(pause)

    def apply_batch(batch: DataFrame, store: Store) -> None:
        partials = build_partial_bursts(batch, pause)
        nearby = store.read(BURSTS, [])
        if not store.is_empty(BURSTS):
            partials = materialize(partials)
            days = _find_nearby_burst_days(partials, store, pause_micros)
            if not store.is_empty(BURSTS, days):
                nearby = materialize(
                    store.read(
                        BURSTS,
                        days,
                        only=_build_nearby_burst_filter(partials, pause_micros),
                    )
                )
        merged = merge_bursts(nearby.drop("day").unionByName(partials), pause)
        store.revise(
            BURSTS, merged.withColumn("day", to_date("end_time")), stale=nearby
        )

    return write_stream_to_store(
        _drop_null_timestamps(ticks), folder, apply_batch, every
    )


def _drop_null_timestamps(ticks: DataFrame) -> DataFrame:
    return ticks.filter(isnotnull("timestamp"))


def _upsert_candles(
    ticks: DataFrame, interval: str, store: Store, table: Table, days: list[dt.date]
) -> None:
    """Merge ticks into their stored candles without rereading earlier ticks. Other candles are unchanged."""
    partials = build_partial_candles(ticks, interval, _PAIR_DAY_KEYS)
    if not store.is_empty(table, days):
        partials = materialize(partials)
        changed_keys = broadcast_if_small(partials.select(*table.key))
        existing = store.read(
            table,
            days,
            only=lambda df: join_null_safe(df, changed_keys, table.key, "left_semi"),
        )
        partials = partials.unionByName(existing)
    store.revise(table, merge_partial_candles(partials, _PAIR_DAY_KEYS))


def _build_nearby_burst_filter(partials: DataFrame, pause: int) -> RowFilter:
    """Build a filter for bursts that share a time bucket with a partial burst padded by ``pause`` on each side."""

    def explode_buckets(margin: int) -> Column:
        bounds = (
            to_epoch_micros("start_time") - margin,
            to_epoch_micros("end_time") + margin,
        )
        return explode(
            sequence(*(bucket_index(ts, _GAPS_PER_BUCKET * pause) for ts in bounds))
        ).alias("cell")

    affected_buckets = broadcast_if_small(
        materialize(partials.select("pair", explode_buckets(pause)).distinct())
    )

    def filter_nearby(bursts: DataFrame) -> DataFrame:
        nearby = join_null_safe(
            bursts.select("*", explode_buckets(0)),
            affected_buckets,
            ["pair", "cell"],
            "left_semi",
        )
        return nearby.drop("cell").distinct()

    return filter_nearby


def _find_nearby_burst_days(
    partials: DataFrame, store: Store, pause: int
) -> set[dt.date]:
    """Return the days within ``pause`` of a partial burst, plus later days with a burst that overlaps them."""
    first = to_utc_date(to_epoch_micros("start_time") - pause)
    last = to_utc_date(to_epoch_micros("end_time") + pause)
    days = set(
        collect_partition_values(
            partials.select(explode(sequence(first, last)).alias("day")), "day"
        )
    )
    first_day = min(days, default=dt.date.max)
    later_days = {
        day
        for day in map(dt.date.fromisoformat, store.partitions(BURSTS))
        if day > first_day
    } - days
    if not later_days:
        return days
    spanned_day = explode(sequence(to_date("start_time"), "day"))
    overlapping = (
        store.read(BURSTS, later_days)
        .withColumn("spanned", spanned_day)
        .filter(col("spanned").isin(days))
    )
    return days.union(collect_partition_values(overlapping, "day"))
