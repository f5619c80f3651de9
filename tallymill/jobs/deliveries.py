"""Jobs that upsert deliveries (batches of updates) into stored trades and their candles.

Every stored trade records the version of its source message, and only a newer message replaces
it, so merges are idempotent and order-independent. A merge reads only the date partitions that
may contain its trades, and writes only the trades and candles that it changes.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallymill.functions.times import (
    DAY,
    MILLISECOND,
    bucket_index,
    parse_interval_micros,
    to_utc_date,
    to_timestamp_ntz,
)
from tallymill.operators.joins import fits_broadcast
from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.trades.candles import CANDLE_VALUES_SCHEMA, candles
from tallymill.operators.trades.id_sets import filter_by_id_bitmaps, build_id_bitmaps
from tallymill.operators.trades.ticks import (
    MESSAGE_ORDER,
    TRADE_KEY,
    TRADE_VALUE_COLUMNS,
    bundle_trades,
    explode_trade_bundles,
)
from tallymill.runtime import materialize
from tallymill.sources.id_ranges import record_id_ranges
from tallymill.sources.store import Store, Table, collect_partition_values
from tallymill.sources.ticks import TICK_COLUMNS, TRADE_FIELDS, UPDATE_SCHEMA

# Audit columns describe a trade's latest message: its 1-based ``delivery`` number, its ``outcome``
# (``inserted``, ``updated`` or ``unchanged``), and the trade's previous timestamp (``old_time``).
TRADES = Table(
    "trades",
    f"{UPDATE_SCHEMA}, delivery int, outcome string, old_time bigint, trade_date date",
    partition_by="trade_date",
    key=("trade_date", *TRADE_KEY),
)
# ``touched`` flags the candles that were recomputed because of a delivery.
CANDLES = Table(
    "candles",
    f"pair string, timestamp timestamp_ntz, {CANDLE_VALUES_SCHEMA}, touched boolean, trade_date date",
    partition_by="trade_date",
    key=("trade_date", "pair", "timestamp"),
)

_CANDLE_MILLISECONDS = "candle_milliseconds"
_DELIVERIES = "deliveries"


def start_store(
    ticks: DataFrame, folder: str, candle_interval: str | None = None
) -> None:
    """Overwrite a store with deduplicated trades and, if an interval is given, their candles."""
    interval_ms = (
        parse_interval_micros(candle_interval) // MILLISECOND if candle_interval else 0
    )
    ticks_with_date = ticks.withColumn("trade_date", to_utc_date("timestamp"))
    bundles = bundle_trades(ticks_with_date, list(TRADE_FIELDS), ["trade_date"]).hint(
        "rebalance", "trade_date"
    )
    trades = explode_trade_bundles(
        bundles.sortWithinPartitions("trade_date", "pair", "id_word")
    )
    audit_columns = {
        "update_id": lit(None).cast("bigint"),
        "received_at": lit(None).cast("timestamp_ntz"),
        "delivery": lit(0),
        "outcome": lit("unchanged"),
        "old_time": lit(None).cast("bigint"),
    }
    store = Store(ticks.sparkSession, folder)
    store.clear()
    stored_trades = store.append(
        TRADES, trades.withColumns(audit_columns), clustered=True
    )
    record_id_ranges(stored_trades, store)
    if candle_interval:
        store.append(
            CANDLES,
            _build_candles_for_store(stored_trades, candle_interval, touched=False),
        )
        store.set_mark(_CANDLE_MILLISECONDS, interval_ms)
    store.commit()


def apply_delivery(updates: DataFrame, folder: str) -> None:
    """Merge a delivery into a store's trades, and its candles if it has any, in one commit."""
    store = Store(updates.sparkSession, folder)
    merge_delivery(updates, store)
    store.commit()


def merge_delivery(updates: DataFrame, store: Store) -> None:
    """Stage the changes for ``apply_delivery`` without committing them."""
    delivery_number = (store.mark(_DELIVERIES) or 0) + 1
    messages = updates.select(*TICK_COLUMNS, *MESSAGE_ORDER).withColumns(
        {"delivery": lit(delivery_number), "trade_date": to_utc_date("timestamp")}
    )
    stored_trades = _read_candidate_trades(
        store, record_id_ranges(messages, store), messages
    )
    changes = materialize(
        _filter_newer_versions(
            get_latest_per_key(messages, TRADE_KEY, MESSAGE_ORDER), stored_trades
        )
    )
    moved_trades = changes.filter(
        (col("outcome") == "updated")
        & ~to_utc_date("old_time").eqNullSafe(col("trade_date"))
    )
    store.revise(
        TRADES,
        changes,
        stale=moved_trades.withColumn("trade_date", to_utc_date("old_time")),
    )
    store.set_mark(_DELIVERIES, delivery_number)
    if interval_ms := store.mark(_CANDLE_MILLISECONDS):
        _refresh_candles(changes, store, f"{interval_ms}ms")


def read_current_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of each trade in a store."""
    return Store(spark, folder).read(TRADES)


def read_current_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's current candles."""
    return Store(spark, folder).read(CANDLES)


def _read_candidate_trades(
    store: Store, days: list[dt.date], messages: DataFrame
) -> DataFrame:
    """Read the trades for ``days``, filtered to the messages' trade ids if those are small enough to broadcast."""
    id_bitmaps = build_id_bitmaps(messages, ["pair"])
    if days and fits_broadcast(id_bitmaps):
        return store.read(
            TRADES,
            days,
            only=lambda trades: filter_by_id_bitmaps(trades, broadcast(id_bitmaps)),
        )
    return store.read(TRADES, days)


def _filter_newer_versions(incoming: DataFrame, stored_trades: DataFrame) -> DataFrame:
    """Return incoming trades that are new or newer than the stored version, adding ``outcome`` and ``old_time``."""
    values = struct(*TRADE_VALUE_COLUMNS)
    version = struct(*MESSAGE_ORDER)
    existing = get_latest_per_key(
        stored_trades, TRADE_KEY, [*MESSAGE_ORDER, *TRADE_VALUE_COLUMNS]
    )
    existing = existing.select(
        *TRADE_KEY, values.alias("old"), version.alias("old_version")
    )
    is_new = isnull("old")
    outcome = (
        when(is_new, "inserted")
        .when(col("old") == values, "unchanged")
        .otherwise("updated")
    )
    upserts = incoming.join(existing, TRADE_KEY, "left").filter(
        is_new | (version > col("old_version"))
    )
    return upserts.select(
        *incoming.columns,
        outcome.alias("outcome"),
        col("old.timestamp").alias("old_time"),
    )


def _refresh_candles(changes: DataFrame, store: Store, interval: str) -> None:
    """Recompute candles for the old and new buckets of changed trades, deleting any that are now empty."""
    width = parse_interval_micros(interval)
    timestamps = changes.select(
        "pair", explode(array("timestamp", "old_time")).alias("time")
    ).dropna()
    affected_buckets = materialize(
        timestamps.select(
            "pair", bucket_index("time", width).alias("bucket")
        ).distinct()
    )
    start = col("bucket") * width
    stale_keys = affected_buckets.select(
        "pair",
        to_timestamp_ntz(start).alias("timestamp"),
        to_utc_date(start).alias("trade_date"),
    )
    days = _get_bucket_dates(affected_buckets, width)
    # Bitmaps are compact enough to broadcast even millions of buckets.
    bucket_bitmaps = build_id_bitmaps(affected_buckets, ["pair"], column="bucket")

    def filter_to_affected_buckets(trades: DataFrame) -> DataFrame:
        trades_with_bucket = trades.withColumn(
            "bucket", bucket_index("timestamp", width)
        )
        return filter_by_id_bitmaps(
            trades_with_bucket, broadcast(bucket_bitmaps), "bucket"
        ).drop("bucket")

    if fits_broadcast(bucket_bitmaps):
        recomputed = _build_candles_for_store(
            store.read(TRADES, days, only=filter_to_affected_buckets),
            interval,
            touched=True,
        )
    else:
        # Aggregating every bucket for these days is cheaper than shuffling the trades to filter them first.
        recomputed = _build_candles_for_store(
            store.read(TRADES, days), interval, touched=True
        )
        recomputed = recomputed.join(stale_keys, stale_keys.columns, "left_semi")
    store.revise(CANDLES, recomputed, stale_keys)


def _get_bucket_dates(buckets: DataFrame, width: int) -> list[dt.date]:
    start = col("bucket") * width
    days = sequence(bucket_index(start, DAY), bucket_index(start + (width - 1), DAY))
    bucket_days = buckets.select(explode(days).alias("day"))
    return collect_partition_values(
        bucket_days.withColumn("trade_date", to_utc_date(col("day") * DAY)),
        "trade_date",
    )


def _build_candles_for_store(
    trades: DataFrame, interval: str, touched: bool
) -> DataFrame:
    bars = candles(trades, interval)
    return bars.withColumns(
        {"touched": lit(touched), "trade_date": to_date("timestamp")}
    )
