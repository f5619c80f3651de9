"""Streaming jobs for the live feed, whose messages hold a full trade, an ``update_id`` and ``received_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import (
    to_epoch_micros,
    parse_interval_micros,
    to_utc_date,
)
from tallymill.jobs.deliveries import merge_delivery
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.operators.trades.candles import merge_side_bars, side_bars
from tallymill.operators.trades.id_sets import (
    build_id_bitmaps,
    prune_id_bitmaps,
    exclude_seen_ticks,
)
from tallymill.operators.trades.ticks import MESSAGE_ORDER, TRADE_KEY
from tallymill.runtime import materialize
from tallymill.sources.id_ranges import record_id_ranges
from tallymill.sources.store import Store, Table
from tallymill.sources.ticks import UPDATE_SCHEMA
from tallymill.streaming.runner import write_stream_to_store, require_same_interval
from tallymill.streaming.ticks import COUNTED_IDS

_BAR_SCHEMA = (
    "pair string, trade_type string, timestamp timestamp_ntz, "
    "price double, quantity double, quote_qty double, num_trades bigint"
)
FINAL_BARS = Table("side_bars", f"{_BAR_SCHEMA}, day date", partition_by="day")
OPEN_BARS = Table("open_bars", _BAR_SCHEMA)
# Late messages are partitioned by the day they were received.
LATE_MESSAGES = Table("late", f"{UPDATE_SCHEMA}, day date", partition_by="day")

_WATERMARK_KEY = "final_before"


def keep_latest_trades(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each trade into a ``jobs.deliveries`` store, regardless of arrival order."""
    return write_stream_to_store(messages, folder, merge_delivery, every)


def publish_final_side_bars(
    messages: DataFrame,
    folder: str,
    interval: str,
    grace: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each side bar to ``FINAL_BARS`` exactly once, as soon as no on-time message can change it.

    Batches must arrive in ``received_at`` order, as they do from ``read_file_stream`` if deliveries
    land atomically and in that order. A message received more than ``grace`` after its trade
    goes to ``LATE_MESSAGES``, as does an out-of-order message whose bar is already published.
    The rest are deduplicated to the first message per trade. The watermark is based on
    ``received_at`` rather than event time, so a trade with a bad timestamp cannot advance it.
    """
    interval_micros = parse_interval_micros(interval)
    grace_micros = parse_interval_micros(grace)
    event_time = col("timestamp")
    received_at = to_epoch_micros("received_at")

    def apply_batch(batch: DataFrame, store: Store) -> None:
        require_same_interval(store, interval)
        max_received_at = batch.agg(F.max(received_at)).first()[0]
        if max_received_at is None:
            return
        is_on_time = received_at - event_time <= grace_micros
        watermark = (
            (max_received_at - grace_micros) // interval_micros * interval_micros
        )
        if (previous_watermark := store.mark(_WATERMARK_KEY)) is not None:
            is_on_time &= event_time >= previous_watermark
            watermark = max(watermark, previous_watermark)
        store.append(
            LATE_MESSAGES,
            batch.filter(~is_on_time).withColumn("day", to_date("received_at")),
        )

        new_bars = side_bars(
            _deduplicate_messages(batch.filter(is_on_time), store), interval
        )
        bars = materialize(merge_side_bars(store.read(OPEN_BARS).unionByName(new_bars)))
        is_final = to_epoch_micros("timestamp") < watermark
        store.append(
            FINAL_BARS, bars.filter(is_final).withColumn("day", to_date("timestamp"))
        )
        store.replace(OPEN_BARS, bars.filter(~is_final))
        store.set_mark(_WATERMARK_KEY, watermark)

    return write_stream_to_store(messages, folder, apply_batch, every)


def _deduplicate_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return the first message of each unseen trade, and record the IDs so that later batches skip them."""
    first_messages = get_top_k_per_group(messages, TRADE_KEY, MESSAGE_ORDER, 1)
    seen_ids = store.read(COUNTED_IDS, record_id_ranges(messages, store))
    batch_ids = store.append(
        COUNTED_IDS,
        build_id_bitmaps(
            messages.withColumn("day", to_utc_date("timestamp")), ["day", "pair"]
        ),
    )
    return exclude_seen_ticks(first_messages, prune_id_bitmaps(seen_ids, batch_ids))
