"""Helpers for filtering, labelling, deduplicating and ordering ticks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline_outer, struct

from tallymill.functions.times import to_utc_date, to_timestamp_ntz
from tallymill.functions.trades import trade_type
from tallymill.operators.ordered import OrderedGroups, split_skewed_groups
from tallymill.operators.trades.id_sets import with_id_word
from tallymill.sources.ticks import TICK_COLUMNS, TRADE_FIELDS

TRADE_KEY = ["pair", "trade_id"]
TRADE_VALUE_COLUMNS = [name for name in TICK_COLUMNS if name not in TRADE_KEY]
TRADE_ORDER = ["timestamp", "trade_id"]
# Sort order for messages that carry versions of the same trade.
MESSAGE_ORDER = ["received_at", "update_id"]


def combine_ticks(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, selecting only the tick columns and keeping duplicates."""
    return reduce(
        DataFrame.unionByName, (batch.select(TICK_COLUMNS) for batch in batches)
    )


def label_ticks(ticks: DataFrame) -> DataFrame:
    """Format ticks for display with a typed timestamp, ``trade_date`` and the maker side as ``trade_type``."""
    labelled = ticks.select(
        "pair",
        to_utc_date("timestamp").alias("trade_date"),
        *TRADE_FIELDS,
        trade_type().alias("trade_type")
    )
    return labelled.withColumn("timestamp", to_timestamp_ntz("timestamp"))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a positive price."""
    return ticks.filter(col("price") > 0)


def without_copies(ticks: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trades, returning the pair, trade ID, ``id_word``, timestamp and given columns."""
    return explode_trade_bundles(bundle_trades(ticks, [*TRADE_ORDER, *columns]))


def bundle_trades(
    ticks: DataFrame, columns: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect the given columns into a deduplicated array of up to 64 ``trades`` per pair and ``id_word``.

    Shuffling bundles is twice as fast as ``distinct`` and preserves time locality for
    downstream aggregations.
    """
    grouped = with_id_word(ticks).groupBy("id_word", "pair", *extra_keys)
    return grouped.agg(collect_set(struct(*columns)).alias("trades"))


def explode_trade_bundles(bundles: DataFrame) -> DataFrame:
    """Explode the output of ``bundle_trades`` into one row per trade."""
    return bundles.select("*", inline_outer("trades")).drop("trades")


def group_in_trade_order(ticks: DataFrame, *columns: str) -> OrderedGroups:
    """Group ticks by pair for windowing in trade order, keeping the trade ID, timestamp and given columns."""
    return split_skewed_groups(
        ticks.select("pair", *TRADE_ORDER, *columns), ["pair"], TRADE_ORDER
    )
