"""Exact sets of trade ids stored as bitmaps, with each row covering 64 consecutive ids.

Ids come in consecutive runs, so map-side aggregation reduces the ticks to about 1/64 of the rows
before the shuffle. The same step removes any number of duplicates. Sparse ids only cost more
rows. Ids are not unique across pairs, so every group must lie within one pair.
Any other integer ``column`` with dense values can be used in place of the ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

from tallymill.operators.joins import broadcast_if_small

ID_BITMAP_SCHEMA = "id_word bigint, id_bits bigint"

_WORD_KEY = ["pair", "id_word"]
_WORD_SHIFT = 6


def with_id_word(ticks: DataFrame, column: str = "trade_id") -> DataFrame:
    """Add each id's bitmap word index as ``id_word``. An existing column is kept to preserve partitioning."""
    if "id_word" in ticks.columns:
        return ticks
    return ticks.withColumn(
        "id_word", shiftright(col(column).cast("long"), _WORD_SHIFT)
    )


def build_id_bitmaps(
    ticks: DataFrame, by: Sequence[str], *aggregates: Column, column: str = "trade_id"
) -> DataFrame:
    """Encode each group's ids as ``id_word`` and ``id_bits``, computing any extra aggregates per word."""
    grouped = with_id_word(ticks, column).groupBy(*by, "id_word")
    return grouped.agg(bit_or(_id_bitmask(column)).alias("id_bits"), *aggregates)


def bitmap_cardinality() -> Column:
    """Return an aggregate that counts the ids in rows produced by ``build_id_bitmaps``."""
    return F.sum(bit_count("id_bits"))


def count_distinct_trades(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's exact distinct trade count as ``num_trades``."""
    return (
        build_id_bitmaps(ticks, by)
        .groupBy(*by)
        .agg(bitmap_cardinality().alias("num_trades"))
    )


def filter_by_id_bitmaps(
    ticks: DataFrame, bitmaps: DataFrame, column: str = "trade_id"
) -> DataFrame:
    """Keep the ticks whose id is in their pair's bitmap. ``bitmaps`` must have one row per pair and word."""
    joined = with_id_word(ticks, column).join(bitmaps, _WORD_KEY)
    return joined.filter(col("id_bits").bitwiseAND(_id_bitmask(column)) != 0).select(
        ticks.columns
    )


def prune_id_bitmaps(bitmaps: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Keep the bitmap rows whose pair and word appear in ``lookup_keys``, which should be cheap to read twice."""
    return bitmaps.join(
        broadcast_if_small(lookup_keys.select(_WORD_KEY)), _WORD_KEY, "left_semi"
    )


def exclude_seen_ticks(ticks: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Drop the ticks whose pair and id are already in ``seen_bitmaps``."""
    merged_bitmaps = seen_bitmaps.groupBy(_WORD_KEY).agg(
        bit_or("id_bits").alias("id_bits")
    )
    is_new = coalesce(col("id_bits").bitwiseAND(_id_bitmask("trade_id")), lit(0)) == 0
    return (
        with_id_word(ticks)
        .join(merged_bitmaps, _WORD_KEY, "left")
        .filter(is_new)
        .select(ticks.columns)
    )


def _id_bitmask(column: str) -> Column:
    bit_offset = col(column).bitwiseAND((1 << _WORD_SHIFT) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)
