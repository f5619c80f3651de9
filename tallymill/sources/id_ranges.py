"""Index of the trade ID ranges in a store, by trade date.

Trade tables are partitioned by date, but a correction may assign its trade any date. This
small index identifies the partitions to scan for the previous version of the trade.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.times import bucket_index, to_utc_date
from tallymill.sources.store import Store, Table, collect_partition_values

ID_RANGES = Table(
    "id_ranges",
    "pair string, stretch bigint, trade_date date, low_id bigint, high_id bigint",
)
ID_BUCKET_KEY = ["pair", "stretch"]

_IDS_PER_BUCKET = 16_384


def with_id_bucket(trades: DataFrame) -> DataFrame:
    """Add a ``stretch`` column that assigns each trade to a bucket of consecutive IDs."""
    return trades.withColumn("stretch", bucket_index("trade_id", _IDS_PER_BUCKET))


def record_id_ranges(trades: DataFrame, store: Store) -> list[dt.date]:
    """Record the ID ranges of incoming trades and return the dates that may hold previous versions of them."""
    is_first_batch = store.is_empty(ID_RANGES)
    existing_ranges = store.read(ID_RANGES)
    grouped_trades = with_id_bucket(trades).groupBy(
        *ID_BUCKET_KEY, to_utc_date("timestamp").alias("trade_date")
    )
    ranges = grouped_trades.agg(
        F.min("trade_id").alias("low_id"), F.max("trade_id").alias("high_id")
    )
    appended_ranges = store.append(ID_RANGES, ranges)
    if is_first_batch:
        return []
    incoming_bounds = appended_ranges.groupBy(ID_BUCKET_KEY).agg(
        F.min("low_id").alias("low"), F.max("high_id").alias("high")
    )
    overlaps = (col("low_id") <= col("high")) & (col("low") <= col("high_id"))
    return collect_partition_values(
        existing_ranges.join(incoming_bounds, ID_BUCKET_KEY).filter(overlaps),
        "trade_date",
    )
