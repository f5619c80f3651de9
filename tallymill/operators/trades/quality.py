"""Data quality checks for tick defects that would distort candles and bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_add,
    when,
)

from tallymill.functions.times import (
    SECOND,
    bucket_start,
    parse_interval_micros,
    to_utc_date,
    to_timestamp_ntz,
)
from tallymill.functions.trades import notional, total
from tallymill.operators.ordered import COPIES_COL, last_non_null, split_skewed_groups
from tallymill.runtime import materialize

# Allowed difference between the reported quote quantity and price * quantity.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-6

# ID runs are computed within aligned spans of this size to distribute a pair's gaps across tasks.
_IDS_PER_SPAN = 1 << 21


def audit_ticks(ticks: DataFrame) -> DataFrame:
    """Count rows, distinct trades and trades with each type of defect per pair and day.

    A time reversal is a trade timestamped before the trade with the next lower ID, even across days.
    """
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * col("price") * col("quantity")
    defects = {
        "null_prices": isnull("price"),
        "null_quantities": isnull("quantity"),
        "null_sides": isnull("is_buyer_maker"),
        "zero_quantities": col("quantity") == 0,
        "quote_mismatches": F.abs(col("quote_qty") - notional()) > tolerance,
    }
    # Pack the defects into a bitmask to keep the shuffled rows narrow.
    flags = sum(
        when(defect, 1 << bit).otherwise(0)
        for bit, defect in enumerate(defects.values())
    )
    flagged_ticks = _with_previous_tick_by_id(ticks.withColumn("flags", flags), "flags")
    is_first_occurrence = ~col("trade_id").eqNullSafe(col("lower_id"))
    has_defect = {
        name: getbit("flags", lit(bit)) == 1 for bit, name in enumerate(defects)
    }
    has_defect["time_reversals"] = col("timestamp") < col("lower_time")
    return flagged_ticks.groupBy(
        "pair", to_utc_date("timestamp").alias("trade_date")
    ).agg(
        F.sum(COPIES_COL).alias("row_count"),
        count_if(is_first_occurrence).alias("trade_count"),
        *(
            count_if(is_first_occurrence & defect).alias(name)
            for name, defect in has_defect.items()
        ),
    )


def find_id_gaps(ticks: DataFrame) -> DataFrame:
    """Return each pair's missing trade ID ranges, with the timestamps of the adjacent trades."""
    first_missing_id = try_add("lower_id", lit(1))
    return (
        _with_previous_tick_by_id(ticks)
        .filter(first_missing_id < col("trade_id"))
        .select(
            "pair",
            first_missing_id.alias("first_missing_id"),
            (col("trade_id") - 1).alias("last_missing_id"),
            (col("trade_id") - first_missing_id).alias("missing_count"),
            to_timestamp_ntz("lower_time").alias("time_before"),
            to_timestamp_ntz("timestamp").alias("time_after"),
        )
    )


def find_days_with_gaps(gaps: DataFrame) -> DataFrame:
    """Return the days on which each pair may be missing trades, given the output of ``find_id_gaps``.

    A gap is attributed to every date between its two adjacent trades, inclusive.
    ``most_missing`` is therefore a per-day upper bound and is not additive across days.
    """
    boundary_dates = to_date("time_before"), to_date("time_after")
    return (
        gaps.withColumn(
            "trade_date",
            explode(sequence(least(*boundary_dates), greatest(*boundary_dates))),
        )
        .groupBy("pair", "trade_date")
        .agg(
            count("*").alias("gap_count"), F.sum("missing_count").alias("most_missing")
        )
    )


def find_runs_adjacent_to_gaps(gaps: DataFrame) -> DataFrame:
    """Return the contiguous ID runs on either side of each gap from ``find_id_gaps``.

    A run takes the ``trade_date`` of its trade adjacent to the gap and extends to the next gap or ID span boundary.
    """

    def build_boundary(trade_id: Column, time_col: str, ends_run: bool) -> Column:
        return struct(
            trade_id.alias("id"),
            to_date(time_col).alias("trade_date"),
            lit(ends_run).alias("ends_run"),
        )

    before_gap = build_boundary(col("first_missing_id") - 1, "time_before", True)
    after_gap = build_boundary(col("last_missing_id") + 1, "time_after", False)
    boundaries = gaps.select("pair", inline(array(before_gap, after_gap)))
    boundaries = boundaries.withColumn("span_start", bucket_start("id", _IDS_PER_SPAN))
    span_window = Window.partitionBy("pair", "span_start").orderBy("id", "ends_run")
    lower_bound = coalesce(lag("id").over(span_window), "span_start")
    upper_bound = coalesce(
        lead("id").over(span_window), col("span_start") + (_IDS_PER_SPAN - 1)
    )
    return boundaries.select(
        "pair",
        "trade_date",
        when(col("ends_run"), lower_bound).otherwise(col("id")).alias("first_id"),
        when(col("ends_run"), col("id")).otherwise(upper_bound).alias("last_id"),
    )


def filter_ticks_in_gaps(ticks: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the ticks that fall within one of their pair's ID gaps, with that gap's ``first_missing_id``.

    Ticks are unioned with the gaps from ``find_id_gaps`` and sorted by ID, then the latest gap is forward-filled.
    """
    gap = struct("first_missing_id", "last_missing_id")
    gap_starts = gaps.select(
        "pair", col("first_missing_id").alias("trade_id"), gap.alias("gap")
    )
    events = ticks.unionByName(gap_starts, allowMissingColumns=True).withColumn(
        "is_tick", isnull("gap")
    )
    filled = split_skewed_groups(
        events, ["pair"], ["trade_id", "is_tick"]
    ).with_running(gap=last_non_null(col("gap")))
    ticks_in_gaps = filled.rows.filter("is_tick and trade_id <= gap.last_missing_id")
    return ticks_in_gaps.select(*ticks.columns, "gap.first_missing_id")


def summarize_gap_backfill(ticks: DataFrame, gaps: DataFrame) -> DataFrame:
    """Report backfilled rows, their notional and the IDs still missing per gap from an earlier ``find_id_gaps``."""
    gap_key = ["pair", "first_missing_id"]
    backfill = filter_ticks_in_gaps(
        ticks.select("pair", "trade_id", "price", "quantity"), gaps
    ).groupBy(gap_key)
    backfill = backfill.agg(
        count("*").alias("filled_count"), total(notional()).alias("filled_volume")
    )
    summary = gaps.join(backfill, gap_key, "left").fillna(
        0, ["filled_count", "filled_volume"]
    )
    still_missing = (col("missing_count") - col("filled_count")).alias("still_missing")
    return summary.select(
        *gap_key, "last_missing_id", "filled_count", "filled_volume", still_missing
    )


def market_halts(ticks: DataFrame, longer_than: str) -> DataFrame:
    """Return periods with no trades in any pair, which indicate an exchange halt or a feed outage.

    A period exceeding ``longer_than`` cannot fit in a bucket of that width, so only each
    bucket's first and last timestamps are compared.
    """
    width = parse_interval_micros(longer_than)
    bucket = bucket_start("timestamp", width).alias("bucket")
    buckets = ticks.groupBy(lit("all").alias("market"), bucket).agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    ordered_buckets = split_skewed_groups(materialize(buckets), ["market"], ["bucket"])
    lagged_buckets = ordered_buckets.with_previous(silent_since="last_time").rows
    idle_micros = col("first_time") - col("silent_since")
    return lagged_buckets.filter(idle_micros > width).select(
        to_timestamp_ntz("silent_since").alias("start_time"),
        to_timestamp_ntz("first_time").alias("end_time"),
        (idle_micros / SECOND).alias("seconds"),
    )


def _with_previous_tick_by_id(ticks: DataFrame, *columns: str) -> DataFrame:
    """Add the ID and timestamp of the pair's previous tick in ID order, which may be a duplicate of this one."""
    groups = split_skewed_groups(
        ticks.select("pair", "trade_id", "timestamp", *columns), ["pair"], ["trade_id"]
    )
    return groups.with_previous(lower_id="trade_id", lower_time="timestamp").rows
