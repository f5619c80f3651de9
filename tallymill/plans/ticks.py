"""Queries that store, merge and validate ``trade_ticks`` and ``tick_updates``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import deliveries
from tallymill.jobs.bars import write_labelled_ticks
from tallymill.operators.trades import intake, quality, spikes
from tallymill.operators.trades.ticks import combine_ticks
from tallymill.plans.archives import LOCATION
from tallymill.plans.sql_parts import (
    LATEST_UPDATES,
    PRICED_TRADES,
    TRADE_TYPE,
    TRADES,
    bars_sql,
)
from tallymill.runtime import scratch_folder
from tallymill.sources.archives import with_addresses
from tallymill.sources.inputs import read_input_table, get_table_path
from tallymill.sources.ticks import TICK_COLUMNS

_COLUMNS = ", ".join(TICK_COLUMNS)
# Candidate grace periods for accepting late messages into a bar, mapped to their length in seconds.
_GRACES = {"10s": 10, "1m": 60, "10m": 600, "1h": 3600, "1d": 86400}


def _build_merged_store(
    spark: SparkSession, folder: str, candle_interval: str | None = None
) -> str:
    store_dir = scratch_folder(spark, "trades")
    deliveries.start_store(
        read_input_table(spark, folder, "trade_ticks"), store_dir, candle_interval
    )
    deliveries.apply_delivery(
        read_input_table(spark, folder, "tick_updates"), store_dir
    )
    return store_dir


def combine_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ticks and updates without deduplicating."""
    return combine_ticks(
        *(
            read_input_table(spark, folder, name)
            for name in ("trade_ticks", "tick_updates")
        )
    )


COMBINE_TRADES_SQL = (
    f"SELECT {_COLUMNS} FROM trade_ticks UNION ALL SELECT {_COLUMNS} FROM tick_updates"
)


def store_labelled_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Write ticks partitioned by date, with converted timestamps and side labels, and return the written rows."""
    return write_labelled_ticks(
        spark,
        [get_table_path(folder, "trade_ticks")],
        scratch_folder(spark, "labelled"),
    )


STORE_LABELLED_TICKS_SQL = f"""
    SELECT pair, make_timestamp(timestamp)::DATE AS trade_date, trade_id, price, quantity, quote_qty,
           make_timestamp(timestamp) AS timestamp, is_buyer_maker, is_best_match, {TRADE_TYPE} AS trade_type
    FROM trade_ticks"""


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the inserts and corrections that merging the updates would apply to each pair."""
    ticks, updates = (
        read_input_table(spark, folder, name)
        for name in ("trade_ticks", "tick_updates")
    )
    return intake.delivery_changes(ticks, updates)


DELIVERY_CHANGES_SQL = f"""
    WITH old AS (SELECT DISTINCT {_COLUMNS} FROM trade_ticks),
    new AS (SELECT {_COLUMNS} FROM {LATEST_UPDATES}),
    compared AS (
        SELECT new.pair, old, new, old.pair IS NOT NULL AS known, old IS DISTINCT FROM new AS differs
        FROM new LEFT JOIN old ON old.pair = new.pair AND old.trade_id = new.trade_id)
    SELECT pair, count(*) FILTER (NOT known) AS new_trades, count(*) FILTER (NOT differs) AS repeated_trades,
           count(*) FILTER (known AND differs) AS corrected_trades,
           count(*) FILTER (known AND old.price IS DISTINCT FROM new.price) AS corrected_prices,
           count(*) FILTER (known AND old.quantity IS DISTINCT FROM new.quantity) AS corrected_quantities,
           count(*) FILTER (old.timestamp <> new.timestamp) AS corrected_times,
           coalesce(sum(new.price * new.quantity) FILTER (differs), 0) AS added_amount,
           coalesce(sum(old.price * old.quantity) FILTER (differs), 0) AS removed_amount
    FROM compared GROUP BY pair"""


def upsert_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ticks, upsert the updates and return every trade with its merge outcome."""
    return deliveries.read_current_trades(
        spark, _build_merged_store(spark, folder)
    ).select(*TICK_COLUMNS, "outcome")


UPSERT_TICKS_SQL = f"""
    WITH old AS (SELECT DISTINCT {_COLUMNS} FROM trade_ticks),
    new AS (SELECT {_COLUMNS} FROM {LATEST_UPDATES})
    SELECT new.*,
           CASE WHEN old.pair IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM new LEFT JOIN old ON old.pair = new.pair AND old.trade_id = new.trade_id
    UNION ALL
    SELECT *, 'unchanged' FROM old ANTI JOIN new USING (pair, trade_id)"""


def refresh_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Store five-minute candles, recompute those affected by the updates and return all candles."""
    return deliveries.read_current_candles(
        spark, _build_merged_store(spark, folder, "5m")
    ).drop("trade_date")


REFRESH_CANDLES_SQL = f"""
    WITH merged AS ({UPSERT_TICKS_SQL}),
    moved AS (
        SELECT pair, timestamp FROM {LATEST_UPDATES}
        UNION ALL SELECT pair, timestamp FROM trade_ticks SEMI JOIN tick_updates USING (pair, trade_id))
    SELECT * EXCLUDE (moves), moves IS NOT NULL AS touched
    FROM {bars_sql("merged", "5 minutes")}
    LEFT JOIN {bars_sql("moved", "5 minutes", "count(*) AS moves")} USING (pair, timestamp)"""


def tick_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in the ticks for each pair and day."""
    return quality.audit_ticks(read_input_table(spark, folder, "trade_ticks"))


TICK_QUALITY_AUDIT_SQL = """
    WITH trades AS (SELECT *, count(*) AS copies FROM trade_ticks GROUP BY ALL),
    linked AS (SELECT *, lag(timestamp) OVER (PARTITION BY pair ORDER BY trade_id) AS lower_time FROM trades)
    SELECT pair, make_timestamp(timestamp)::DATE AS trade_date,
           sum(copies)::BIGINT AS row_count, count(*) AS trade_count,
           count(*) - count(price) AS null_prices,
           count(*) - count(quantity) AS null_quantities,
           count(*) - count(is_buyer_maker) AS null_sides,
           count(*) FILTER (quantity = 0) AS zero_quantities,
           count(*) FILTER (abs(quote_qty - price * quantity) > 1e-8 + 1e-6 * price * quantity)
               AS quote_mismatches,
           count(*) FILTER (timestamp < lower_time) AS time_reversals
    FROM linked GROUP BY ALL"""


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trade IDs that need to be backfilled."""
    return quality.find_id_gaps(read_input_table(spark, folder, "trade_ticks"))


TRADE_ID_GAPS_SQL = f"""
    SELECT pair, lag(trade_id) OVER ids + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
           last_missing_id - first_missing_id + 1 AS missing_count,
           lag(time) OVER ids AS time_before, time AS time_after
    FROM {TRADES}
    WINDOW ids AS (PARTITION BY pair ORDER BY trade_id)
    QUALIFY missing_count > 0"""


def refetch_manifest(
    spark: SparkSession, folder: str, location: str = LOCATION
) -> DataFrame:
    """List the archives that may contain missing trades, with the number of gaps each could backfill."""
    days_with_gaps = quality.find_days_with_gaps(trade_id_gaps(spark, folder))
    return with_addresses(days_with_gaps, location).drop("archive_path", "member")


REFETCH_MANIFEST_SQL = f"""
    WITH days AS (
        SELECT *, unnest(generate_series(least(time_before, time_after)::DATE,
                                         greatest(time_before, time_after)::DATE,
                                         INTERVAL 1 DAY))::DATE AS trade_date
        FROM ({TRADE_ID_GAPS_SQL}))
    SELECT pair, trade_date, count(*) AS gap_count, sum(missing_count)::BIGINT AS most_missing,
           concat('{LOCATION}/', pair, '/', pair, '-trades-', trade_date, '.zip') AS uri
    FROM days GROUP BY pair, trade_date"""


def market_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods longer than 30 minutes with no trades in any pair."""
    return quality.market_halts(read_input_table(spark, folder, "trade_ticks"), "30m")


MARKET_HALTS_SQL = f"""
    SELECT lag(time) OVER (ORDER BY time) AS start_time, time AS end_time,
           (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
    FROM {TRADES} QUALIFY seconds > 1800"""


def late_message_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly share of late-arriving messages for each candidate grace period."""
    return intake.compute_late_arrival_rates(
        read_input_table(spark, folder, "tick_updates"), list(_GRACES)
    )


LATE_MESSAGE_SHARES_SQL = f"""
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS message_count, grace,
           count(*) FILTER (received_at > make_timestamp(timestamp) + to_seconds(allowed)) AS late_count,
           late_count / message_count AS late_share
    FROM (SELECT *, unnest({list(_GRACES)}) AS grace, unnest({list(_GRACES.values())}) AS allowed
          FROM tick_updates)
    GROUP BY received_hour, grace"""


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect trades that deviate more than 5% from the pair's hourly median price."""
    return spikes.detect_price_spikes(read_input_table(spark, folder, "trade_ticks"))


PRICE_SPIKES_SQL = f"""
    SELECT pair, trade_id, time AS timestamp, price,
           median(price) OVER own_hour AS median_price, count(*) OVER own_hour AS hour_trades
    FROM {PRICED_TRADES}
    WINDOW own_hour AS (PARTITION BY pair, date_trunc('hour', time))
    QUALIFY price > 1.05 * median_price OR price < 0.95 * median_price"""
