"""Backfill gaps in a stored tick table from the daily archives."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallymill.jobs.archives import log_verdicts
from tallymill.operators.trades.quality import (
    find_days_with_gaps,
    find_id_gaps,
    find_runs_adjacent_to_gaps,
    filter_ticks_in_gaps,
)
from tallymill.operators.trades.ticks import TRADE_KEY, TRADE_VALUE_COLUMNS
from tallymill.runtime import materialize
from tallymill.sources.archives import load_archives, with_addresses, with_known_ids
from tallymill.sources.files import (
    list_directory,
    get_file_size,
    walk_files,
    is_directory,
    move_files,
    qualify_path,
)
from tallymill.sources.tables import read_parquet, write_parquet
from tallymill.sources.ticks import TICK_COLUMNS, TICK_SCHEMA, read_ticks

# Recovered trades are staged in this hidden subfolder and moved into the table once the write completes.
_INCOMING = "_incoming"


class BackfillResult(NamedTuple):
    """The gaps found, the status of each archive needed to fill them, and the updated table."""

    gaps: DataFrame
    report: DataFrame
    ticks: DataFrame
    # Rows from the files added by this backfill. No other row in the table falls within the gaps.
    added: DataFrame


def backfill(
    spark: SparkSession, folder: str, location: str, tasks: int | None = None
) -> BackfillResult:
    """Fill trade ID gaps in a tick folder with the missing trades available in the archives.

    Only the days around a gap are fetched, and existing rows are never modified. Gaps are computed
    from the table itself after completing any interrupted commit, so no trade is added twice.
    The folder may be partitioned by ``trade_date``.
    """
    folder = qualify_path(spark, folder)
    existing_ticks = read_ticks(spark, [folder], required=TICK_COLUMNS)
    raw_ticks = spark.read.parquet(folder)
    if (
        not is_directory(folder)
        or raw_ticks.select(TICK_COLUMNS).dtypes != existing_ticks.dtypes
    ):
        raise ValueError(
            f"{folder} is not a folder of ticks in the standard layout; import it first"
        )
    if _take_in(folder):
        existing_ticks = read_ticks(spark, [folder])

    gaps = materialize(find_id_gaps(existing_ticks))
    days = with_known_ids(find_days_with_gaps(gaps), find_runs_adjacent_to_gaps(gaps))
    loaded = load_archives(
        with_addresses(days, qualify_path(spark, location)), tasks=tasks
    )
    log_verdicts(loaded.report)
    by_trade = filter_ticks_in_gaps(loaded.ticks, gaps).groupBy(TRADE_KEY)
    deduplicated = by_trade.agg(
        F.min(struct("trade_date", *TRADE_VALUE_COLUMNS)).alias("trade")
    ).select(*TRADE_KEY, "trade.*")

    is_partitioned = any(
        entry.base_name.startswith("trade_date=") for entry in list_directory(folder)
    )
    columns = [*TICK_COLUMNS, *{"trade_date"}.intersection(raw_ticks.columns)]
    staging_dir = f"{folder}/{_INCOMING}/{uuid.uuid4().hex}"
    write_parquet(
        deduplicated.select(columns),
        staging_dir,
        "trade_date" if is_partitioned else None,
    )
    new_files = [
        folder + path.removeprefix(staging_dir) for path in walk_files(staging_dir)
    ]
    _take_in(folder)
    return BackfillResult(
        gaps,
        loaded.report,
        read_ticks(spark, [folder]),
        read_parquet(spark, TICK_SCHEMA, new_files),
    )


def _take_in(folder: str) -> int:
    """Commit fully staged backfills to the table and return the number of files moved."""
    staging_dirs = (
        f"{folder}/{_INCOMING}/{entry.base_name}"
        for entry in list_directory(f"{folder}/{_INCOMING}")
    )
    return sum(
        move_files(path, folder)
        for path in staging_dirs
        if get_file_size(f"{path}/_SUCCESS") is not None
    )
