"""Import external tick files into a single table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

from tallymill.functions.times import to_timestamp_ntz
from tallymill.functions.trades import notional, total
from tallymill.sources.files import qualify_path
from tallymill.sources.tables import write_table
from tallymill.sources.tick_layouts import TRADE_FIELDS, TickInput, inspect_inputs
from tallymill.sources.ticks import scan_ticks

log = logging.getLogger(__name__)

# Follows the pair in names like ``AAABBB_trades_to_2025-01-14.parquet``. The last occurrence in a path is used.
_PAIR_DELIMITER = "_trades_"


class ImportResult(NamedTuple):
    """A per-input report (``file_name``, ``pair``, ``status``, ``reason``) and the written tick table."""

    report: DataFrame
    ticks: DataFrame

    def summary(self) -> DataFrame:
        """Return each input's status and, if it was accepted, its pair's statistics from the written table."""
        pair_stats = self.ticks.groupBy("pair", lit("ok").alias("status")).agg(
            count("*").alias("row_count"),
            to_timestamp_ntz(F.min("timestamp")).alias("first_time"),
            to_timestamp_ntz(F.max("timestamp")).alias("last_time"),
            total(notional()).alias("volume"),
        )
        zero_if_ok = when(col("status") == "ok", 0)
        totals = {name: coalesce(name, zero_if_ok) for name in ("row_count", "volume")}
        report_with_stats = self.report.join(
            pair_stats, ["pair", "status"], "left"
        ).withColumns(totals)
        return report_with_stats.select(
            "file_name", *pair_stats.drop("pair").columns, "reason"
        )


def import_ticks(
    spark: SparkSession, paths: Sequence[str], folder: str, time_unit: str = "us"
) -> ImportResult:
    """Overwrite the table in ``folder`` with ticks from files or folders named ``PAIR_trades_...``.

    Each input is read with its own schema. Inputs with status ``missing``, ``empty`` or
    ``not_ticks`` are reported and skipped. If no valid input remains, the job fails and the
    existing table is left unchanged.
    """
    inspected = inspect_inputs(
        spark,
        list(dict.fromkeys(qualify_path(spark, path) for path in paths)),
        TRADE_FIELDS,
    )
    inputs = list(map(_require_pair, inspected))
    for path, status, reason, _ in inputs:
        if status != "ok":
            log.warning("Refused %s: %s", path, reason)
    if not (valid_inputs := [source for source in inputs if source.status == "ok"]):
        raise ValueError(f"No input holds ticks, so {folder} stays as it was")

    pair = _extract_pair_from_uri(col("_metadata.file_path"))
    ticks = write_table(scan_ticks(spark, valid_inputs, time_unit, pair), folder)
    columns = zip(
        *(
            (_get_file_name(source), _parse_pair(source), source.status, source.reason)
            for source in inputs
        )
    )
    report = pa.table(
        [pa.array(column, pa.string()) for column in columns],
        ["file_name", "pair", "status", "reason"],
    )
    return ImportResult(spark.createDataFrame(report), ticks)


def _get_file_name(given: TickInput) -> str:
    return given.path.rpartition("/")[2]


def _parse_pair(given: TickInput) -> str | None:
    pair, delimiter, _ = _get_file_name(given).rpartition(_PAIR_DELIMITER)
    return pair if delimiter else None


def _extract_pair_from_uri(uri: Column) -> Column:
    """Extract the pair from a file URI. Runs on every tick, so it slices bytes and URL-decodes only when needed."""
    end = (
        octet_length(uri)
        - octet_length(substring_index(uri, _PAIR_DELIMITER, -1))
        - len(_PAIR_DELIMITER)
    )
    encoded = substring_index(
        substring(uri.cast("binary"), 1, end).cast("string"), "/", -1
    )
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _require_pair(given: TickInput) -> TickInput:
    if given.status == "ok" and _parse_pair(given) is None:
        return TickInput(given.path, "not_ticks", "its name does not tell the pair")
    return given
