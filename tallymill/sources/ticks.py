"""Read tick data from Parquet files."""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallymill.functions.times import MILLISECOND, SECOND, bucket_index
from tallymill.sources.files import list_directory, is_directory, qualify_path
from tallymill.sources.publishing import resolve_current_paths
from tallymill.sources.tables import read_table
from tallymill.sources.tick_layouts import (
    TRADE_FIELDS,
    Layout,
    TickInput,
    inspect_inputs,
)

TICK_COLUMNS = ["pair", *TRADE_FIELDS]
TRADE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TRADE_FIELDS.items())
TICK_SCHEMA = f"pair string, {TRADE_SCHEMA}"
UPDATE_SCHEMA = f"{TICK_SCHEMA}, update_id bigint, received_at timestamp_ntz"

TIME_UNITS = {"us": 1, "ms": MILLISECOND, "s": SECOND}
# The minimum columns needed to read a table as ticks.
REQUIRED_FIELDS = ("price", "quantity", "timestamp")

_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


def read_ticks(
    spark: SparkSession,
    paths: Sequence[str],
    time_unit: str = "us",
    required: Collection[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Read Parquet files or folders as ticks with timestamps in epoch microseconds.

    Typed timestamps are converted; ``time_unit`` is the unit of plain integer timestamps. Extra columns
    are ignored, and files without a ``pair`` column are treated as one market with a null pair. Fails
    fast if an input is missing or empty, lacks a ``required`` column or has a tick column of the wrong type.
    """
    if time_unit not in TIME_UNITS:
        raise ValueError(
            f"Invalid time unit {time_unit!r}: give one of {list(TIME_UNITS)}"
        )
    if isinstance(paths, str) or not paths:
        raise ValueError("Give a list of one or more tick paths")
    inputs = inspect_inputs(
        spark, [qualify_path(spark, path) for path in paths], required
    )
    for path, status, reason, _ in inputs:
        if status != "ok":
            raise (FileNotFoundError if status == "missing" else ValueError)(
                f"No ticks at {path}: {reason}"
            )
    return scan_ticks(spark, inputs, time_unit)


def scan_ticks(
    spark: SparkSession,
    inputs: Sequence[TickInput],
    time_unit: str = "us",
    pair: Column | None = None,
) -> DataFrame:
    """Read ticks from validated inputs. ``pair`` can derive the pair from that column and the file's ``_metadata``.

    Inputs with the same layout share a scan, unless they are partitioned or listed more than once. Spark
    needs a session config to read nanosecond timestamps, which is enabled if any input has them.
    """
    scans = []
    scan_groups = defaultdict(list)
    path_counts = Counter()
    for path, _, _, layout in inputs:
        path_counts[path] += 1
        if resolve_current_paths(spark, path) != [path]:
            scans.append(read_table(spark, path).select(TICK_COLUMNS))
        else:
            is_partitioned = is_directory(path) and not all(
                entry.is_file for entry in list_directory(path)
            )
            scan_groups[layout, path_counts[path], is_partitioned and path].append(path)
    for (layout, *_), paths in scan_groups.items():
        if layout.time_unit == "ns":
            spark.conf.set(_NANOS_AS_LONG_CONF, "true")
        read_types = {"pair": "string", **TRADE_FIELDS, **dict(layout.columns)}
        raw_df = spark.read.schema(
            ", ".join(map(" ".join, read_types.items()))
        ).parquet(*paths)
        fields = {name: col(name).cast(dtype) for name, dtype in TRADE_FIELDS.items()}
        columns = {
            "pair": col("pair") if pair is None else pair,
            **fields,
            "timestamp": _timestamp_to_micros(layout, time_unit),
        }
        scans.append(
            raw_df.select(*(column.alias(name) for name, column in columns.items()))
        )
    return reduce(DataFrame.unionByName, scans)


def _timestamp_to_micros(layout: Layout, integer_unit: str) -> Column:
    timestamp = col("timestamp")
    unit = layout.time_unit or integer_unit
    if ("timestamp", "timestamp_ltz") in layout.columns:
        return unix_micros(timestamp)
    if unit == "ns":
        return bucket_index(timestamp, 1_000)
    return timestamp if unit == "us" else timestamp * TIME_UNITS[unit]
