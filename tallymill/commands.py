"""CLI commands. Each returns a DataFrame to show, lines to print, or None."""

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import archives, bars, corpus, deliveries, imports, packed, repairs
from tallymill.plans.catalog import get_builtin_queries
from tallymill.sources.corpus import parse_articles, read_corpus
from tallymill.sources.packed import RECORD_BYTES, list_files
from tallymill.sources.publishing import resolve_current_paths, list_stale_folders
from tallymill.sources.tables import read_table
from tallymill.sources.ticks import TICK_SCHEMA, UPDATE_SCHEMA, read_ticks
from tallymill.streaming.archives import ingest_arrivals, read_archive_stream
from tallymill.streaming.feed import keep_latest_trades, publish_final_side_bars
from tallymill.streaming.packed import start_folder_totals_stream
from tallymill.streaming.runner import read_file_stream
from tallymill.streaming.ticks import keep_bursts, keep_candles, keep_day_ticker
from tallymill.streaming.words import keep_word_lists, read_article_stream

VALUES_PER_GIBIBYTE = (1 << 30) // RECORD_BYTES

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand, using its name and its docstring as the help text."""
    COMMANDS.append(function)
    return function


@command
def generate(
    spark: SparkSession, *, output: str, gibibytes: float, seed: int
) -> list[str]:
    """Write random 32-bit integers as packed files."""
    packed.generate(spark, output, int(gibibytes * VALUES_PER_GIBIBYTE), seed)
    return resolve_current_paths(spark, output)


@command
def total(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Show the exact sum, minimum and maximum across all packed files."""
    return packed.total(spark, paths)


@command
def summarize(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Show each packed file's status, exact sum, minimum and maximum."""
    return packed.summarize(spark, paths).orderBy("file_name")


@command
def sort(spark: SparkSession, paths: list[str], *, output: str) -> DataFrame:
    """Sort the values of packed files into new packed files, and show the skipped files."""
    return packed.sort(list_files(spark, paths), output).left_out


@command
def compact(spark: SparkSession, paths: list[str], *, output: str) -> DataFrame:
    """Compact small packed files into a few large ones with an index, and show the skipped files."""
    return packed.compact(list_files(spark, paths), output).left_out


@command
def export(spark: SparkSession, path: str, *, output: str) -> DataFrame:
    """Write a table's value column as packed files, and show the rejected rows by row_id."""
    return packed.export(read_table(spark, path), output).left_out


@command
def ingest(
    spark: SparkSession,
    pairs: list[str],
    *,
    location: str,
    output: str,
    run_date: dt.date,
    first_day: dt.date,
    tasks: int | None,
) -> DataFrame:
    """Load all daily archives for the given pairs into a tick table, and show the skipped days."""
    return _get_skipped_days(
        archives.ingest(
            spark, pairs, location, run_date, output, first_day, tasks
        ).report
    )


@command
def ingest_to_bars(
    spark: SparkSession,
    pairs: list[str],
    *,
    location: str,
    interval: str,
    output: str,
    run_date: dt.date,
) -> DataFrame:
    """Load daily archives, build candles and side bars from them, and show the skipped days."""
    return _get_skipped_days(
        archives.ingest_to_bars(
            spark, pairs, location, run_date, interval, output
        ).report
    )


@command
def catch_up(
    spark: SparkSession,
    pairs: list[str],
    *,
    location: str,
    output: str,
    run_date: dt.date,
    first_day: dt.date,
) -> DataFrame:
    """Load the daily archives missing from a tick table, and show the skipped days."""
    return archives.catch_up(
        spark, pairs, location, run_date, output, first_day
    ).orderBy("pair", "trade_date")


@command
def check_archives(
    spark: SparkSession,
    pairs: list[str],
    *,
    location: str,
    run_date: dt.date,
    first_day: dt.date,
    tasks: int | None,
) -> DataFrame:
    """Validate a location's archives without writing ticks, and show which days would be skipped and why."""
    return _get_skipped_days(
        archives.check_location(spark, pairs, location, run_date, first_day, tasks)
    )


@command
def backfill(
    spark: SparkSession, path: str, *, location: str, tasks: int | None
) -> DataFrame:
    """Backfill trade id gaps in a tick table, and show the archives that could not be loaded."""
    return _get_skipped_days(repairs.backfill(spark, path, location, tasks).report)


@command
def import_ticks(
    spark: SparkSession, paths: list[str], *, output: str, time_unit: str
) -> DataFrame:
    """Import external tick files into one table, and show each file's status."""
    return (
        imports.import_ticks(spark, paths, output, time_unit)
        .summary()
        .orderBy("status", "file_name")
    )


@command
def candles(
    spark: SparkSession,
    paths: list[str],
    *,
    interval: str,
    output: str,
    seed: int,
    time_unit: str,
) -> list[str]:
    """Build price candles from tick files."""
    return resolve_current_paths(
        spark,
        bars.build_candles(spark, paths, interval, output, seed, time_unit).folder,
    )


@command
def side_bars(
    spark: SparkSession, paths: list[str], *, interval: str, output: str, time_unit: str
) -> list[str]:
    """Build bars per maker side from tick files."""
    return resolve_current_paths(
        spark, bars.build_side_bars(spark, paths, interval, output, time_unit).folder
    )


@command
def zoom_levels(
    spark: SparkSession, paths: list[str], *, intervals: list[str], output: str
) -> None:
    """Build candles at several intervals from tick files."""
    bars.build_zoom_levels(spark, paths, intervals, output)


@command
def label(spark: SparkSession, paths: list[str], *, output: str) -> None:
    """Write ticks partitioned by day, with typed timestamps and a maker side label."""
    bars.write_labelled_ticks(spark, paths, output)


@command
def start_trades(
    spark: SparkSession, paths: list[str], *, interval: str, output: str, time_unit: str
) -> None:
    """Initialize a store of trades and candles from tick files, so that updates can be merged in."""
    deliveries.start_store(read_ticks(spark, paths, time_unit), output, interval)


@command
def merge_trades(spark: SparkSession, path: str, *, output: str) -> None:
    """Merge a batch of updates into stored trades and candles."""
    deliveries.apply_delivery(read_table(spark, path), output)


@command
def report(spark: SparkSession, path: str, *, basic: bool) -> DataFrame:
    """Show the six word statistics of an article dump."""
    statistics = corpus.report(spark, path, basic)
    return statistics.orderBy(
        ["statistic", "measure", "word"], ascending=[True, False, True]
    )


@command
def start_articles(spark: SparkSession, path: str, *, output: str, shards: int) -> None:
    """Initialize a store of articles and word counts from a dump, so that revisions can be merged in."""
    corpus.initialize_store(read_corpus(spark, path), output, shards)


@command
def merge_articles(spark: SparkSession, path: str, *, output: str) -> None:
    """Merge a table of revisions into stored articles and word counts."""
    corpus.apply_revisions(parse_articles(read_table(spark, path)), output)


@command
def watch_archives(
    spark: SparkSession, path: str, *, output: str, every: str | None
) -> None:
    """Load the daily archives that land in a folder."""
    ingest_arrivals(read_archive_stream(spark, path), output, every).awaitTermination()


@command
def watch_candles(
    spark: SparkSession, path: str, *, interval: str, output: str, every: str | None
) -> None:
    """Update candles as tick files land in a folder."""
    keep_candles(
        _read_tick_stream(spark, path), output, interval, every
    ).awaitTermination()


@command
def watch_ticker(
    spark: SparkSession, path: str, *, output: str, every: str | None
) -> None:
    """Update 24-hour summaries as tick files land in a folder."""
    keep_day_ticker(_read_tick_stream(spark, path), output, every).awaitTermination()


@command
def watch_bursts(
    spark: SparkSession, path: str, *, pause: str, output: str, every: str | None
) -> None:
    """Update activity bursts as tick files land in a folder."""
    keep_bursts(_read_tick_stream(spark, path), output, pause, every).awaitTermination()


@command
def watch_trades(
    spark: SparkSession, path: str, *, output: str, every: str | None
) -> None:
    """Upsert the latest version of each trade as message files land in a folder."""
    messages = read_file_stream(spark, path, UPDATE_SCHEMA, any_order=True)
    keep_latest_trades(messages, output, every).awaitTermination()


@command
def watch_side_bars(
    spark: SparkSession,
    path: str,
    *,
    interval: str,
    grace: str,
    output: str,
    every: str | None,
) -> None:
    """Publish finalized side bars from the message files that land in a folder."""
    messages = read_file_stream(spark, path, UPDATE_SCHEMA)
    publish_final_side_bars(messages, output, interval, grace, every).awaitTermination()


@command
def watch_totals(
    spark: SparkSession, path: str, *, output: str, every: str | None
) -> None:
    """Update exact totals as packed files land in a folder."""
    start_folder_totals_stream(spark, path, output, every).awaitTermination()


@command
def watch_words(
    spark: SparkSession, path: str, *, output: str, every: str | None
) -> None:
    """Update the word lists as article dumps land in a folder."""
    keep_word_lists(read_article_stream(spark, path), output, every).awaitTermination()


@command
def query(
    spark: SparkSession,
    name: str,
    path: str,
    *,
    location: str | None = None,
    run_date: dt.date,
) -> DataFrame:
    """Run a built-in query over a folder of the standard tables."""
    query_fn = get_builtin_queries()[name]
    parameters = inspect.signature(query_fn).parameters
    if "location" in parameters and location is None:
        raise ValueError(f"{name} needs --location")
    options = {"location": location, "run_date": run_date}
    return query_fn(
        spark,
        path,
        **{option: value for option, value in options.items() if option in parameters},
    )


@command
def show(spark: SparkSession, path: str) -> DataFrame:
    """Show the first rows of a stored table."""
    return read_table(spark, path)


@command
def current(spark: SparkSession, path: str) -> list[str]:
    """Print the folders that contain an output's current files."""
    return resolve_current_paths(spark, path)


@command
def superseded(spark: SparkSession, path: str) -> list[str]:
    """Print the stale folders that an output no longer needs."""
    return list_stale_folders(spark, path)


def _get_skipped_days(status_report: DataFrame) -> DataFrame:
    return archives.skipped_days(status_report).orderBy("pair", "trade_date")


def _read_tick_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_file_stream(spark, path, TICK_SCHEMA, any_order=True)
