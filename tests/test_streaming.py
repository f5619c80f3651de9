"""Tests for streaming jobs, with restarts between batches. All input data is synthetic."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.functions.times import DAY, HOUR, MINUTE, SECOND
from tallymill.jobs.deliveries import TRADES
from tallymill.operators.trades.activity import sessionize_trades
from tallymill.operators.trades.candles import candles, build_rolling_candles
from tallymill.runtime import BATCH_BYTES_CONF
from tallymill.sources.inputs import SCHEMAS
from tallymill.sources.publishing import resolve_current_paths, get_latest_snapshot
from tallymill.sources.store import Store
from tallymill.sources.ticks import TICK_SCHEMA, UPDATE_SCHEMA
from tallymill.streaming import archives, feed, packed, ticks, words
from tallymill.streaming.runner import read_file_stream
from tests import samples
from tests.samples import (
    NEW_YEAR_MICROS,
    Tick,
    micros_to_datetime,
    make_df,
    update,
    write_rows,
    make_zip_bytes,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory for job runners that write any given rows to a new file, run the job and return its store."""
    landing_dir = tmp_path / "landed"

    def make_runner(schema, job, *job_args):
        def run_batch(*rows):
            if rows:
                write_rows(
                    landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                    list(rows),
                    schema,
                )
            job(
                read_file_stream(spark, landing_dir, schema),
                tmp_path / "store",
                *job_args,
            ).awaitTermination()
            return Store(spark, tmp_path / "store")

        return run_batch

    return make_runner


def test_candles_include_late_trades_and_ignore_duplicates(stream):
    run_batch = stream(TICK_SCHEMA, ticks.keep_candles, "1m")
    first_tick = Tick(trade_id=2)
    later_tick = Tick(trade_id=3, timestamp=NEW_YEAR_MICROS + 99 * DAY)
    run_batch(first_tick, later_tick)
    store = run_batch(first_tick, Tick(trade_id=1, price=90.0))
    assert_same_rows(
        store.read(ticks.CANDLES).select("timestamp", "open", "close", "num_trades"),
        [
            (micros_to_datetime(NEW_YEAR_MICROS), 90.0, 100.0, 2),
            (micros_to_datetime(later_tick.timestamp), 100.0, 100.0, 1),
        ],
    )


@pytest.mark.parametrize("resent_count", [1, 20])
def test_deduplicates_resent_trades_with_and_without_broadcast(
    stream, tiny_limits, resent_count
):
    run_batch = stream(TICK_SCHEMA, ticks.keep_candles, "1m")
    trades = [Tick(trade_id=100 * n) for n in range(30)]
    run_batch(*trades)
    store = run_batch(*trades[:resent_count], Tick(trade_id=1), Tick(trade_id=2_901))
    assert collect_rows(store.read(ticks.CANDLES).select("num_trades")) == [(32,)]


@pytest.mark.parametrize(
    ("job", "arguments", "table", "row_count"),
    [
        (ticks.keep_candles, ["1m"], ticks.CANDLES, 1),
        (ticks.keep_day_ticker, [], ticks.DAY_TICKER, 24),
        (ticks.keep_bursts, ["10s"], ticks.BURSTS, 1),
    ],
)
def test_null_timestamp_does_not_fail_stream(stream, job, arguments, table, row_count):
    store = stream(TICK_SCHEMA, job, *arguments)(
        Tick(), Tick(trade_id=2, timestamp=None)
    )
    assert collect_rows(store.read(table).select("num_trades")) == [(1,)] * row_count


def test_stream_cannot_resume_with_different_interval(stream):
    stream(TICK_SCHEMA, ticks.keep_candles, "1m")(Tick())
    with pytest.raises(StreamingQueryException, match="not of the interval '5m'"):
        stream(TICK_SCHEMA, ticks.keep_candles, "5m")(Tick(trade_id=2))


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    stream, monkeypatch, committed
):
    run_batch = stream(SCHEMAS["packed_files"], packed.keep_totals)
    run_batch(("a", samples.pack_values(5, 6)), ("missing", None))
    original_commit = Store.commit

    def failing_commit(store):
        if committed:
            original_commit(store)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", failing_commit)
        run_batch(("b", samples.pack_values(2**32 - 1)), ("misaligned", b"123"))
    assert collect_rows(run_batch().read(packed.TOTALS)) == [
        (2, 2, 3, 2**32 + 10, 5, 2**32 - 1)
    ]


def test_computes_totals_for_files_referenced_by_path(stream, tmp_path):
    (tmp_path / "a.bin").write_bytes(samples.pack_values(1, 2))
    run_batch = stream("file_name string, path string", packed.keep_totals)
    store = run_batch(("a", str(tmp_path / "a.bin")), ("b", str(tmp_path / "b.bin")))
    assert collect_rows(store.read(packed.TOTALS)) == [(1, 1, 2, 3, 1, 2)]


def test_empty_files_are_rejected_exactly_once(spark, tmp_path):
    def ingest_files(files):
        for name, content in files.items():
            (tmp_path / "landed" / name).write_bytes(content)
        packed.start_folder_totals_stream(
            spark, tmp_path / "landed", tmp_path / "store"
        ).awaitTermination()
        return collect_rows(Store(spark, tmp_path / "store").read(packed.TOTALS))

    (tmp_path / "landed/sub").mkdir(parents=True)
    assert ingest_files(
        {"a.bin": samples.pack_values(4), "b.bin": b"", "c.bin._COPYING_": b""}
    ) == [(1, 1, 1, 4, 4, 4)]
    assert ingest_files({"sub/b.bin": b""}) == [(1, 2, 1, 4, 4, 4)]
    assert ingest_files({"d.bin": samples.pack_values(5)}) == [(2, 2, 2, 9, 4, 5)]


def test_backlog_of_old_files_is_processed_in_multiple_batches(spark, tmp_path):
    def run_stream():
        packed.start_folder_totals_stream(
            spark, tmp_path / "landed", tmp_path / "store"
        ).awaitTermination()

    (tmp_path / "landed").mkdir()
    (tmp_path / "landed/new.bin").write_bytes(samples.pack_values(1))
    run_stream()
    for value in (20, 300):
        (tmp_path / f"landed/{value}.bin").write_bytes(samples.pack_values(value))
        os.utime(tmp_path / f"landed/{value}.bin", (value, value))
    spark.conf.set(BATCH_BYTES_CONF, 4)
    try:
        run_stream()
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
    assert collect_rows(Store(spark, tmp_path / "store").read(packed.TOTALS)) == [
        (3, 0, 3, 321, 1, 300)
    ]
    assert get_latest_snapshot(str(tmp_path / "store")).number == 3


def test_word_lists_drop_stale_entries_and_state_survives_batch_replay(
    stream, monkeypatch
):
    run_batch = stream("text string", words.keep_word_lists)
    original_commit = Store.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", lambda store: original_commit(store) or 1 / 0)
        run_batch(("pp. " + "Bank " * 11 + "Anna " * 10,))
    word_lists_df = run_batch().read(words.WORD_LISTS)
    assert_same_rows(
        word_lists_df, [("short", "pp.", 1, 1), ("capitalized", "bank", 11, 11)]
    )
    store = run_batch(("bank " * 11 + "Anna pp. e.g.",), (None,))
    word_lists_df = store.read(words.WORD_LISTS)
    assert_same_rows(
        word_lists_df, [("dotted", "e.g.", 1, 1), ("capitalized", "anna", 11, 11)]
    )


def test_day_ticker_updates_windows_across_midnight(spark, stream):
    run_batch = stream(TICK_SCHEMA, ticks.keep_day_ticker)
    initial_ticks = [
        Tick(trade_id=n, price=float(n), timestamp=NEW_YEAR_MICROS + 13 * n * HOUR)
        for n in range(10)
    ]
    late_ticks = [Tick(trade_id=99, timestamp=NEW_YEAR_MICROS + 2 * DAY + 5 * HOUR)] * 2
    run_batch(*initial_ticks)
    expected_df = build_rolling_candles(
        candles(make_df(spark, initial_ticks + late_ticks), "1h"), "1h", 24
    )
    assert_same_rows(
        run_batch(*late_ticks).read(ticks.DAY_TICKER).drop("day"),
        collect_rows(expected_df),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_tick_merges_two_bursts_across_midnight(stream):
    def make_tick(offset_micros):
        return Tick(timestamp=NEW_YEAR_MICROS + offset_micros)

    run_batch = stream(TICK_SCHEMA, ticks.keep_bursts, "10s")
    initial_store = run_batch(
        make_tick(-9 * SECOND), make_tick(11 * SECOND), make_tick(21 * SECOND + 1)
    )
    assert initial_store.read(ticks.BURSTS).count() == 3
    assert_same_rows(
        run_batch(make_tick(SECOND))
        .read(ticks.BURSTS)
        .select("start_time", "num_trades"),
        [
            (micros_to_datetime(NEW_YEAR_MICROS - 9 * SECOND), 3),
            (micros_to_datetime(NEW_YEAR_MICROS + 21 * SECOND + 1), 1),
        ],
    )


def test_late_tick_updates_multi_day_burst_without_rewriting_other_partitions(
    spark, stream
):
    run_batch = stream(TICK_SCHEMA, ticks.keep_bursts, "12h")
    burst_ticks = [Tick(timestamp=NEW_YEAR_MICROS + 12 * n * HOUR) for n in range(11)]
    store_dir = run_batch(
        *burst_ticks, Tick(timestamp=NEW_YEAR_MICROS + 20 * DAY)
    ).folder
    (unaffected_partition,) = (
        path
        for path in resolve_current_paths(spark, store_dir)
        if path.endswith("2025-01-21")
    )
    bursts_df = run_batch(Tick(timestamp=NEW_YEAR_MICROS + DAY + 1)).read(ticks.BURSTS)
    assert_same_rows(bursts_df.select("num_trades"), [(12,), (1,)])
    assert unaffected_partition in resolve_current_paths(spark, store_dir)


def test_bursts_from_out_of_order_input_match_batch_result(spark, stream):
    rows = samples.make_edge_case_ticks()
    run_batch = stream(TICK_SCHEMA, ticks.keep_bursts, "10s")
    run_batch(*rows[::2])
    expected = collect_rows(sessionize_trades(make_df(spark, rows), "10s"))
    assert_same_rows(run_batch(*rows[1::2]).read(ticks.BURSTS).drop("day"), expected)


def test_each_batch_and_updated_bursts_are_scanned_once(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    store_dir = tmp_path / "store"
    for batch_id, offset_micros in enumerate([0, 5 * SECOND, -5 * SECOND]):
        timestamps = [NEW_YEAR_MICROS + n * MINUTE + offset_micros for n in range(20)]
        rows = [
            Tick(pair, price=price, timestamp=ts)
            for pair, price in [("P", 2.0), (None, None)]
            for ts in timestamps
        ]
        write_rows(landing_dir / f"{batch_id}.parquet", rows * 2)
        query = ticks.keep_bursts(
            read_file_stream(spark, landing_dir, TICK_SCHEMA), store_dir, "10s"
        )
        query.awaitTermination()
        assert sum(
            progress.numInputRows for progress in query.recentProgress
        ) == 2 * len(rows)
    bursts_df = (
        Store(spark, store_dir)
        .read(ticks.BURSTS)
        .select("pair", "start_time", "num_trades", "volume")
    )
    assert get_physical_plan(bursts_df).count("FileScan") == 1
    expected = [
        (pair, micros_to_datetime(ts), 6, volume)
        for pair, volume in [("P", 12.0), (None, 0.0)]
        for ts in timestamps
    ]
    assert_same_rows(bursts_df, expected)


def test_batch_with_only_null_timestamps_leaves_bursts_unchanged(stream):
    run_batch = stream(TICK_SCHEMA, ticks.keep_bursts, "10s")
    initial_rows = collect_rows(run_batch(Tick()).read(ticks.BURSTS))
    assert (
        collect_rows(run_batch(Tick(timestamp=None)).read(ticks.BURSTS)) == initial_rows
    )


def test_stale_update_does_not_overwrite_newer_version(stream):
    run_batch = stream(UPDATE_SCHEMA, feed.keep_latest_trades)
    run_batch(
        update(Tick(price=None), 1, NEW_YEAR_MICROS + 1),
        update(Tick(trade_id=2), 2, NEW_YEAR_MICROS),
    )
    backdated_tick = Tick(trade_id=2, price=5.0, timestamp=NEW_YEAR_MICROS - DAY)
    store = run_batch(
        update(Tick(), 3, NEW_YEAR_MICROS), update(backdated_tick, 4, NEW_YEAR_MICROS)
    )
    assert_same_rows(
        store.read(TRADES).select("trade_id", "price", "update_id"),
        [(1, None, 1), (2, 5.0, 4)],
    )


def test_side_bars_are_published_once_and_only_when_final(stream):
    def make_message(update_id, trade_id, event_offset, arrival_offset):
        return update(
            Tick(trade_id=trade_id, timestamp=NEW_YEAR_MICROS + event_offset),
            update_id,
            NEW_YEAR_MICROS + arrival_offset,
        )

    run_batch = stream(UPDATE_SCHEMA, feed.publish_final_side_bars, "5m", "10m")
    future_dated = make_message(2, 2, DAY, 1)
    just_in_time = make_message(3, 3, 5 * MINUTE - 1, 15 * MINUTE - 1)
    assert (
        run_batch(make_message(1, 1, 0, 0), future_dated, just_in_time)
        .read(feed.FINAL_BARS)
        .isEmpty()
    )
    published_bars = collect_rows(
        run_batch(make_message(4, 4, 0, 15 * MINUTE)).read(feed.FINAL_BARS)
    )
    assert published_bars == [
        (
            "AAABBB",
            "buyer",
            micros_to_datetime(NEW_YEAR_MICROS),
            100.0,
            2.0,
            200.0,
            2,
            dt.date(2025, 1, 1),
        )
    ]

    correction = make_message(5, 1, HOUR, HOUR)
    out_of_order = make_message(6, 6, 0, 0)
    store = run_batch(correction, out_of_order, make_message(7, 7, 2 * HOUR, 2 * HOUR))
    assert collect_rows(store.read(feed.FINAL_BARS)) == published_bars
    assert_same_rows(store.read(feed.LATE_MESSAGES).select("update_id"), [(4,), (6,)])


def test_multi_file_delivery_produces_same_bars_regardless_of_batch_size(
    spark, tmp_path
):
    # The file with the latest message has the oldest modification time, so it would be read first.
    for mtime, minute in enumerate([60, 0, 1, 2]):
        ts = NEW_YEAR_MICROS + minute * MINUTE
        message = update(Tick(trade_id=minute, timestamp=ts), minute, ts)
        os.utime(
            write_rows(
                tmp_path / f"landed/delivery/{mtime}.parquet", [message], UPDATE_SCHEMA
            ),
            (mtime, mtime),
        )
    spark.conf.set(BATCH_BYTES_CONF, 1)
    try:
        messages_df = read_file_stream(spark, tmp_path / "landed", UPDATE_SCHEMA)
        feed.publish_final_side_bars(
            messages_df, tmp_path / "store", "5m", "10m"
        ).awaitTermination()
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
    store = Store(spark, tmp_path / "store")
    assert collect_rows(store.read(feed.FINAL_BARS).select("num_trades")) == [(3,)]
    assert store.read(feed.LATE_MESSAGES).isEmpty()


@pytest.mark.parametrize(
    ("job", "argument", "table"),
    [
        (ticks.keep_candles, "1m", ticks.CANDLES),
        (ticks.keep_bursts, "10s", ticks.BURSTS),
    ],
)
def test_late_tick_writes_only_affected_row(stream, tmp_path, job, argument, table):
    run_batch = stream(TICK_SCHEMA, job, argument)
    run_batch(
        *(
            Tick(trade_id=n, timestamp=NEW_YEAR_MICROS + 10 * n * MINUTE)
            for n in range(100)
        )
    )
    existing_files = set(tmp_path.glob(f"store/{table.name}/**/*.parquet"))
    counts_df = run_batch(Tick(trade_id=500)).read(table).select("num_trades")
    assert_same_rows(counts_df, [(2,)] + [(1,)] * 99)
    new_files = set(tmp_path.glob(f"store/{table.name}/**/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 2


def test_failed_day_can_be_reingested_without_duplicating_loaded_days(spark, stream):
    def make_response(day, csv_text, folder="P"):
        return (
            f"{folder}/P-trades-{day}.zip",
            200,
            make_zip_bytes({f"P-trades-{day}.csv": csv_text}),
        )

    run_batch = stream(SCHEMAS["trade_archives"], archives.ingest_arrivals)
    ignored = [
        make_response("2024-12-31", ""),
        make_response("2025-02-30", ""),
        make_response("2025-01-09", "", folder="Q"),
    ]
    malformed = [
        make_response("2025-01-02", "broken"),
        make_response("2025-01-03", "?"),
    ]
    run_batch(make_response("2025-01-01", "7,,,,,,"), *malformed, *ignored)
    store = run_batch(
        make_response("2025-01-01", "7,,,,,,"),
        make_response("2025-01-02", "8,,,,,,\n9,,,,,,"),
    )
    daily_statuses = [(1, True, 1, 7, 7), (2, True, 2, 8, 9), (3, False, 0, None, None)]
    expected = [("P", dt.date(2025, 1, day), *rest) for day, *rest in daily_statuses]
    assert_same_rows(archives.read_ingestion_status(spark, store.folder), expected)


def test_duplicate_daily_archives_are_ingested_once_from_valid_copy(spark, tmp_path):
    content = make_zip_bytes({"P-trades-2025-01-01.csv": "7,,,,,,"})
    for upload_dir, body in {"a": content[:-9], "b b": content, "c": content}.items():
        (tmp_path / "landed" / upload_dir / "P").mkdir(parents=True)
        (tmp_path / "landed" / upload_dir / "P/P-trades-2025-01-01.zip").write_bytes(
            body
        )
    archives_df = archives.read_archive_stream(spark, tmp_path / "landed")
    archives.ingest_arrivals(archives_df, tmp_path / "store").awaitTermination()
    status_df = archives.read_ingestion_status(spark, tmp_path / "store")
    assert collect_rows(status_df) == [("P", dt.date(2025, 1, 1), True, 1, 7, 7)]
