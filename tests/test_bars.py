"""Tests for candles, side bars, range bars and the jobs that write bar tables. All trades are synthetic."""

import collections
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_epoch_micros,
    parse_interval_micros,
    to_timestamp_ntz,
)
from tallymill.jobs import bars as jobs
from tallymill.jobs import deliveries
from tallymill.operators.trades.candles import candles, side_bars
from tallymill.operators.trades.range_bars import find_closing_indices, build_range_bars
from tallymill.sources.publishing import resolve_current_paths
from tallymill.sources.store import Store
from tallymill.sources.tables import read_table
from tallymill.sources.ticks import TICK_COLUMNS, UPDATE_SCHEMA
from tests.samples import (
    NEW_YEAR_MICROS,
    Tick,
    micros_to_datetime,
    make_edge_case_ticks,
    make_df,
    update,
    write_rows,
)
from tests.support import assert_same_rows, collect_rows

# Covers two out-of-order trades with the same timestamp, an incorrect quote_qty in a bucket's last microsecond,
# a trade on a bucket boundary, a second with no trades and a zero-quantity trade.
SIX_TRADES = [
    Tick("AAABBB", 2, 102.0, 1.0, 102.0, NEW_YEAR_MICROS, False),
    Tick("AAABBB", 1, 100.0, 2.0, 200.0, NEW_YEAR_MICROS, True),
    Tick("AAABBB", 3, 98.0, 2.0, 196.0, NEW_YEAR_MICROS + SECOND // 2, True),
    Tick("AAABBB", 4, 101.0, 3.0, 999.0, NEW_YEAR_MICROS + SECOND - 1, False),
    Tick("AAABBB", 5, 105.0, 0.5, 52.5, NEW_YEAR_MICROS + SECOND, True),
    Tick("AAABBB", 6, 110.0, 0.0, 0.0, NEW_YEAR_MICROS + 3 * SECOND, False),
]
PRICE_RUNS = st.tuples(
    st.sampled_from([100.0, 100.5, 101.0, 101.5]), st.integers(1, 20)
)


def timestamp_at_second(offset_seconds):
    return micros_to_datetime(NEW_YEAR_MICROS + offset_seconds * SECOND)


@pytest.mark.parametrize(
    ("text", "micros"), [("500ms", 500_000), (" 5m\n", 5 * MINUTE), ("03d", 3 * DAY)]
)
def test_parses_valid_intervals(text, micros):
    assert parse_interval_micros(text) == micros


@pytest.mark.parametrize(
    "text", ["1w", "1.5h", "1h30m", "1H", "-1s", "", "0s", "5", "1 m", "9" * 20 + "d"]
)
def test_rejects_invalid_intervals(text):
    with pytest.raises(ValueError, match="Invalid interval"):
        parse_interval_micros(text)


def test_timestamps_round_trip_across_dst_gap(spark):
    hourly_df = spark.range(-DAY, 400 * DAY, 60 * MINUTE).withColumn(
        "time", to_timestamp_ntz("id")
    )
    for micros, timestamp, round_trip_micros in collect_rows(
        hourly_df.select("*", to_epoch_micros("time"))
    ):
        assert (timestamp, round_trip_micros) == (micros_to_datetime(micros), micros)


def test_candles_match_expected_values(spark):
    assert_same_rows(
        candles(make_df(spark, SIX_TRADES), "1s", by=[]),
        [
            (timestamp_at_second(0), 102.0, 98.0, 100.0, 101.0, 4, 801.0),
            (timestamp_at_second(1), 105.0, 105.0, 105.0, 105.0, 1, 52.5),
            (timestamp_at_second(3), 110.0, 110.0, 110.0, 110.0, 1, 0.0),
        ],
    )


def test_side_bars_match_expected_values(spark):
    assert_same_rows(
        side_bars(make_df(spark, SIX_TRADES), "1s", by=[]),
        [
            ("buyer", timestamp_at_second(0), 99.0, 4.0, 396.0, 2),
            ("buyer", timestamp_at_second(1), 105.0, 0.5, 52.5, 1),
            ("seller", timestamp_at_second(0), 101.25, 4.0, 405.0, 2),
            ("seller", timestamp_at_second(3), None, 0.0, 0.0, 1),
        ],
    )


def test_bars_handle_null_price_and_side(spark):
    ticks_df = make_df(spark, [Tick(price=None, is_buyer_maker=None)])
    assert collect_rows(candles(ticks_df, "1s", by=[], seed=1)) == [
        (timestamp_at_second(0), None, None, None, None, None, 0, 0.0)
    ]
    assert collect_rows(side_bars(ticks_df, "1s", by=[])) == [
        ("seller", timestamp_at_second(0), 0.0, 1.0, 0.0, 1)
    ]


def test_price_sampling_is_uniform_and_deterministic(spark):
    rows = [
        Tick(trade_id=n, price=float(n % 4), timestamp=n // 4 * SECOND)
        for n in range(8000)
    ]
    sample, reversed_input_sample, other_seed_sample = (
        sorted(
            collect_rows(
                candles(make_df(spark, ticks), "1s", seed=seed).select(
                    "timestamp", "random"
                )
            )
        )
        for ticks, seed in [(rows, 1), (rows[::-1], 1), (rows, 2)]
    )
    assert sample == reversed_input_sample != other_seed_sample
    frequencies = collections.Counter(price for _, price in sample)
    assert frequencies == pytest.approx(dict.fromkeys(range(4), 500), abs=80)


def test_price_sampling_weights_duplicate_ticks_by_row_count(spark):
    bucket_ticks = [Tick(trade_id=0, price=0.0)] + [Tick()] * 9
    rows = [
        tick._replace(timestamp=n * SECOND)
        for n in range(2000)
        for tick in bucket_ticks
    ]
    assert candles(make_df(spark, rows), "1s", seed=1).filter(
        "random = 0"
    ).count() == pytest.approx(200, abs=45)


def test_builds_candles_from_multiple_files_with_millis_and_no_pair_column(
    spark, tmp_path
):
    schema = "trade_id bigint, price double, quantity double, timestamp bigint, unrelated string"
    rows = [(n, 10.0 + n, 1.0, NEW_YEAR_MICROS // 1000, "x") for n in (1, 2)]
    paths = [write_rows(tmp_path / f"{row[0]}.parquet", [row], schema) for row in rows]
    assert (
        jobs.build_candles(spark, paths, " 1m ", tmp_path, time_unit="ms").row_count
        == 1
    )
    candles_df = read_table(spark, tmp_path / "candles_1m").drop("random")
    assert collect_rows(candles_df) == [
        (None, timestamp_at_second(0), 12.0, 11.0, 11.0, 12.0, 2, 23.0)
    ]


@pytest.mark.parametrize("build", [jobs.build_candles, jobs.build_side_bars])
def test_jobs_fail_fast_on_invalid_arguments(spark, tmp_path, build):
    valid_path = write_rows(tmp_path / "good.parquet", SIX_TRADES)
    output_dir = tmp_path / "output"
    (tmp_path / "empty.parquet").touch()
    with pytest.raises(FileNotFoundError):
        build(spark, [valid_path, tmp_path / "absent.parquet"], "1s", output_dir)
    with pytest.raises(ValueError, match="no bytes"):
        build(spark, [valid_path, tmp_path / "empty.parquet"], "1s", output_dir)
    with pytest.raises(ValueError, match="interval"):
        build(spark, [valid_path], "1w", output_dir)
    assert not output_dir.exists()


def test_zoom_levels_support_non_divisible_intervals(spark, tmp_path):
    ticks = make_edge_case_ticks()
    path = write_rows(tmp_path / "ticks.parquet", ticks)
    for interval in jobs.build_zoom_levels(spark, [path], ["4m", "3m", "2m"], tmp_path):
        expected = collect_rows(candles(make_df(spark, ticks), interval))
        assert_same_rows(read_table(spark, tmp_path / f"zoom_{interval}"), expected)


def test_date_filter_prunes_labelled_tick_partitions(spark, tmp_path):
    path = write_rows(
        tmp_path / "ticks.parquet",
        [Tick(timestamp=NEW_YEAR_MICROS - 1), Tick(trade_id=2)],
    )
    labelled_df = jobs.write_labelled_ticks(spark, [path], tmp_path / "labelled")
    for file in tmp_path.glob("labelled/**/trade_date=2024-12-31/*.parquet"):
        file.write_text("Damaged on purpose: reading this day would fail.")
    filtered_df = labelled_df.filter("trade_date = '2025-01-01'")
    assert collect_rows(filtered_df.select("trade_id", "timestamp")) == [
        (2, timestamp_at_second(0))
    ]


def test_deliveries_are_atomic_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch
):
    def read_stored_trades():
        return deliveries.read_current_trades(spark, tmp_path).select(TICK_COLUMNS)

    original_tick = Tick()
    untouched_tick = Tick(trade_id=2, timestamp=NEW_YEAR_MICROS + 30 * DAY)
    same_bucket_tick = Tick(trade_id=3, price=50.0, timestamp=NEW_YEAR_MICROS + 5 * DAY)
    corrected_tick = original_tick._replace(
        price=7.0, timestamp=NEW_YEAR_MICROS + 7 * DAY
    )
    latest_update_df = make_df(
        spark, [update(corrected_tick, 1, NEW_YEAR_MICROS + 1)], UPDATE_SCHEMA
    )
    stale_update_df = make_df(
        spark,
        [update(original_tick._replace(price=1.0), 2, NEW_YEAR_MICROS)],
        UPDATE_SCHEMA,
    )
    deliveries.start_store(
        make_df(
            spark, [original_tick, original_tick, untouched_tick, same_bucket_tick]
        ),
        tmp_path,
        "3d",
    )
    initial_paths = resolve_current_paths(spark, tmp_path)
    untouched_paths = {
        path
        for path in initial_paths
        if path.partition("trade_date=")[2] > "2025-01-20"
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda store: 1 / 0)
        deliveries.apply_delivery(latest_update_df, tmp_path)
    assert_same_rows(
        read_stored_trades(), [original_tick, untouched_tick, same_bucket_tick]
    )

    deliveries.apply_delivery(latest_update_df, tmp_path)
    deliveries.apply_delivery(stale_update_df.union(latest_update_df), tmp_path)
    deliveries.apply_delivery(stale_update_df, tmp_path)
    assert_same_rows(
        read_stored_trades(), [corrected_tick, untouched_tick, same_bucket_tick]
    )
    assert_same_rows(
        deliveries.read_current_candles(spark, tmp_path).select(
            "timestamp", "open", "close", "touched"
        ),
        [
            (micros_to_datetime(NEW_YEAR_MICROS + 5 * DAY), 50.0, 7.0, True),
            (micros_to_datetime(NEW_YEAR_MICROS + 29 * DAY), 100.0, 100.0, False),
        ],
    )
    assert len(untouched_paths) == 2 and untouched_paths < set(
        resolve_current_paths(spark, tmp_path)
    )


def test_delivery_prunes_partitions_that_cannot_contain_its_trades(spark, tmp_path):
    old_tick = Tick(timestamp=NEW_YEAR_MICROS - DAY)
    recent_tick = Tick(trade_id=10**6)
    deliveries.start_store(make_df(spark, [old_tick, recent_tick]), tmp_path)
    (file,) = tmp_path.glob("trades/**/trade_date=2024-12-31/*.parquet")
    file.write_text("Damaged on purpose for the test: reading this day would fail.")
    corrected_tick = recent_tick._replace(price=3.0, timestamp=NEW_YEAR_MICROS + DAY)
    deliveries.apply_delivery(
        make_df(spark, [update(corrected_tick, 1, NEW_YEAR_MICROS)], UPDATE_SCHEMA),
        tmp_path,
    )
    filtered_df = deliveries.read_current_trades(spark, tmp_path).filter(
        "trade_date >= '2025-01-01'"
    )
    assert collect_rows(filtered_df.select(*TICK_COLUMNS, "outcome")) == [
        (*corrected_tick, "updated")
    ]


def test_one_correction_per_day_has_low_write_amplification(spark, tmp_path):
    def get_store_size_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    ticks = [
        Tick(trade_id=n, price=n**0.5, timestamp=NEW_YEAR_MICROS + 3 * n * SECOND)
        for n in range(80_000)
    ]
    deliveries.start_store(make_df(spark, ticks), tmp_path, "1m")
    initial_size_bytes = get_store_size_bytes()
    corrections = [
        update(tick._replace(price=999.0), tick.trade_id, NEW_YEAR_MICROS)
        for tick in ticks[::30_000]
    ]
    deliveries.apply_delivery(make_df(spark, corrections, UPDATE_SCHEMA), tmp_path)
    assert get_store_size_bytes() < 1.03 * initial_size_bytes
    assert (
        deliveries.read_current_candles(spark, tmp_path).filter("high = 999").count()
        == 3
    )


def test_insert_only_delivery_does_not_rewrite_existing_files(spark, tmp_path):
    deliveries.start_store(make_df(spark, [Tick()]), tmp_path)
    initial_paths = resolve_current_paths(spark, tmp_path)
    deliveries.apply_delivery(
        make_df(spark, [update(Tick(trade_id=2), 1, NEW_YEAR_MICROS)], UPDATE_SCHEMA),
        tmp_path,
    )
    assert set(initial_paths) < set(resolve_current_paths(spark, tmp_path))
    history_df = deliveries.read_current_trades(spark, tmp_path).select(
        "trade_id", "delivery", "outcome"
    )
    assert_same_rows(history_df, [(1, 0, "unchanged"), (2, 1, "inserted")])


@pytest.mark.parametrize("is_small", [True, False])
def test_merge_preserves_null_id_trades_and_updates_null_timestamp_trades(
    spark, tmp_path, monkeypatch, is_small
):
    monkeypatch.setattr(deliveries, "fits_broadcast", lambda _: is_small)
    unchanged_ticks = [
        Tick(trade_id=None),
        Tick(trade_id=None, price=5.0),
        Tick(trade_id=2),
    ]
    deliveries.start_store(
        make_df(spark, [Tick(timestamp=None), *unchanged_ticks]), tmp_path, "1m"
    )
    updates = [
        update(Tick(trade_id=trade_id), trade_id, NEW_YEAR_MICROS)
        for trade_id in (1, 2)
    ]
    deliveries.apply_delivery(make_df(spark, updates, UPDATE_SCHEMA), tmp_path)
    assert_same_rows(
        deliveries.read_current_trades(spark, tmp_path).select(TICK_COLUMNS),
        [Tick(), *unchanged_ticks],
    )
    assert collect_rows(
        deliveries.read_current_candles(spark, tmp_path).select("num_trades")
    ) == [(4,)]


def reference_range_bars(ticks, ratio):
    trades = sorted(
        {
            (tick.pair, tick.timestamp, tick.trade_id, tick.price)
            for tick in ticks
            if tick.price
        }
    )
    for pair, pair_trades in itertools.groupby(trades, key=lambda trade: trade[0]):
        pair_trades, bar_trades, bar_index = list(pair_trades), [], 0
        for trade in pair_trades:
            bar_trades.append(trade)
            prices = [price for *_, price in bar_trades]
            is_complete = max(prices) >= ratio * min(prices)
            if is_complete or trade == pair_trades[-1]:
                time_range = micros_to_datetime(bar_trades[0][1]), micros_to_datetime(
                    bar_trades[-1][1]
                )
                high_low_open_close = max(prices), min(prices), prices[0], prices[-1]
                yield pair, bar_index, *time_range, *high_low_open_close, len(
                    bar_trades
                ), is_complete
                bar_trades, bar_index = [], bar_index + 1


@pytest.mark.parametrize("split", [False, True])
def test_range_bars_match_sequential_reference(spark, request, split):
    if split:
        request.getfixturevalue("tiny_limits")
    # In a steady uptrend, bars that start at different ticks never converge on the same boundaries.
    growth_rates = (3e-4, 4e-3, 0.02)
    uptrend_ticks = [
        Tick(f"UP{rate}", n, (1 + rate) ** n, timestamp=n)
        for rate in growth_rates
        for n in range(150)
    ]
    ticks = make_edge_case_ticks() + uptrend_ticks
    assert_same_rows(
        build_range_bars(make_df(spark, ticks), 1.01),
        list(reference_range_bars(ticks, 1.01)),
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(PRICE_RUNS, min_size=1, max_size=8))
def test_closing_indices_match_brute_force_for_every_start(price_runs):
    prices = [price for price, length in price_runs for _ in range(length)]

    def find_expected_closing_index(start):
        windows = ((end, prices[start : end + 1]) for end in range(start, len(prices)))
        return next(
            (end for end, window in windows if max(window) >= 1.01 * min(window)),
            len(prices),
        )

    assert find_closing_indices(np.array(prices), 1.01).tolist() == [
        find_expected_closing_index(start) for start in range(len(prices))
    ]
