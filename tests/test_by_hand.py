"""Metric tests on synthetic inputs small enough to verify by hand."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest

from tallymill.functions.times import DAY, HOUR, MINUTE, SECOND
from tallymill.jobs import packed as packed_jobs
from tallymill.operators.trades import activity, history, indicators
from tallymill.operators.trades.breakouts import backtest_breakouts
from tallymill.plans.catalog import get_builtin_queries
from tallymill.plans.sql_parts import PRICED_TRADES, OHLC_AGGS, bars_sql
from tests.samples import (
    NEW_YEAR_MICROS,
    Tick,
    micros_to_datetime,
    make_df,
    pack_values,
    update,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    get_sample_tables_path,
)

FIRST_DAY = dt.date(2025, 1, 1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a built-in query on the given tables."""

    def run_query(name, **tables):
        write_tables(tmp_path / name, tables)
        return get_builtin_queries()[name](spark, str(tmp_path / name))

    return run_query


def make_tick_series(prices, step, pair="P"):
    return [
        Tick(pair, n, float(price), timestamp=NEW_YEAR_MICROS + n * step)
        for n, price in enumerate(prices)
    ]


def test_activity_surges_detects_four_trade_surge(ask):
    surge_ticks = [
        Tick("P", 100 + n, timestamp=NEW_YEAR_MICROS + DAY) for n in range(4)
    ]
    surges_df = ask(
        "activity_surges", trade_ticks=make_tick_series([1] * 24, HOUR) + surge_ticks
    )
    assert collect_rows(surges_df) == [
        ("P", micros_to_datetime(NEW_YEAR_MICROS + DAY), 4, 1.0)
    ]


def test_effective_spreads_handles_sparse_trades_with_price_spike(ask):
    ticks = make_tick_series([99, 101, 99, 500, 99, 101, 99, 101], HOUR)
    ticks = [tick._replace(is_buyer_maker=tick.price < 100) for tick in ticks] + [
        Tick("Q", price=None)
    ]
    spreads = sorted(collect_rows(ask("effective_spreads", trade_ticks=ticks)))
    assert spreads == [
        ("P", FIRST_DAY, 7, 0, 7, pytest.approx(0.02, abs=1e-7)),
        ("Q", FIRST_DAY, 0, None, 0, None),
    ]


def test_market_betas_with_and_without_hourly_returns(ask):
    prices = [1, 2, 3, 2, 5, 4, 1, 3, 2, 6, 5]
    ticks = (
        make_tick_series(prices, HOUR)
        + make_tick_series([price**2 for price in prices], HOUR, "SQUARE")
        + [Tick("ONCE")]
    )
    expected = [("P", 10, 0.5, 1.0), ("SQUARE", 10, 2.0, 1.0), ("ONCE", 0, None, None)]
    assert_same_rows(ask("market_betas", trade_ticks=ticks), expected)


def test_refetch_manifest_includes_both_days_for_gap_across_midnight(ask):
    manifest_df = ask(
        "refetch_manifest",
        trade_ticks=[Tick(timestamp=NEW_YEAR_MICROS - 1), Tick(trade_id=5)],
    )
    assert_same_rows(
        manifest_df.select("trade_date", "most_missing"),
        [(dt.date(2024, 12, 31), 3), (FIRST_DAY, 3)],
    )


def test_market_halt_requires_all_pairs_to_be_inactive(ask):
    halts_df = ask(
        "market_halts",
        trade_ticks=[
            *make_tick_series([1, 1], HOUR),
            Tick("Q", timestamp=NEW_YEAR_MICROS + 20 * MINUTE),
        ],
    )
    assert collect_rows(halts_df) == [
        (
            micros_to_datetime(NEW_YEAR_MICROS + 20 * MINUTE),
            micros_to_datetime(NEW_YEAR_MICROS + HOUR),
            2400.0,
        )
    ]


def test_twap_weights_prices_by_duration(ask):
    twap_df = ask(
        "time_weighted_prices", trade_ticks=make_tick_series([10, 50], 45 * MINUTE)
    )
    assert collect_rows(twap_df) == [
        ("P", micros_to_datetime(NEW_YEAR_MICROS), 20.0, 1)
    ]


def test_intraday_curve_weights_days_equally(ask):
    ticks = [
        *make_tick_series([1] * 9, SECOND),
        Tick("P", 99, timestamp=NEW_YEAR_MICROS + DAY + HOUR),
    ]
    assert_same_rows(
        ask("intraday_trade_curves", trade_ticks=ticks),
        [("P", 0, 9, 0.5, 0.5), ("P", 1, 1, 0.5, 1.0)],
    )


def test_trade_count_bars_close_after_100_distinct_trades(ask):
    bars_df = ask(
        "trade_count_bars", trade_ticks=make_tick_series(range(1, 104), SECOND) * 2
    )
    assert_same_rows(
        bars_df.select("open", "close", "num_trades"),
        [(1.0, 100.0, 100), (101.0, 103.0, 3)],
    )


def test_delivery_change_preview_and_late_message_counts(ask):
    stored_ticks = make_tick_series([10, 20], SECOND)
    incoming_ticks = [
        stored_ticks[0],
        stored_ticks[1]._replace(price=25.0),
        Tick("P", 7, 3.0, timestamp=NEW_YEAR_MICROS - HOUR),
    ]
    messages = [
        update(tick, n, NEW_YEAR_MICROS + MINUTE)
        for n, tick in enumerate(incoming_ticks)
    ]
    tables = {"trade_ticks": stored_ticks, "tick_updates": messages}
    assert collect_rows(ask("delivery_changes", **tables)) == [
        ("P", 1, 1, 1, 1, 0, 0, 28.0, 20.0)
    ]
    late_counts = dict(
        collect_rows(ask("late_message_shares", **tables).select("grace", "late_count"))
    )
    assert late_counts == {"10s": 3, "1m": 1, "10m": 1, "1h": 1, "1d": 0}


def test_article_mentions_count_overlaps_and_exclude_own_url(ask):
    lines = [
        "u1\tLa La.\tLa La",
        "u2\t...\tLa La La. la La",
        "u1\tOther\tLa La",
        "u3\tLa\t(La) . La Other",
    ]
    expected = [(0, "La La", 3, 2), (2, "Other", 1, 1), (3, "La", 8, 3)]
    assert_same_rows(
        ask("article_mentions", corpus_lines=list(enumerate(lines))), expected
    )


def make_article_rows(*texts):
    return [(number, f"u{number}\tName\t{text}") for number, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("name", "texts", "expected"),
    [
        ("mean_word_length", ["a (bb) — ccc."], [(3, 7 / 3)]),
        (
            "cut_off_words",
            ["don't rock'n'roll", "and/or 'quoted'"],
            [("'", 3, 1), ("/", 1, 1)],
        ),
        ("vocabulary_growth", ["a A b", "b c"], [(0, 2, 3, 2), (1, 1, 5, 3)]),
        (
            "spelling_variants",
            ["ёж еж Еж уж"],
            [("еж", 2, "еж", 2, 3), ("ёж", 1, "еж", 2, 3)],
        ),
        (
            "initialled_names",
            ["by A. B. Smith. and A.B. Smith or C. then"],
            [("Smith", "A.B.", 2)],
        ),
        (
            "article_keywords",
            ["the cat Cat 7", "the"],
            [
                (0, 1, "cat", 2, 1, 2 * math.log(2)),
                (0, 2, "the", 1, 2, 0.0),
                (1, 1, "the", 1, 2, 0.0),
            ],
        ),
    ],
)
def test_word_metrics(ask, name, texts, expected):
    assert_same_rows(ask(name, corpus_lines=make_article_rows(*texts)), expected)


def test_revision_is_compared_with_previous_version(ask):
    revisions = [
        (1, micros_to_datetime(0), "u0\tName\tb c d"),
        (2, micros_to_datetime(1), "u0\tName\t"),
    ]
    changes_df = ask(
        "revision_word_changes",
        corpus_lines=make_article_rows("a b"),
        corpus_revisions=revisions,
    )
    assert_same_rows(
        changes_df, [(1, "u0", False, 2, 3, 2, 1), (2, "u0", False, 3, 0, 0, 3)]
    )


def test_clean_candles_exclude_duplicates_and_price_spikes(ask):
    candles_df = ask(
        "clean_candles",
        trade_ticks=make_tick_series([100] * 20 + [500] + [100] * 20, SECOND) * 2,
    )
    assert collect_rows(candles_df.select("high", "num_trades")) == [(100.0, 40)]


def reference_backtest(closes, lookback):
    entry_price, gross_returns = None, []
    for i, close in list(enumerate(closes))[lookback:]:
        window = closes[i - lookback : i]
        if entry_price is None and close > max(window):
            entry_price = close
        elif entry_price is not None and close < min(window):
            entry_price, gross_returns = None, [*gross_returns, close / entry_price]
    gross_returns += [closes[-1] / entry_price] if entry_price else []
    return (
        len(gross_returns),
        sum(ratio > 1 for ratio in gross_returns),
        float(math.prod(gross_returns)),
        closes[-1] / closes[0],
    )


def test_breakouts_match_reference_backtest(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(history, "STRETCH_BUCKETS", 8)
    rng = random.Random(1)
    random_walk = list(
        itertools.accumulate((rng.randint(-2, 2) for _ in range(200)), initial=500)
    )
    closes = {
        "DENSE": random_walk,
        "SPARSE": random_walk[::-1],
        "LATE": [1, 1, 1, 2],
        "ONCE": [5],
    }
    ticks = [
        tick
        for pair in closes
        for tick in make_tick_series(
            closes[pair], HOUR if pair == "SPARSE" else MINUTE, pair
        )
    ]
    expected = [
        (pair, lookback, *reference_backtest(prices, lookback))
        for pair, prices in closes.items()
        for lookback in (1, 3, 20)
    ]
    assert_same_rows(
        backtest_breakouts(make_df(spark, ticks * 2), "1m", (1, 3, 20)), expected
    )


def test_moving_bands_window_is_partitioned_by_pair_and_time_range(spark):
    plan = get_physical_plan(
        indicators.compute_moving_bands(
            make_df(spark, make_tick_series([1, 2], DAY)), "1s"
        )
    )
    assert re.search(r"avg\(close#\d+\) windowspecdefinition\(pair#\d+, stretch#", plan)


def test_bursts_are_merged_across_multiple_time_partitions(spark, monkeypatch):
    monkeypatch.setattr(activity, "STRETCH_BUCKETS", 4)
    intervals = [
        (0, 20),
        (5, 5),
        (7, 7),
        (13, 14),
        (21, 21),
        (23, 23),
        (24, 26),
        (28, 28),
        (30, 30),
    ]
    rows = [
        (
            "P",
            micros_to_datetime(start * SECOND),
            micros_to_datetime(end * SECOND),
            1,
            1.0,
        )
        for start, end in intervals
    ]
    schema = "pair string, start_time timestamp_ntz, end_time timestamp_ntz, num_trades long, volume double"
    merged_df = activity.merge_bursts(make_df(spark, rows, schema), "1s").select(
        "start_time", "num_trades"
    )
    assert_same_rows(
        merged_df,
        [
            (micros_to_datetime(start * SECOND), count)
            for start, count in [(0, 5), (23, 2), (28, 1), (30, 1)]
        ],
    )


def test_sessionization_across_time_partitions_avoids_joins_and_counts_ticks_once(
    spark, monkeypatch
):
    monkeypatch.setattr(activity, "STRETCH_BUCKETS", 2)
    rng = random.Random(2)
    ticks = [Tick("P", timestamp=None)] * 2
    expected = [("P", None, None, 2, 200.0)]
    for pair in ("P", None):
        times = sorted(
            rng.randrange(-200, 200) * SECOND // 2 + rng.choice([-1, 0, 0, 1])
            for _ in range(400)
        )
        ticks += [Tick(pair, timestamp=time) for time in times]
        burst_starts = [
            n for n in range(1, len(times)) if times[n] - times[n - 1] > SECOND
        ]
        for start, end in itertools.pairwise([0, *burst_starts, len(times)]):
            expected.append(
                (
                    pair,
                    micros_to_datetime(times[start]),
                    micros_to_datetime(times[end - 1]),
                    end - start,
                    100.0 * (end - start),
                )
            )
    bursts_df = activity.sessionize_trades(make_df(spark, ticks), "1s")
    assert "Join" not in get_physical_plan(bursts_df)
    assert_same_rows(bursts_df, expected)


def test_candle_shapes_have_correct_features_and_compact_clusters(spark):
    folder = get_sample_tables_path("sf0.01")
    shapes = collect_rows(get_builtin_queries()["cluster_candle_shapes"](spark, folder))
    with connect_duckdb(folder) as conn:
        candles = conn.sql(
            f"FROM {bars_sql(PRICED_TRADES, '1 hour', OHLC_AGGS)} WHERE high > low"
        ).fetchall()
    expected_features = [
        (pair, hour, *((price - low) / (high - low) for price in open_close))
        for pair, hour, high, low, *open_close in candles
    ]
    assert_same_rows([shape[:4] for shape in shapes], expected_features)

    points = np.array([shape[2:4] for shape in shapes])
    clusters = np.array([shape[4] for shape in shapes])

    def squared_centroid_distances(labels):
        return (
            (
                points[:, None]
                - [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            ** 2
        ).sum(axis=2)

    quadrants = (points >= 0.5) @ [1, 2]
    row_indices = np.arange(len(points))
    assert set(clusters) == set(range(6))
    assert (
        np.mean(squared_centroid_distances(clusters).argmin(axis=1) == clusters) >= 0.98
    )
    assert (
        squared_centroid_distances(clusters)[row_indices, clusters].sum()
        <= squared_centroid_distances(quadrants)[row_indices, quadrants].sum()
    )


def test_total_counts_nested_packed_files_once(spark, tmp_path):
    (tmp_path / "sub/deeper").mkdir(parents=True)
    for name, value in {
        "a.bin": 1,
        "sub/b.bin": 20,
        "sub/deeper/c.bin": 300,
        "sub/_hidden": 4000,
    }.items():
        (tmp_path / name).write_bytes(pack_values(value))
    assert collect_rows(packed_jobs.total(spark, [tmp_path, tmp_path / "sub"])) == [
        (3, 3, 321, 1, 300)
    ]
