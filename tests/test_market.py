"""Check market metrics and models with no SQL equivalent against reference implementations, bounds and holdout data."""

import bisect
import collections
import datetime as dt
import math
import random

import numpy as np
import pytest

from tallymill.functions.times import DAY, HOUR, MINUTE, day_start_micros
from tallymill.models.forecast import forecast_trade_counts
from tallymill.models.sides import predict_sides
from tallymill.operators.trades import correlation, flow, indicators, vwap
from tallymill.plans.models import FIRST_HELD_OUT_DAY
from tallymill.plans.sql_parts import PRICED_TRADES, TRADES
from tallymill.sources.inputs import read_input_table
from tests.samples import (
    NEW_YEAR_MICROS,
    Tick,
    micros_to_datetime,
    make_edge_case_ticks,
    make_df,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    get_sample_tables_path,
)

SECOND_DAY = dt.date(2025, 1, 2)


@pytest.mark.parametrize("spans", [(12, 26), (2, 2000)])
def test_emas_match_recurrence(spark, spans):
    rng = random.Random(4)
    minutes = [*range(-5, 3000), *sorted(rng.sample(range(3000, 90_000), 80))]
    ticks = [
        Tick(pair, n, rng.uniform(1, 9), timestamp=n * MINUTE)
        for pair in "AB"
        for n in minutes
    ]
    expected, emas = [], {}
    for tick in ticks:
        for span in spans:
            alpha = 2 / (span + 1)
            prev_ema = emas.get((tick.pair, span), tick.price)
            emas[tick.pair, span] = alpha * tick.price + (1 - alpha) * prev_ema
        pair_emas = (emas[tick.pair, span] for span in spans)
        expected.append(
            (tick.pair, micros_to_datetime(tick.timestamp), tick.price, *pair_emas)
        )
    unpriced_ticks = [
        Tick("A", -9, None, timestamp=-DAY),
        Tick("B", -9, 0.0, timestamp=1),
    ]
    dirty_df = make_df(spark, ticks * 2 + unpriced_ticks)
    assert_same_rows(indicators.compute_emas(dirty_df, "1m", spans), expected)


@pytest.fixture
def long_history(spark):
    """Return dirty ticks spanning several EMA time partitions, and each pair's ordered prices per minute."""
    rng = random.Random(13)
    ticks = make_edge_case_ticks()
    ticks += [
        Tick("LONG", n, rng.uniform(1, 9), timestamp=n * MINUTE // 3)
        for n in range(12_000)
    ]
    priced_ticks = (tick for tick in ticks if tick.price)
    prices_by_pair = collections.defaultdict(lambda: collections.defaultdict(list))
    for tick in sorted(priced_ticks, key=lambda tick: (tick.timestamp, tick.trade_id)):
        prices_by_pair[tick.pair][
            micros_to_datetime(tick.timestamp // MINUTE * MINUTE)
        ].append(tick.price)
    return make_df(spark, ticks), prices_by_pair


def test_rsi_and_atr_match_recurrences(long_history):
    ticks_df, prices_by_pair = long_history
    expected = []
    for pair, prices_by_minute in prices_by_pair.items():
        means, close = None, None
        for minute, prices in prices_by_minute.items():
            prev_close, close = close or prices[0], prices[-1]
            true_range = max(prev_close, *prices) - min(prev_close, *prices)
            moves = np.array(
                [max(close - prev_close, 0), max(prev_close - close, 0), true_range]
            )
            means = moves if means is None else (13 * means + moves) / 14
            avg_gain, avg_loss, atr = means.tolist()
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else None
            )
            expected.append((pair, minute, close, rsi, atr))
    assert_same_rows(indicators.compute_rsi_and_atr(ticks_df, "1m"), expected)


def test_heikin_ashi_matches_sequential_reference(long_history):
    ticks_df, prices_by_pair = long_history
    expected = []
    for pair, prices_by_minute in prices_by_pair.items():
        body = None
        for minute, prices in prices_by_minute.items():
            open_close = prices[0], prices[-1]
            body = (
                sum(body or open_close) / 2,
                (sum(open_close) + max(prices) + min(prices)) / 4,
            )
            expected.append(
                (pair, minute, max(*prices, *body), min(*prices, *body), *body)
            )
    assert_same_rows(indicators.compute_heikin_ashi(ticks_df, "1m"), expected)


def test_trailing_vwap_keeps_precision_after_large_trade_leaves_window(spark):
    ticks = [
        Tick("A", 1, 1e5, 1e15),
        Tick("A", 2, 3.0, 1e-12, timestamp=NEW_YEAR_MICROS + 5 * MINUTE),
    ]
    trailing_vwaps = dict(
        collect_rows(
            vwap.running_vwap(make_df(spark, ticks)).select("trade_id", "trailing_vwap")
        )
    )
    assert trailing_vwaps == pytest.approx({1: 1e5, 2: 3.0}, rel=1e-14)


def test_return_correlations_across_multiple_time_partitions(spark):
    log_returns = np.random.default_rng(5).normal(0, 0.01, (2, 5000))
    log_returns[1] += log_returns[0]
    ticks = [
        Tick(pair, hour, price, timestamp=hour * HOUR)
        for pair, series in zip("BA", np.exp(log_returns.cumsum(axis=1)))
        for hour, price in enumerate(series)
        if pair == "A" or hour >= 700
    ]
    expected = [("A", "B", 4299, float(np.corrcoef(log_returns[:, 701:])[0, 1]))]
    assert_same_rows(
        correlation.compute_return_correlations(make_df(spark, ticks)), expected
    )


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(6)
    ticks = make_edge_case_ticks() + [
        Tick("BUSY", n, quantity=rng.lognormvariate(0, 3)) for n in range(60_000)
    ]
    sizes = collections.defaultdict(list)
    for tick in ticks:
        if tick.price is not None and tick.quantity is not None:
            sizes[tick.pair, "buyer" if tick.is_buyer_maker else "seller"].append(
                tick.price * tick.quantity
            )
    for pair, side, count, *estimates in collect_rows(
        flow.estimate_trade_size_quantiles(make_df(spark, ticks))
    ):
        sorted_sizes = sorted(sizes.pop((pair, side)))
        assert count == len(sorted_sizes)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect.bisect_left(sorted_sizes, estimate) + 1
            max_rank = bisect.bisect_right(sorted_sizes, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not sizes


def test_hourly_sampling_is_uniform_deterministic_and_without_replacement(spark):
    ticks = make_edge_case_ticks() + [
        Tick("EVEN", n, timestamp=n // 6 * HOUR) for n in range(6000)
    ]
    trades_by_pair_hour = collections.defaultdict(set)
    for tick in ticks:
        trades_by_pair_hour[
            tick.pair, micros_to_datetime(tick.timestamp // HOUR * HOUR)
        ].add((tick.trade_id, tick.price, tick.quantity))
    sample = collect_rows(flow.sample_trades_per_hour(make_df(spark, ticks), 3, seed=1))
    expected_ranks = [
        (*key, n + 1, len(trades))
        for key, trades in trades_by_pair_hour.items()
        for n in range(min(3, len(trades)))
    ]
    assert_same_rows([row[:4] for row in sample], expected_ranks)
    assert all(row[4:] in trades_by_pair_hour[row[:2]] for row in sample)
    assert len({(row[0], row[4]) for row in sample}) == len(sample)
    position_counts = collections.Counter(
        row[4] % 6 for row in sample if row[0] == "EVEN"
    )
    assert position_counts == pytest.approx(dict.fromkeys(range(6), 500), abs=70)
    assert_same_rows(
        flow.sample_trades_per_hour(make_df(spark, ticks[::-1]), 3, seed=1), sample
    )


def test_side_predictions_are_no_worse_than_tick_rule_on_holdout(spark):
    folder = get_sample_tables_path("sf0.01")
    baseline_mse, trade_count = (
        connect_duckdb(folder)
        .sql(f"""
        WITH steps AS (
            SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY pair ORDER BY time, trade_id)), 0)
                          AS step
            FROM {PRICED_TRADES}),
        directed AS (
            SELECT *, last(step IGNORE NULLS) OVER (PARTITION BY pair ORDER BY time, trade_id) AS direction,
                   time < '{FIRST_HELD_OUT_DAY}' AS is_past, is_buyer_maker::INT AS side
            FROM steps),
        guessed AS (SELECT *, avg(side) FILTER (is_past) OVER (PARTITION BY direction) AS guess FROM directed)
        SELECT avg(pow(guess - side, 2)), count(*) FROM guessed WHERE NOT is_past""")
        .fetchall()[0]
    )
    predictions = collect_rows(
        predict_sides(
            read_input_table(spark, folder, "trade_ticks"), FIRST_HELD_OUT_DAY
        )
    )
    assert len(predictions) == trade_count
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    model_mse = np.mean(
        [
            (probability - side) ** 2
            for *_, side, probability in predictions
            if side is not None
        ]
    )
    assert model_mse <= baseline_mse


def test_side_predictions_have_no_leakage_from_holdout_labels_or_future_trades(
    spark, request
):
    ticks = make_edge_case_ticks()
    full_predictions = collect_rows(
        predict_sides(make_df(spark, ticks), SECOND_DAY).drop("is_buyer_maker")
    )
    masked_ticks = [
        (
            tick
            if tick.timestamp < day_start_micros(SECOND_DAY)
            else tick._replace(is_buyer_maker=None)
        )
        for tick in ticks
        if tick.timestamp < NEW_YEAR_MICROS + 2 * DAY
    ]
    request.getfixturevalue("tiny_limits")
    partial_predictions = collect_rows(
        predict_sides(make_df(spark, masked_ticks), SECOND_DAY).drop("is_buyer_maker")
    )
    assert partial_predictions and set(partial_predictions) < set(full_predictions)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_persistence_and_mean_baselines_on_holdout(spark, size):
    folder = get_sample_tables_path(size)
    hourly_sql = f"SELECT pair, date_trunc('hour', time), ln(1 + count(*)) FROM {TRADES} GROUP BY ALL"
    log_counts = {
        (pair, hour): value
        for pair, hour, value in connect_duckdb(folder).sql(hourly_sql).fetchall()
    }
    cutoff = micros_to_datetime(day_start_micros(FIRST_HELD_OUT_DAY))
    one_hour = dt.timedelta(hours=1)
    training_hours = (cutoff - min(hour for _, hour in log_counts)) / one_hour
    means = collections.Counter()
    for (pair, hour), value in log_counts.items():
        if hour < cutoff:
            means[pair] += value / training_hours

    forecast = collect_rows(
        forecast_trade_counts(
            read_input_table(spark, folder, "trade_ticks"), FIRST_HELD_OUT_DAY
        )
    )
    assert len(forecast) == len(means) * (
        (max(hour for _, hour in log_counts) - cutoff) / one_hour + 1
    )
    actuals = np.array([log_counts.get((pair, hour), 0) for pair, hour, *_ in forecast])
    assert np.log1p([count for _, _, count, _ in forecast]) == pytest.approx(actuals)
    predictions = [
        (
            math.log1p(predicted_count),
            log_counts.get((pair, hour - one_hour), 0),
            means[pair],
        )
        for pair, hour, _, predicted_count in forecast
    ]
    model_mse, *baseline_mses = ((np.array(predictions).T - actuals) ** 2).mean(axis=1)
    assert model_mse < min(baseline_mses)


def test_forecast_has_no_leakage_from_target_hour(spark):
    ticks = [
        tick
        for tick in make_edge_case_ticks()
        if NEW_YEAR_MICROS <= tick.timestamp < NEW_YEAR_MICROS + 30 * HOUR
    ]
    surge_ticks = [
        Tick("FLAT", 100 + n, timestamp=NEW_YEAR_MICROS + 29 * HOUR) for n in range(500)
    ]
    base_forecast, surge_forecast = (
        {
            row[:2]: row[3]
            for row in collect_rows(
                forecast_trade_counts(make_df(spark, rows), SECOND_DAY)
            )
        }
        for rows in (ticks, ticks + surge_ticks)
    )
    assert surge_forecast == pytest.approx(base_forecast)
