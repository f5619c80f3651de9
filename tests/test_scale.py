"""Scalability tests: scan pruning, minimal shuffles, no per-row Python, and safe task retries."""

import datetime as dt
import io
import os
import re

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tallymill.jobs.packed import read_sequence
from tallymill.models.sides import predict_sides
from tallymill.operators.trades.activity import taker_orders
from tallymill.operators.trades.candles import candles, side_bars
from tallymill.operators.trades.id_sets import build_id_bitmaps
from tallymill.plans.catalog import get_builtin_queries
from tallymill.runtime import BLOCK_ROWS_CONF, TASK_ROWS_CONF
from tallymill.sources.inputs import read_input_table
from tallymill.sources.packed_writer import write_packed
from tests.samples import NEW_YEAR_MICROS, Tick, micros_to_datetime, make_df
from tests.support import assert_same_rows, get_physical_plan, get_sample_tables_path


def parse_plan_operators(plan):
    """Return the operator names of a linear physical plan in execution order."""
    return re.findall(r"\+- (\w+)", plan)[::-1]


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("build", [candles, side_bars])
def test_bars_use_hash_aggregate_before_sort_or_shuffle(spark, awkward_tables, build):
    plan = get_physical_plan(
        build(read_input_table(spark, awkward_tables, "trade_ticks"), "1m")
    )
    operators = [
        op for op in parse_plan_operators(plan) if op not in ("Project", "Filter")
    ]
    assert operators[:3] == ["FileScan", "HashAggregate", "Exchange"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_tables):
    plan = get_physical_plan(
        get_builtin_queries()["realized_volatility"](spark, awkward_tables), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)
    assert (
        "ReadSchema: struct<pair:string,trade_id:bigint,price:double,timestamp:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["word_neighbours", "short_abbreviations", "capitalized_phrases"]
)
def test_adjacent_word_queries_avoid_windows_and_python_udfs(
    spark, awkward_tables, name
):
    plan = get_physical_plan(get_builtin_queries()[name](spark, awkward_tables))
    assert not re.search("Window|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["trade_id_gaps", "notional_bars", "trade_count_bars", "range_bars"]
)
def test_hot_pair_ticks_are_shuffled_only_once(spark, tiny_limits, steady_tables, name):
    spark.conf.set(BLOCK_ROWS_CONF, 16)
    result_df = get_builtin_queries()[name](spark, steady_tables)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("\n+- == Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
    assert re.search(r"Exchange hashpartitioning\(pair#\d+, _block#", final_plan)


@pytest.mark.parametrize("count", [500, 2_000])
def test_taker_order_partition_size_stays_bounded_as_fill_count_grows(
    spark, task_rows, count
):
    # Synthetic trades.
    fills = [
        Tick(trade_id=n, timestamp=NEW_YEAR_MICROS + n // 2, is_buyer_maker=True)
        for n in range(count)
    ]
    orders_df = taker_orders(make_df(spark, [*fills, *fills[::7]]))
    expected = [
        (
            "AAABBB",
            first_id,
            first_id + 1,
            "buyer",
            micros_to_datetime(NEW_YEAR_MICROS + first_id // 2),
            2.0,
            200.0,
            100.0,
            100.0,
            1,
        )
        for first_id in range(0, count, 2)
    ]
    assert_same_rows(orders_df, expected)
    assert get_max_partition_rows(orders_df) <= task_rows


@pytest.mark.parametrize(
    "name", ["effective_spreads", "notional_bars", "range_bars", "running_vwap"]
)
def test_results_are_unchanged_when_block_partitions_exceed_session_default(
    spark, tiny_limits, task_rows, steady_tables, name
):
    result_df = get_builtin_queries()[name](spark, steady_tables)
    rows = result_df.collect()
    final_plan = get_physical_plan(result_df).partition("\n+- == Initial Plan")[0]
    assert (
        max(
            map(
                int,
                re.findall(r"hashpartitioning\([^)]*_block#\d+, (\d+)\)", final_plan),
            )
        )
        > 4
    )
    spark.conf.unset(TASK_ROWS_CONF)
    assert_same_rows(rows, get_builtin_queries()[name](spark, steady_tables).collect())


def test_side_prediction_balances_hot_pair_across_tasks(spark, task_rows):
    # Synthetic trades.
    trades = [
        Tick(
            trade_id=n,
            price=100.0 + n % 5,
            timestamp=NEW_YEAR_MICROS + n,
            is_buyer_maker=n % 3 == 0,
        )
        for n in range(-100, 1_000)
    ]
    predictions_df = predict_sides(make_df(spark, trades), dt.date(2025, 1, 1))
    assert get_max_partition_rows(predictions_df) <= 3 * task_rows
    spark.conf.unset(TASK_ROWS_CONF)
    assert_same_rows(
        predictions_df,
        predict_sides(make_df(spark, trades), dt.date(2025, 1, 1)).collect(),
    )


def test_id_bitmaps_reduce_sample_row_count_by_over_50x(spark):
    ticks_df = read_input_table(spark, get_sample_tables_path("sf0.1"), "trade_ticks")
    assert build_id_bitmaps(ticks_df, ["pair"]).count() < ticks_df.count() / 50


def test_task_retry_after_partial_write_creates_no_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            if (
                TaskContext.get().attemptNumber() == 0
                and batch["id"][0].as_py() % 100_000 >= 80_000
            ):
                raise OSError("lost")
            yield pa.record_batch({"value": batch["id"]})

    values_df = spark.range(0, 200_000, 1, 2).mapInArrow(
        fail_first_attempt, "value bigint"
    )
    assert write_packed(values_df, tmp_path) == 200_000
    written_df = read_sequence(spark, tmp_path)
    assert written_df.agg(
        F.count("*"), count_if(col("pos") == col("value"))
    ).first() == (200_000, 200_000)
