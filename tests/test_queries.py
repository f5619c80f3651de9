"""Check each built-in query that has reference SQL against DuckDB's result for that SQL."""

import inspect
import re

import pytest

from tallymill.plans import candles
from tallymill.plans.catalog import get_builtin_queries
from tallymill.runtime import BLOCK_ROWS_CONF
from tests.samples import NEW_YEAR_MICROS, Tick, write_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    get_sample_tables_path,
)

# These queries use a different code path when a group is too large for a single task.
ORDERED_QUERIES = [
    "effective_spreads",
    "max_drawdown",
    "notional_bars",
    "running_vwap",
    "taker_orders",
    "tick_quality_audit",
    "time_weighted_prices",
    "trade_count_bars",
    "trade_id_gaps",
    "trade_markouts",
]


def candles_without_draw(spark, folder):
    return candles.build_candles(spark, folder).drop("random")


QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_builtin_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {"build_candles": (candles_without_draw, candles.MINUTE_CANDLES_SQL)}


def assert_query_matches_sql(spark, name, folder):
    query, sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql, folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    assert_query_matches_sql(spark, name, get_sample_tables_path("sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_all_keys_hot(
    spark, tiny_limits, awkward_tables, name
):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_on_edge_cases_without_hot_keys(spark, awkward_tables, name):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_on_hot_keys_without_heavy_duplication(
    spark, tiny_limits, steady_tables, name
):
    spark.conf.set(BLOCK_ROWS_CONF, 16)
    assert_query_matches_sql(spark, name, steady_tables)


@pytest.fixture(scope="module")
def frantic_tables(tmp_path_factory):
    """Write synthetic ticks within a single minute, one of them heavily duplicated, and return the directory."""
    ticks = [
        Tick(trade_id=n, price=100 + n % 11 / 4, timestamp=NEW_YEAR_MICROS + n // 2)
        for n in range(24_000)
    ]
    folder = tmp_path_factory.mktemp("frantic")
    write_tables(folder, {"trade_ticks": ticks + [ticks[99]] * 100})
    return str(folder)


@pytest.mark.parametrize("name", ["notional_bars", "running_vwap", "trade_markouts"])
def test_matches_sql_on_hot_key_with_thousands_of_blocks(
    spark, tiny_limits, frantic_tables, name
):
    assert_query_matches_sql(spark, name, frantic_tables)


@pytest.mark.parametrize("name", get_builtin_queries())
def test_handles_empty_tables(spark, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_tables)
    else:
        rows = collect_rows(get_builtin_queries()[name](spark, empty_tables))
        assert len(rows) <= 1 and not any(value for row in rows for value in row)
