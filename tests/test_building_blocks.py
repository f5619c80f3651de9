"""Tests for running aggregates, joins, graph algorithms and clustering against simple reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, last, lit, when

from tallymill.models.shapes import cluster_unit_square
from tallymill.operators.graphs import connected_components, find_forest_roots
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.ordered import (
    BLOCK_COL,
    COPIES_COL,
    last_non_null,
    running_max,
    running_sum,
    split_skewed_groups,
    with_global_running_totals,
)
from tallymill.operators.trades.id_sets import (
    build_id_bitmaps,
    count_distinct_trades,
    exclude_seen_ticks,
)
from tallymill.operators.trades.ticks import without_copies
from tests.samples import Tick, make_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "cold"]
    rows = [
        (rng.choice(keys), n, rng.choice([None] * 9 + [rng.randrange(-9, 99)]))
        for n in range(900)
    ]
    return make_df(
        spark, [*rows, ("single", 0, None)], "key string, step int, value bigint"
    )


def test_running_aggregates_across_blocks_match_window_functions(series, tiny_limits):
    value_col = col("value")
    groups = split_skewed_groups(series, ["key"], ["step"])
    actual = groups.with_previous(before="step").with_running(
        total=running_sum(value_col),
        rest=running_sum(value_col, backward=True),
        peak=running_max(value_col),
        known=last_non_null(value_col),
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = series.withColumns(
        {
            "total": coalesce(F.sum(value_col).over(window), lit(0)),
            "rest": coalesce(
                F.sum(value_col).over(window.rowsBetween(0, Window.unboundedFollowing)),
                lit(0),
            ),
            "peak": F.max(value_col).over(window),
            "known": last(value_col, ignorenulls=True).over(window),
            "before": lag("step").over(window),
        }
    )
    assert groups.cut_count > 100
    assert_same_rows(actual.rows.select(expected_df.columns), collect_rows(expected_df))


@pytest.mark.parametrize("copies", [2, 500])
def test_counts_and_removes_any_number_of_duplicates(spark, tiny_limits, copies):
    df = make_df(
        spark,
        [("key", step) for step in [*range(100), *[41] * copies]],
        "key string, step int",
    )
    groups = split_skewed_groups(df, ["key"], ["step"])
    assert groups.crowded == (copies == 500)
    assert groups.rows.agg(F.sum(COPIES_COL)).first()[0] == 100 + copies
    assert groups.rows.groupBy(BLOCK_COL).count().filter("count > 12").isEmpty()
    numbered_df = groups.without_copies().with_running(number=running_sum(lit(1))).rows
    assert_same_rows(
        numbered_df.select("step", "number"), [(step, step + 1) for step in range(100)]
    )


def test_splits_only_skewed_groups_into_balanced_blocks_despite_tied_timestamps(spark):
    target_block_size = 65_536
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(30 * target_block_size).select(
        key_col.alias("key"), lit(5).alias("time"), "id"
    )
    block_sizes = (
        split_skewed_groups(df, ["key"], ["time", "id"])
        .rows.groupBy("key", BLOCK_COL)
        .count()
        .collect()
    )
    assert {row["key"] for row in block_sizes if row[BLOCK_COL]} == {-1}
    assert max(row["count"] for row in block_sizes) < 2 * target_block_size


def test_global_running_totals_span_partitions(spark):
    result_df, totals = with_global_running_totals(
        spark.range(300_000), [desc("id")], place=lit(1)
    )
    assert totals == {"place": 300_000}
    assert result_df.filter("place + id != 300000").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_preserves_rows_when_lookup_is_too_large_to_broadcast(
    spark, tiny_limits, how
):
    keys = [None] * 300 + list(range(60))
    key_counts = {key: keys.count(key) for key in keys if key != 7}
    joined_df = join_with_skew_handling(
        make_df(spark, [(key,) for key in keys], "key int"),
        make_df(spark, list(key_counts.items()), "key int, size bigint"),
        ["key"],
        "size",
        how,
    )
    assert_same_rows(
        joined_df,
        [
            (key, key_counts.get(key))
            for key in keys
            if how == "left" or key in key_counts
        ],
    )


def test_id_bitmaps_distinguish_adjacent_negative_and_boundary_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 1]
    ticks_df = make_df(
        spark, [Tick(pair, trade_id) for pair in "AB" for trade_id in ids * 2]
    )
    assert_same_rows(
        count_distinct_trades(ticks_df, ["pair"]), [("A", len(ids)), ("B", len(ids))]
    )
    seen_df = build_id_bitmaps(
        ticks_df.filter((col("pair") == "A") & col("trade_id").isin(ids[::2])), ["pair"]
    )
    expected = [("A", trade_id) for trade_id in ids[1::2]] + [
        ("B", trade_id) for trade_id in ids
    ]
    assert_same_rows(
        exclude_seen_ticks(ticks_df, seen_df.union(seen_df)).select("pair", "trade_id"),
        expected * 2,
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_duplicates_with_nulls_within_and_across_partitions(spark, partitions):
    trades = [
        Tick(pair, 7 * n, None if n % 3 else 1.0)
        for pair in "AB"
        for n in range(-2000, 2000)
    ]
    ticks_df = make_df(spark, trades * 3).repartition(partitions)
    deduplicated_df = without_copies(ticks_df, "price").select(
        "pair", "trade_id", "price"
    )
    assert_same_rows(deduplicated_df, [trade[:3] for trade in trades])


def test_finds_forest_roots_of_long_chain(spark):
    parents_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS parent")
    assert_same_rows(
        find_forest_roots(parents_df), [(node, 0) for node in range(1, 40)]
    )


def test_finds_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 110)),
        (500, 500),
        (100, 199),
    ]
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 100) for node in (*range(101, 110), 199)
    ]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert_same_rows(components_df.select("node", "root"), expected)


def run_clustering(spark, points):
    rows = np.array(
        collect_rows(
            cluster_unit_square(
                make_df(spark, points, "x double, y double"), "x", "y", 6
            )
        )
    )
    return rows[:, :2], rows[:, 2].astype(int)


def test_clustering_converges_with_lower_inertia_than_quadrant_baseline(spark):
    points, labels = run_clustering(
        spark, np.random.default_rng(3).beta(0.4, 0.6, (3000, 2)).tolist()
    )

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in range(assignments.max() + 1)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quadrants = (points >= 0.5) @ [1, 2]
    assert set(labels) == set(range(6))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert (
        np.choose(labels, compute_squared_distances(labels).T).sum()
        < np.choose(quadrants, compute_squared_distances(quadrants).T).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_near_duplicate_points_use_as_many_clusters_as_possible(spark, distinct):
    points, labels = run_clustering(
        spark, [(0.3 + 1e-7 * i, 0.1) for i in range(distinct)] * 3
    )
    assert set(labels) == set(range(min(distinct, 6)))
    assert len(set(zip(points[:, 0], labels))) == distinct
