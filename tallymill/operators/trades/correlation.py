"""Return correlations between trading pairs.

The correlation matrix is computed in tiles. Each task receives two groups of return series over
a fixed-size chunk of hours and multiplies them as matrices. This bounds the task size in both
dimensions and avoids materializing a row per combination of two pairs and one hour.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.times import HOUR, bucket_index, to_epoch_micros
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_with_skew_handling
from tallymill.operators.trades.candles import candles
from tallymill.operators.trades.ticks import filter_priced_ticks
from tallymill.runtime import materialize

_PAIRS_PER_TILE = 64
_HOURS_PER_CHUNK = 2048
_ZERO_TOLERANCE = 1e-9
_SIDE_STATISTICS = {"sum": F.sum, "squares": F.sum, "least": F.min, "greatest": F.max}
_MOMENTS_SCHEMA = (
    "x string, y string, common_hours bigint, products double, "
    + ", ".join(f"{name}_{side} double" for side in "xy" for name in _SIDE_STATISTICS)
)


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute each pair's ``log_return`` for every ``hour`` index after its first, using 0 for hours without trades."""
    closing_hour = bucket_index(to_epoch_micros("timestamp"), HOUR)
    closes = candles(filter_priced_ticks(ticks), "1h").withColumn(
        "closing_hour", closing_hour
    )
    pair_window = Window.partitionBy("pair").orderBy("closing_hour")
    sparse_returns = closes.withColumns(
        {
            "first_hour": lag("closing_hour").over(pair_window) + 1,
            "move": log(col("close") / lag("close").over(pair_window)),
        }
    )
    hours = sparse_returns.withColumn(
        "hour", explode(sequence("first_hour", "closing_hour"))
    )
    log_return = when(col("hour") == col("closing_hour"), col("move")).otherwise(0.0)
    return hours.select("pair", "hour", log_return.alias("log_return"))


def compute_return_correlations(
    ticks: DataFrame, min_common_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for every two pairs sharing at least ``min_common_hours``.

    The correlation is null if either pair's returns are constant over those hours.
    """
    series = materialize(
        compute_hourly_returns(ticks)
        .groupBy("pair", bucket_index("hour", _HOURS_PER_CHUNK).alias("stretch"))
        .agg(
            F.min("hour").alias("first_hour"),
            sort_array(collect_list(struct("hour", "log_return")))["log_return"].alias(
                "returns"
            ),
        )
    )
    num_tiles = max(
        1,
        math.ceil(
            series.agg(approx_count_distinct("pair")).first()[0] / _PAIRS_PER_TILE
        ),
    )
    tiled_series = series.select(
        "*",
        pmod(xxhash64("pair"), lit(num_tiles)).alias("tile"),
        explode(sequence(lit(0), lit(num_tiles - 1))).alias("partner"),
    ).withColumns(
        {"tile_x": least("tile", "partner"), "tile_y": greatest("tile", "partner")}
    )
    moments = (
        tiled_series.groupBy("stretch", "tile_x", "tile_y")
        .applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
        .groupBy("x", "y")
        .agg(
            F.sum("common_hours").alias("common_hours"),
            F.sum("products").alias("products"),
            *(
                agg_func(f"{name}_{side}").alias(f"{name}_{side}")
                for side in "xy"
                for name, agg_func in _SIDE_STATISTICS.items()
            ),
        )
    )
    return moments.filter(col("common_hours") >= min_common_hours).select(
        least("x", "y").alias("pair_a"),
        greatest("x", "y").alias("pair_b"),
        "common_hours",
        _pearson().alias("correlation"),
    )


def find_correlated_groups(
    ticks: DataFrame, threshold: float = 0.5, min_common_hours: int = 24
) -> DataFrame:
    """Assign every pair to its connected component in the graph of correlations above ``threshold``.

    A group is identified by its lexicographically smallest pair; ``link_count`` is the pair's degree.
    """
    correlations = compute_return_correlations(ticks, min_common_hours).filter(
        col("correlation") > threshold
    )
    edges = materialize(
        correlations.select(col("pair_a").alias("a"), col("pair_b").alias("b"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("pair")).groupBy("pair").count()
    )
    components = connected_components(edges).select(col("node").alias("pair"), "root")
    members = (
        filter_priced_ticks(ticks)
        .select("pair")
        .distinct()
        .join(components, "pair", "left")
        .join(degrees, "pair", "left")
        .withColumn("root", coalesce("root", "pair"))
    )
    component_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    return join_with_skew_handling(
        members, component_sizes, ["root"], "size", "left"
    ).select(
        "pair",
        col("root").alias("group_pair"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("count", lit(0)).alias("link_count"),
    )


def _pearson() -> Column:
    def centered_norm(side: str) -> Column:
        sum_squares = col(f"squares_{side}") - col(f"sum_{side}") ** 2 / col(
            "common_hours"
        )
        return when(
            (col(f"least_{side}") < col(f"greatest_{side}")) & (sum_squares > 0),
            sqrt(sum_squares),
        )

    comoment = col("products") - col("sum_x") * col("sum_y") / col("common_hours")
    correlation = comoment / centered_norm("x") / centered_norm("y")
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return when(F.abs(correlation) < _ZERO_TOLERANCE, 0.0).otherwise(clamped)


def _compute_tile_moments(series: pd.DataFrame) -> pd.DataFrame:
    """Compute partial correlation statistics over the common hours of every two series from the two tiles."""
    starts = (series["first_hour"] - series["first_hour"].min()).to_numpy()
    ends = starts + series["returns"].map(len).to_numpy()
    returns = np.zeros((len(series), ends.max() + 1))
    valid_mask = np.zeros_like(returns)
    for row, values in enumerate(series["returns"]):
        returns[row, starts[row] : ends[row]] = values
        valid_mask[row, starts[row] : ends[row]] = 1

    pair_names = series["pair"].to_numpy()
    tiles = series["tile"].to_numpy()
    sort_keys = (
        pair_names if series["tile_x"].iat[0] == series["tile_y"].iat[0] else tiles
    )
    common_starts = np.maximum.outer(starts, starts)
    common_ends = np.minimum.outer(ends, ends)
    x, y = np.nonzero(
        np.less.outer(sort_keys, sort_keys) & (common_starts < common_ends)
    )

    # Entry (i, j) of each matrix describes series i over the hours that it shares with series j.
    bounds = np.stack([common_starts, common_ends], axis=2).reshape(len(series), -1)
    statistics = {
        "sum": returns @ valid_mask.T,
        "squares": returns**2 @ valid_mask.T,
        "least": np.stack(
            [np.minimum.reduceat(*args)[::2] for args in zip(returns, bounds)]
        ),
        "greatest": np.stack(
            [np.maximum.reduceat(*args)[::2] for args in zip(returns, bounds)]
        ),
    }
    return pd.DataFrame(
        {
            "x": pair_names[x],
            "y": pair_names[y],
            "common_hours": (common_ends - common_starts)[x, y],
            "products": (returns @ returns.T)[x, y],
            **{f"{name}_x": matrix[x, y] for name, matrix in statistics.items()},
            **{f"{name}_y": matrix[y, x] for name, matrix in statistics.items()},
        }
    )
