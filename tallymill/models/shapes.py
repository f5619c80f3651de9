"""Cluster candle shapes with k-means over points in the unit square.

Most k-means iterations only move the centroids roughly into place, so they run on a fixed-size
histogram and only the last few scan the full data. The algorithm is deterministic: it is
initialized from the four quadrants, and its cost never increases.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    lit,
    struct,
)

from tallymill.operators.trades.candles import candles
from tallymill.operators.trades.ticks import filter_priced_ticks
from tallymill.runtime import materialize

log = logging.getLogger(__name__)

_GRID_SIZE = 64
_MAX_ITERATIONS = 200
# K-means has converged when at most this fraction of the points would change cluster.
_CONVERGENCE_FRACTION = 0.01

Centres = list[list[float]]


class _IterationResult(NamedTuple):
    """The result of one k-means iteration."""

    means: Centres
    # The farthest point of each splittable cluster, in descending order of distance.
    outliers: Centres
    moved: int


def candle_shapes(ticks: DataFrame, interval: str, clusters: int = 6) -> DataFrame:
    """Normalize each candle's open and close between its low (0) and high (1), and cluster the results."""
    price_range = col("high") - col("low")
    levels = {
        f"{name}_level": (col(name) - col("low")) / price_range
        for name in ("open", "close")
    }
    shapes = (
        candles(filter_priced_ticks(ticks), interval)
        .filter(price_range > 0)
        .withColumns(levels)
    )
    return cluster_unit_square(
        shapes.select("pair", "timestamp", *levels), *levels, clusters
    )


def cluster_unit_square(points: DataFrame, x: str, y: str, k: int) -> DataFrame:
    """Add a ``cluster`` ID from 0 to ``k - 1``. No cluster is empty given at least ``k`` distinct points."""
    if k < 1:
        raise ValueError("There must be at least one cluster")
    points = materialize(points)
    cells = points.groupBy(floor(col(x) * _GRID_SIZE), floor(col(y) * _GRID_SIZE))
    histogram = np.array(sorted(cells.agg(avg(x), avg(y), count("*")).collect()))
    if not len(histogram):
        return points.withColumn("cluster", lit(0))

    coords = histogram[:, 2:4]
    weights = histogram[:, 4]
    prev_centres = None
    centres = _initialize_centres(coords, weights, k)
    for _ in range(_MAX_ITERATIONS):
        result = _assign_clusters(points, x, y, centres, prev_centres or centres)
        if prev_centres and result.moved <= _CONVERGENCE_FRACTION * weights.sum():
            break
        seeds = result.outliers[: k - len(result.means)]
        is_complete = len(result.means) == len(centres) and not seeds
        prev_centres = centres if is_complete else None
        centres = result.means + seeds
    else:
        log.warning("The clusters had not settled after %d passes", _MAX_ITERATIONS)
    return points.withColumn(
        "cluster", _find_nearest_centre(x, y, prev_centres or centres)["cluster"]
    )


def _find_nearest_centre(x: str, y: str, centres: Centres) -> Column:
    candidates = (
        struct(
            hypot(col(x) - cx, col(y) - cy).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (cx, cy) in enumerate(centres)
    )
    return array_min(array(*candidates))


def _assign_clusters(
    points: DataFrame, x: str, y: str, centres: Centres, prev_centres: Centres
) -> _IterationResult:
    assigned = points.withColumns(
        {
            "now": _find_nearest_centre(x, y, centres),
            "before": _find_nearest_centre(x, y, prev_centres),
        }
    )
    summaries = assigned.groupBy("now.cluster").agg(
        array(avg(x), avg(y)).alias("mean"),
        count_if(col("now.cluster") != col("before.cluster")).alias("moved"),
        ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y))).alias("divisible"),
        F.max(array("now.distance", x, y)).alias("farthest"),
    )
    clusters = sorted(summaries.collect())
    farthest = sorted(
        (cluster["farthest"] for cluster in clusters if cluster["divisible"]),
        reverse=True,
    )
    return _IterationResult(
        means=[cluster["mean"] for cluster in clusters],
        outliers=[point for _, *point in farthest],
        moved=sum(cluster["moved"] for cluster in clusters),
    )


def _initialize_centres(coords: np.ndarray, weights: np.ndarray, k: int) -> Centres:
    """Run weighted k-means, seeding missing centroids one at a time at the point with the highest cost."""
    labels = (coords >= 0.5) @ [1, 2] if k >= 4 else np.zeros(len(coords), int)
    for _ in range(_MAX_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [
                np.average(coords[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        distances = ((coords[:, None] - centres) ** 2).sum(axis=2)
        prev_labels, labels = labels, distances.argmin(axis=1)
        if len(centres) < min(k, len(coords)):
            labels[(weights * distances.min(axis=1)).argmax()] = len(centres)
        if np.array_equal(prev_labels, labels):
            break
    return centres.tolist()
