"""Minimum covariance determinant (MCD) estimation for many groups of vectors, without sampling.

Vectors are packed into blocks of bounded size. Each concentration step (C-step) computes partial
moments locally for every block and aggregates them by group. A single-block group needs no
aggregation, so it runs the same steps in memory within one task.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    median,
    monotonically_increasing_id,
    pmod,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tallymill.llm.kernels.concentration import Concentration, Estimate
from tallymill.operators.joins import join_with_skew_handling, broadcast_if_small
from tallymill.operators.ranking import get_top_k_per_group
from tallymill.runtime import get_parallelism, materialize

BLOCK_ROWS = 4_096

# A search stops when a step reduces the log determinant by less than the tolerance, or when it reaches
# the iteration limit. Every step produces a valid estimate.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 30
# Vectors are quantized to a power-of-two grid. This makes sums exact in any order and leaves
# few distinct values for the median computation.
_GRID_SIZE = 1_024
_SEARCHES_PER_TASK = 1_000
_ESTIMATES_SCHEMA = "group string, start long, center array<double>, whitening array<double>, log_determinant double"


def fit_robust_estimates(
    points: DataFrame,
    min_spreads: Sequence[float],
    support_fraction: float = 0.75,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``center``, row-major ``whitening`` matrix, ``log_determinant`` and ``size`` of each ``group``.

    ``points`` must be materialized, with non-null ``group`` and ``vector`` columns. Each estimate is
    fitted to the most concentrated ``support_fraction`` of its group found by two searches, so even
    extreme outliers outside that subset cannot shift it. The result does not depend on ``block_rows``.
    """
    if not 0.5 <= support_fraction <= 1 or min(min_spreads) <= 0:
        raise ValueError(
            "The support must be from 0.5 to 1, and every least spread above 0"
        )
    terms = Concentration.of(support_fraction, min_spreads)
    quantized = transform(
        "vector", lambda value: rint(value * _GRID_SIZE) / _GRID_SIZE
    ).alias("vector")
    points = points.select(
        "group", quantized, monotonically_increasing_id().alias("row")
    )
    medians = array(
        *(median(col("vector")[index]) for index in range(len(min_spreads)))
    )
    groups = materialize(
        points.groupBy("group").agg(count("*").alias("size"), medians.alias("medians"))
    )

    block_id = pmod(xxhash64("row"), ceil(col("size") / block_rows))
    by_block = join_with_skew_handling(points, groups, ["group"], "size").groupBy(
        *groups.columns, block_id.alias("block")
    )
    blocks = materialize(by_block.agg(flatten(collect_list("vector")).alias("vectors")))

    is_single_block = col("size") <= block_rows
    estimates = blocks.filter(is_single_block).mapInArrow(
        partial(_search_in_memory, terms=terms), _ESTIMATES_SCHEMA
    )
    for completed in _search_distributed(
        blocks.filter(~is_single_block), groups.filter(~is_single_block), terms
    ):
        estimates = estimates.unionByName(completed)
    best_estimates = get_top_k_per_group(
        estimates, ["group"], ["log_determinant", "start"], 1
    )
    return best_estimates.join(groups, "group").select(
        "group", "center", "whitening", "log_determinant", "size"
    )


def mahalanobis(vector_column: str, dimensions: int) -> Column:
    """Compute the Mahalanobis distance of a vector column from the estimate in the same row."""
    deviations = [
        f"({vector_column}[{index}] - center[{index}])" for index in range(dimensions)
    ]
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + index}] * {deviations[index]}"
            for index in range(row + 1)
        )
        for row in range(dimensions)
    )
    return sqrt(expr(" + ".join(f"pow({value}, 2)" for value in whitened)))


def _search_distributed(
    blocks: DataFrame, groups: DataFrame, terms: Concentration
) -> Iterator[DataFrame]:
    """Run one C-step per iteration for all active searches, yielding estimates as searches finish."""
    group_count = groups.count()
    if not group_count:
        return
    num_tasks = max(
        get_parallelism(groups.sparkSession), group_count // _SEARCHES_PER_TASK
    )
    searches = materialize(
        groups.coalesce(num_tasks).mapInArrow(
            partial(_initialize_estimates, terms=terms), _ESTIMATES_SCHEMA
        )
    )
    moment_count = len(np.triu_indices(len(terms.least_spreads) + 1)[0])
    moment_sums = expr(
        f"array({', '.join(f'sum(moments[{index}])' for index in range(moment_count))})"
    )
    search_keys = ["group", "start", "previous"]
    for steps_left in reversed(range(_MAX_ITERATIONS)):
        with_estimates = blocks.select("group", "vectors").join(
            broadcast_if_small(searches), "group"
        )
        partial_moments = with_estimates.coalesce(4 * num_tasks).mapInArrow(
            partial(_compute_shell_moments, terms=terms),
            "group string, start long, previous double, shell int, moments array<double>",
        )
        shells = (
            partial_moments.groupBy(*search_keys, "shell")
            .agg(moment_sums.alias("moments"))
            .coalesce(num_tasks)
        )
        sorted_shells = sort_array(collect_list(struct("shell", "moments")))
        merged = (
            shells.groupBy(*search_keys)
            .agg(sorted_shells["moments"].alias("moments"))
            .coalesce(num_tasks)
        )
        updated = materialize(
            merged.mapInArrow(
                partial(_update_estimates, terms=terms),
                f"{_ESTIMATES_SCHEMA}, gain double",
            )
        )
        should_continue = (col("gain") >= _CONVERGENCE_TOLERANCE) & lit(steps_left > 0)
        yield updated.filter(~should_continue).drop("gain")
        searches = updated.filter(should_continue).drop("gain")
        if searches.isEmpty():
            return


def _search_in_memory(
    batches: Iterator[pa.RecordBatch], terms: Concentration
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        points, records = _to_point_matrix(row, terms), []
        for estimate in terms.starts(_to_numpy(row["medians"])):
            for _ in range(_MAX_ITERATIONS):
                previous = estimate
                estimate = terms.step(terms.tally(points, estimate)[1])
                if (
                    previous.log_determinant - estimate.log_determinant
                    < _CONVERGENCE_TOLERANCE
                ):
                    break
            records.append(_to_estimate_record(row, len(records), estimate))
        yield pa.RecordBatch.from_pylist(records)


def _initialize_estimates(
    batches: Iterator[pa.RecordBatch], terms: Concentration
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        initial_estimates = enumerate(terms.starts(_to_numpy(row["medians"])))
        yield pa.RecordBatch.from_pylist(
            [
                _to_estimate_record(row, index, estimate)
                for index, estimate in initial_estimates
            ]
        )


def _compute_shell_moments(
    batches: Iterator[pa.RecordBatch], terms: Concentration
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        center = _to_numpy(row["center"])
        estimate = Estimate(
            center, _to_numpy(row["whitening"]).reshape(len(center), -1)
        )
        shells, moments = terms.tally(_to_point_matrix(row, terms), estimate)
        key_columns = [
            pa.repeat(row[name], len(shells))
            for name in ("group", "start", "log_determinant")
        ]
        columns = [*key_columns, shells, pa.array(list(moments))]
        yield pa.record_batch(
            columns, ["group", "start", "previous", "shell", "moments"]
        )


def _update_estimates(
    batches: Iterator[pa.RecordBatch], terms: Concentration
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        estimate = terms.step(np.array(row["moments"].as_py()))
        gain = row["previous"].as_py() - estimate.log_determinant
        yield pa.RecordBatch.from_pylist(
            [_to_estimate_record(row, row["start"].as_py(), estimate) | {"gain": gain}]
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy()


def _to_point_matrix(row: pa.StructScalar, terms: Concentration) -> np.ndarray:
    return _to_numpy(row["vectors"]).reshape(-1, len(terms.least_spreads))


def _to_estimate_record(
    row: pa.StructScalar, start_index: int, estimate: Estimate
) -> dict:
    flattened = estimate._replace(whitening=estimate.whitening.ravel())
    return {"group": row["group"].as_py(), "start": start_index, **flattened._asdict()}
