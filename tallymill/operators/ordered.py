"""Skew-tolerant window functions over ordered groups of any size.

A standard window sends a whole group to one task. This module measures the groups first and
splits oversized ones into *blocks* of consecutive rows. Block boundaries are sampled, so blocks
are similar in size regardless of the data distribution. Rows are shuffled once, by group and
block, and windows run within each block. The carry-over from preceding blocks is computed from
one summary row per block. Sampling only affects the boundaries; the results match those of a
standard window. Larger inputs are shuffled into more partitions rather than larger ones.

    split_skewed_groups(ticks, ["pair"], ["timestamp", "trade_id"]).with_running(peak=running_max(price)).rows
"""

import itertools
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.joins import join_null_safe
from tallymill.runtime import (
    BLOCK_ROWS_CONF,
    TASK_ROWS_CONF,
    get_parallelism,
    materialize,
    get_setting,
    repartition_by_keys,
    task_count,
)

BLOCK_COL = "_block"
# The number of identical input rows that a row represents.
COPIES_COL = "_copies"

# Block size grows with the input to cap the boundary count at roughly this value. That bounds
# the size of the sample and of the broadcast tables, which have one row per boundary.
_MAX_BOUNDARIES = 250_000
_SAMPLES_PER_BLOCK = 16
# Small inputs are still spread across this many tasks, in blocks of at least this many rows.
_MIN_TASKS = 8
_MIN_BLOCK_ROWS = 8_192
_BLOCKS_PER_TASK = 8
# Rows are counted per hash bucket of the group key, which gives an upper bound on group size.
_NUM_HASH_BUCKETS = 4_096


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group, up to and including the current row and its ties."""

    value: Column
    # The window function that accumulates values.
    accumulate: Callable[[Column], Column]
    # The equivalent aggregate over a whole block, given the values and their sort keys.
    summarize: Callable[[Column, Column], Column]
    # Merges the carry-over from preceding blocks with the result within the block; either may be null.
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def running_sum(value: Column, backward: bool = False) -> RunningAggregate:
    """Build a cumulative sum from the group's start, or ``backward`` from its end. Nulls count as 0."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda carry, current: coalesce(carry, lit(0))
        + coalesce(current, lit(0)),
        backward=backward,
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum."""
    return RunningAggregate(
        value,
        accumulate=F.max,
        summarize=lambda values, _: F.max(values),
        combine=greatest,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        accumulate=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=lambda carry, current: coalesce(current, carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows with a ``BLOCK_COL`` ID that increases in each group's sort order. All steps share one shuffle."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    # The last row before each boundary, tagged with the next block's ID. None if no group was split.
    cuts: DataFrame | None = None
    cut_count: int = 0
    # Whether any single sort key had too many rows for one block.
    crowded: bool = False
    # Whether most rows belong to unsplit groups.
    mostly_whole: bool = False
    # Partition count for the pending shuffle. None if already shuffled, or to use the session default.
    tasks: int | None = None

    @property
    def block_key(self) -> list[str]:
        """The shuffle key columns."""
        return [*self.by, BLOCK_COL] if self.cut_count else list(self.by)

    def where(self, condition: Column) -> Self:
        """Filter rows by a condition on their own columns."""
        return replace(self, rows=self.rows.filter(condition))

    def with_previous(self, **columns: str) -> Self:
        """Add the previous row's input columns under new names.

        Each boundary row is temporarily copied into the next block to supply the lag for its first row.
        """
        rows = (
            self.rows.unionByName(self.cuts, allowMissingColumns=True)
            if self.cut_count
            else self.rows
        )
        window = _build_window(self.block_key, self.order)
        lag_cols = {name: lag(column).over(window) for name, column in columns.items()}
        lagged = self._shuffled(rows).withColumns(lag_cols)
        is_boundary_copy = isnull(COPIES_COL)
        return replace(self, rows=lagged.filter(~is_boundary_copy), tasks=None)

    def without_copies(self, *tiebreakers: str) -> Self:
        """Deduplicate each group on the order columns, which must be non-null, and ``tiebreakers``."""
        key = [*self.order, *tiebreakers]
        window = _build_window(self.block_key, key)
        is_duplicate = reduce(
            operator.and_,
            (col(name).eqNullSafe(lag(name).over(window)) for name in key),
        )
        flagged = self._shuffled(self.rows).withColumn("_is_copy", is_duplicate)
        return replace(
            self, rows=flagged.filter(~col("_is_copy")).drop("_is_copy"), tasks=None
        )

    def with_running(self, **columns: RunningAggregate) -> Self:
        """Add one column for each running aggregate."""
        values = self.rows.withColumns(
            {name: agg.value for name, agg in columns.items()}
        )
        within_block = {
            name: agg.accumulate(col(name)).over(
                _build_window(self.block_key, self.order, agg.backward)
            )
            for name, agg in columns.items()
        }
        rows = self._shuffled(values).withColumns(within_block)
        carry_over = dict.fromkeys(columns, lit(None))
        if self.cut_count:
            block_carry_over = _broadcast_if_few_boundaries(
                self._inheritance(values, columns), self.cut_count
            )
            rows = join_null_safe(rows, block_carry_over, self.block_key, "left")
            carry_over = {name: col(f"_inherited_{name}") for name in columns}
        combined = {
            name: agg.combine(carry_over[name], col(name))
            for name, agg in columns.items()
        }
        return replace(
            self, rows=rows.withColumns(combined).select(values.columns), tasks=None
        )

    def before_last_block(self, rows: DataFrame) -> DataFrame:
        """Exclude each group's last block from ``rows``, which must use these groups' block IDs."""
        non_final_blocks = self.cuts.select(
            *self.by, (col(BLOCK_COL) - 1).alias(BLOCK_COL)
        )
        return join_null_safe(
            rows,
            _broadcast_if_few_boundaries(non_final_blocks, self.cut_count),
            self.block_key,
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        return (
            repartition_by_keys(rows, self.block_key, self.tasks)
            if self.tasks
            else rows
        )

    def _inheritance(
        self, values: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the aggregate values carried over into each block of a split group."""
        if self.mostly_whole:
            # Spark pushes this semi join below the shuffle, which is cheaper than rereading the full shuffle output.
            split_keys = _broadcast_if_few_boundaries(
                self.cuts.select(*self.by), self.cut_count
            )
            values = join_null_safe(values, split_keys, self.by, "left_semi")
        sort_key = struct(*self.order)
        blocks = values.dropna("all", subset=list(columns)).groupBy(self.block_key)
        summaries = blocks.agg(
            *(
                agg.summarize(col(name), sort_key).alias(name)
                for name, agg in columns.items()
            )
        )

        def build_carry_over(name: str, agg: RunningAggregate) -> Column:
            preceding = _build_window(self.by, [BLOCK_COL], agg.backward).rangeBetween(
                Window.unboundedPreceding, -1
            )
            return agg.accumulate(col(name)).over(preceding).alias(f"_inherited_{name}")

        # A block with no non-null values has no summary row, but still needs its carry-over.
        adjacent_block_ids = explode(array(col(BLOCK_COL) - 1, BLOCK_COL)).alias(
            BLOCK_COL
        )
        target_blocks = self.cuts.select(
            *self.by, adjacent_block_ids, lit(True).alias("_is_heir")
        ).distinct()
        carry_over = summaries.unionByName(
            target_blocks, allowMissingColumns=True
        ).select(
            *target_blocks.columns,
            *itertools.starmap(build_carry_over, columns.items()),
        )
        return carry_over.filter("_is_heir").drop("_is_heir")


def split_skewed_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Split the oversized groups of ``rows`` into blocks.

    This takes up to two passes, so ``rows`` should be a plain scan or materialized. Rows with the
    same ``order`` key stay together. If they exceed the block size, the result is marked ``crowded``
    and duplicates among them are first collapsed into one row, with their count in ``COPIES_COL``.
    """
    row_count, block_rows = _plan_block_size(rows, by)
    num_tasks = task_count(rows.sparkSession, row_count)
    unsplit = OrderedGroups(
        rows.withColumns({COPIES_COL: lit(1), BLOCK_COL: lit(0)}),
        by,
        order,
        tasks=num_tasks,
    )
    if block_rows is None:
        return unsplit

    boundaries = materialize(_sample_boundaries(rows, by, order, block_rows))
    boundary_count, max_block_id, has_hot_key = boundaries.agg(
        count("*"), F.max(BLOCK_COL), bool_or("_crowded")
    ).first()
    if not boundary_count:
        return unsplit

    boundary_keys = boundaries.groupBy(*by).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )
    joined = join_null_safe(
        unsplit.rows,
        _broadcast_if_few_boundaries(boundary_keys, boundary_count),
        by,
        "left",
    )
    assigned = _assign_block_ids(joined, order, max_block_id)
    if has_hot_key:
        deduplicated = (
            assigned.filter("_at_cut")
            .groupBy(*rows.columns, BLOCK_COL)
            .agg(count("*").alias(COPIES_COL))
        )
        assigned = assigned.filter("not _at_cut").unionByName(
            deduplicated, allowMissingColumns=True
        )
    return replace(
        unsplit,
        rows=assigned.drop("_at_cut"),
        cuts=boundaries.drop("_crowded"),
        cut_count=boundary_count,
        crowded=has_hot_key,
        mostly_whole=2 * boundary_count * block_rows < row_count,
    )


def get_max_unsplit_group_rows(spark: SparkSession, row_count: int) -> int:
    """Return the largest group size that can use a standard window in an input of ``row_count`` rows."""
    rows_per_task = row_count // max(get_parallelism(spark), _MIN_TASKS)
    return min(get_setting(spark, BLOCK_ROWS_CONF), max(rows_per_task, _MIN_BLOCK_ROWS))


def with_global_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows with global running totals of integer ``amounts``, along with the grand totals.

    ``order`` must be unique. Range partitions serve as blocks, and one row per partition is collected.
    """
    partitioned = (
        rows.withColumns(amounts)
        .repartitionByRange(*order)
        .withColumn(BLOCK_COL, spark_partition_id())
    )
    partitioned = materialize(partitioned)
    summaries = (
        partitioned.groupBy(BLOCK_COL)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .collect()
    )
    blocks = range(max((summary[BLOCK_COL] + 1 for summary in summaries), default=0))
    window = (
        Window.partitionBy(BLOCK_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, grand_totals = {}, {}
    for name in amounts:
        block_totals = {summary[BLOCK_COL]: summary[name] for summary in summaries}
        offsets = list(
            itertools.accumulate(
                (block_totals.get(block, 0) for block in blocks), initial=0
            )
        )
        running_totals[name] = lit(np.array(offsets, np.int64))[col(BLOCK_COL)] + F.sum(
            name
        ).over(window)
        grand_totals[name] = offsets[-1]
    return partitioned.withColumns(running_totals).drop(BLOCK_COL), grand_totals


def _build_window(
    partition_cols: Sequence[str], order: Sequence[str], backward: bool = False
) -> WindowSpec:
    direction = desc if backward else asc
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order))


def _broadcast_if_few_boundaries(df: DataFrame, boundary_count: int) -> DataFrame:
    """Broadcast a table with one or two entries per boundary, unless sampling produced far more than planned."""
    return broadcast(df) if boundary_count <= 2 * _MAX_BOUNDARIES else df


def _plan_block_size(rows: DataFrame, by: Sequence[str]) -> tuple[int, int | None]:
    """Return the row count and the target block size, which is None if every group fits in one task."""
    bucket_counts = rows.groupBy(pmod(xxhash64(*by), lit(_NUM_HASH_BUCKETS))).count()
    row_count, max_bucket_rows = bucket_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    spark = rows.sparkSession
    task_rows = get_setting(spark, TASK_ROWS_CONF)
    if not row_count or max_bucket_rows <= min(
        get_max_unsplit_group_rows(spark, row_count), task_rows
    ):
        return row_count or 0, None
    # Blocks are hash-partitioned, so the load is only balanced if each task gets several.
    target_rows = min(
        get_max_unsplit_group_rows(spark, row_count // _BLOCKS_PER_TASK),
        task_rows // _BLOCKS_PER_TASK,
    )
    return row_count, max(target_rows, math.ceil(row_count / _MAX_BOUNDARIES))


def _sample_boundaries(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    """Select evenly spaced rows from a sample, one per sort key. Repeated keys are flagged ``_crowded``."""
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    window = _build_window(by, order)
    sample = rows.sample(stride / block_rows, seed=0).withColumn(
        BLOCK_COL, row_number().over(window)
    )
    sort_key = struct(*order)
    candidates = sample.filter(col(BLOCK_COL) % stride == 0).withColumns(
        {
            "_repeated": sort_key.eqNullSafe(lag(sort_key).over(window)),
            "_crowded": sort_key.eqNullSafe(lead(sort_key).over(window)),
        }
    )
    boundaries = candidates.filter(~col("_repeated")).drop("_repeated")
    return boundaries.withColumn(BLOCK_COL, row_number().over(window))


def _assign_block_ids(
    rows: DataFrame, order: Sequence[str], max_block_id: int
) -> DataFrame:
    """Count the boundaries before each row, using a binary search with one projection per step."""
    rows = rows.withColumns({BLOCK_COL: lit(0), "_position": struct(*order)})
    for level in reversed(range(max_block_id.bit_length())):
        candidate_id = col(BLOCK_COL) + (1 << level)
        is_after_boundary = get("_cuts", candidate_id - 1) < col("_position")
        rows = rows.withColumn(
            BLOCK_COL, when(is_after_boundary, candidate_id).otherwise(col(BLOCK_COL))
        )
    is_at_boundary = get("_cuts", col(BLOCK_COL)).eqNullSafe(col("_position"))
    # The generator acts as an optimizer barrier: it stops Spark from inlining the search steps into
    # downstream filters and join keys, where the expression would triple in size with every level.
    block_cols = inline(array(struct(BLOCK_COL, is_at_boundary.alias("_at_cut"))))
    return rows.select(*rows.drop(BLOCK_COL, "_cuts", "_position").columns, block_cols)
