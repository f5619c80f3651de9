"""Exponential moving averages (EMAs) over each pair's full candle history.

An EMA is seeded with the first value and then moves a fixed fraction towards each new value.
Within a segment of candles (the ``stretch`` column), the recurrence is a running sum with growing
weights. State is carried across segments, so history is not truncated. Empty buckets cause no decay.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    max_by,
    min_by,
    row_number,
    struct,
)

from tallymill.functions.times import (
    bucket_index,
    to_epoch_micros,
    parse_interval_micros,
)
from tallymill.runtime import materialize

# Upper bound on the weights within a segment, well below floating-point overflow.
_MAX_WEIGHT = 1e100


class EmaSpec(NamedTuple):
    """An EMA's input column and smoothing factor (the latest value's weight, strictly between 0 and 1)."""

    column: str
    weight: float

    def left_after(self, steps_col: str) -> Column:
        """Return the decay factor after the number of steps in ``steps_col``."""
        return (1 - self.weight) ** col(steps_col)


def with_emas(candles: DataFrame, interval: str, **specs: EmaSpec) -> DataFrame:
    """Add one EMA column per spec. The input must have one row per ``pair`` and bucket (``timestamp``)."""
    decay_horizons = [
        int(math.log(_MAX_WEIGHT) / -math.log1p(-spec.weight))
        for spec in specs.values()
    ]
    segment_length = min(decay_horizons)
    lookback = min(decay_horizons) + max(decay_horizons)
    bucket = bucket_index(to_epoch_micros("timestamp"), parse_interval_micros(interval))
    segmented = candles.withColumn("stretch", bucket_index(bucket, segment_length))
    local_emas = materialize(_compute_local_emas(segmented, specs))
    ema_columns = {
        name: col(name) + col(f"start_{name}") * spec.left_after("step")
        for name, spec in specs.items()
    }
    joined = local_emas.join(
        _compute_initial_emas(local_emas, specs, lookback), ["pair", "stretch"]
    )
    return joined.withColumns(ema_columns).select(*candles.columns, *specs)


def _compute_local_emas(candles: DataFrame, specs: dict[str, EmaSpec]) -> DataFrame:
    """Compute each segment's EMAs from an initial value of zero. ``step`` numbers its candles from 1."""
    segment_window = Window.partitionBy("pair", "stretch").orderBy("timestamp")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_local_ema(spec: EmaSpec) -> Column:
        decay = spec.left_after("step")
        return decay * F.sum(spec.weight * col(spec.column) / decay).over(
            running_window
        )

    numbered = candles.withColumn("step", row_number().over(segment_window))
    return numbered.withColumns(
        {name: compute_local_ema(spec) for name, spec in specs.items()}
    )


def _compute_initial_emas(
    local_emas: DataFrame, specs: dict[str, EmaSpec], lookback: int
) -> DataFrame:
    """Compute each segment's initial EMAs by folding over one summary row per preceding segment.

    Values more than ``lookback`` steps back have negligible weight, so the fold is limited to that range.
    """
    segments = local_emas.groupBy("pair", "stretch").agg(
        F.max("step").alias("steps"),
        *(
            min_by(spec.column, "step").alias(f"first_{name}")
            for name, spec in specs.items()
        ),
        *(max_by(name, "step").alias(name) for name in specs),
    )
    pair_window = Window.partitionBy("pair").orderBy("stretch")
    segments = segments.withColumn("passed", F.sum("steps").over(pair_window))
    trailing_window = (
        Window.partitionBy("pair").orderBy("passed").rangeBetween(-lookback, -1)
    )

    def compute_initial_ema(name: str, spec: EmaSpec) -> Column:
        update = struct(
            spec.left_after("steps").alias("kept"), col(name).alias("added")
        )
        prior_updates = collect_list(update).over(trailing_window)
        first_value = first(f"first_{name}").over(pair_window)
        return aggregate(
            prior_updates, first_value, lambda acc, x: acc * x["kept"] + x["added"]
        )

    initial_emas = (
        compute_initial_ema(name, spec).alias(f"start_{name}")
        for name, spec in specs.items()
    )
    return segments.select("pair", "stretch", *initial_emas)
