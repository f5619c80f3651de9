"""Join helpers that broadcast based on measured size and handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallymill.runtime import BROADCAST_BYTES_CONF, materialize, get_setting

# Fixed size per row and per field in a broadcast hash table, excluding string and array contents.
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. This scans it, so it should be cheap to read twice."""
    byte_count = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    return byte_count <= get_setting(df.sparkSession, BROADCAST_BYTES_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``fits_broadcast``, to avoid shuffling the other side."""
    return broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_with_skew_handling(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` with a skew-aware ``inner`` or ``left`` join.

    ``lookup`` has one row per key, and its ``weight_col`` holds the key's approximate row
    count in ``df``. The whole lookup is broadcast if its estimated size fits the broadcast limit.
    Otherwise only the hot keys are broadcast, as many as the limit allows, and the remaining
    rows, which have no hot keys, use a shuffle join.
    """
    lookup = materialize(lookup)
    limit = get_setting(df.sparkSession, BROADCAST_BYTES_CONF)
    row_bytes = _estimate_row_bytes(lookup)
    total_bytes, total_weight = lookup.agg(F.sum(row_bytes), F.sum(weight_col)).first()
    if (total_bytes or 0) <= limit:
        return join_null_safe(df, broadcast(lookup), keys, how)

    # Each key's byte budget is proportional to its weight, so the total stays within the limit.
    hot_lookup = lookup.filter(
        row_bytes <= col(weight_col) * (limit / (total_weight or 1))
    )
    hot_rows = join_null_safe(df, broadcast(hot_lookup), keys)
    cold_rows = join_null_safe(
        df, broadcast(hot_lookup.select(*keys)), keys, "left_anti"
    )
    return hot_rows.unionByName(join_null_safe(cold_rows, lookup, keys, how))


def _estimate_row_bytes(df: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_sizes, lit(_ROW_OVERHEAD_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    fixed_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return fixed_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            lit(0),
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(array_bytes, fixed_bytes)
    return fixed_bytes
