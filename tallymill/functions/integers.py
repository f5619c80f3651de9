"""Column expressions for integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, when, xxhash64

UINT32_MAX = 2**32 - 1
EXACT_DECIMAL_TYPE = "decimal(38,0)"


def random_uint32(position: Column | str, seed: int) -> Column:
    """Return a uniformly distributed uint32 determined only by the seed and position."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), position), 32)


def uint32_rejection_reason(value: Column) -> Column:
    """Return the reason a value is not a valid uint32, or null if it is valid."""
    return (
        when(value.isNull(), "null")
        .when(value < 0, "negative")
        .when(value > UINT32_MAX, "too large")
    )


def exact_sum(value: Column) -> Column:
    """Return the exact sum of 64-bit integers as a decimal, or null if there are none.

    Each of the eight bytes is summed in its own 64-bit accumulator, which handles 2**55 rows
    without overflow. This is about three times as fast as summing decimals.
    """
    value = value.cast("long")
    result = F.sum(shiftright(value, 56)).cast(EXACT_DECIMAL_TYPE)
    for shift in range(48, -1, -8):
        result = result * 256 + F.sum(shiftright(value, shift).bitwiseAND(255))
    return result
