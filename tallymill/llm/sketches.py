"""Scaled MinHash (FracMinHash) text sketches, implemented as column expressions.

A sketch is the sorted set of shingle hashes in the lowest ``1 / scale`` of the hash range. All texts
use the same threshold, so a sketch grows with its text, the sketch of a union is the union of the
sketches, and containment of a short text in a very long one can be estimated.

A text with no hash below the threshold falls back to its minimum hash. This keeps short texts
distinguishable, and the rule is preserved under merging. Everything runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.texts import unique_column_name, split_words

SHINGLE_WORDS = 5
DEFAULT_SCALE = 8

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


def sketch(
    text: Column | str, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text as an array of longs.

    Case and whitespace differences are ignored. A text shorter than a shingle counts as one shingle,
    and a text that is null or has no words gives an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(F.slice(words, start, shingle_words)).bitwiseAND(
                _MAX_HASH
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return rescale(_evaluate_once(split_words(lower(text)), hash_shingles), scale)


def with_sketch(
    docs: DataFrame,
    text_column="text",
    sketch_column="sketch",
    scale=DEFAULT_SCALE,
    shingle_words=SHINGLE_WORDS,
) -> DataFrame:
    """Add the sketch of ``text_column`` as ``sketch_column``, replacing any existing column with that name."""
    return docs.withColumn(sketch_column, sketch(text_column, scale, shingle_words))


def rescale(hashes: Column, scale: int) -> Column:
    """Downsample hashes to a sketch. Rescaling a finer sketch is equivalent to sketching its text at ``scale``."""

    def downsample(values: Column) -> Column:
        sampled = sort_array(
            array_distinct(
                F.filter(values, lambda value: value <= _hash_threshold(scale))
            )
        )
        min_hash = array_min(values)
        return when(min_hash > _hash_threshold(scale), array(min_hash)).otherwise(
            sampled
        )

    return _evaluate_once(hashes, downsample)


def merge_sketches(
    left: Column | str, right: Column | str, scale: int = DEFAULT_SCALE
) -> Column:
    """Merge two sketches into the sketch of the union of their texts' shingles."""
    return rescale(concat(left, right), scale)


def merge_sketches_by_group(
    df: DataFrame,
    group_keys: Sequence[str],
    sketch_column: str = "sketch",
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Merge each group's sketches, returning one row per hash below the threshold since the result can be huge."""
    hash_column = unique_column_name(df.select(*group_keys), "hash")
    hashes = df.select(*group_keys, explode(sketch_column).alias(hash_column))
    return hashes.filter(col(hash_column) <= _hash_threshold(scale)).distinct()


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``.

    An empty query gives 1 if the reference is also empty, and 0 otherwise.
    """
    intersection_size = size(array_intersect(query, reference))
    return coalesce(
        try_divide(intersection_size, size(query)),
        (size(reference) == 0).cast("double"),
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty texts give 1."""
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def to_hex(hashes: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return lower(
        array_join(
            transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column | str) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hex_hashes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError(f"The scale must be at least 1, not {scale}")
    return _MAX_HASH // scale


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it inside a lambda."""
    return get(transform(array(value), lambda x: func(x)), 0)
