"""Shared helpers for splitting texts into words, running Arrow kernels and joining results back to rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallymill.llm.kernels.lists import find_runs
from tallymill.operators.joins import broadcast_if_small, join_null_safe
from tallymill.runtime import MEBIBYTE, materialize, repartition_small_input

WORD = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 16 * MEBIBYTE
# Hot keys are split into salt buckets with a target size of at least _FEWEST_SHARE_ROWS rows. The size
# grows so that the data fills at most _MAX_SHARES buckets, which bounds the number of hot keys.
_FEWEST_SHARE_ROWS = 256
_MAX_SHARES = 1 << 17


def split_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare a text for Arrow kernels by converting null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def prepare_arrow_batches(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition small inputs to use all cores.

    The batch size is a session-level config, and is only set here if it is not already configured.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    return repartition_small_input(docs)


def iter_slices(texts: pa.Array, target_bytes: int = MEBIBYTE) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, length in zip(
        *find_runs(np.cumsum(sizes, dtype=np.int64) // target_bytes)
    ):
        yield slice(start, start + length)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, target_bytes: int = MEBIBYTE
) -> Callable:
    """Build an Arrow UDF that calls ``kernel`` on slices of its input columns. The first must be a text column."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), target_bytes):
                yield kernel(*batch[row_slice].flatten())

    return lambda *columns: apply_kernel(struct(*columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in ``explode`` so that a downstream filter does not recompute it.
    """
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, explode(array(struct_column)))
    field_columns = {
        field: col(temp_column)[field]
        for field in with_struct.schema[temp_column].dataType.names
    }
    return with_struct.withColumns(field_columns).drop(temp_column)


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``, so ids may be null or duplicated."""
    content_hash = xxhash64(*columns, *map(isnull, columns))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``results`` on ``key``, adding its ``finding`` as ``output_column`` (null if unmatched).

    ``results`` must have one row per key and is read twice. It is broadcast if its measured size
    allows, which avoids shuffling the texts. Otherwise they are shuffled once.
    """
    key_column = unique_column_name(docs, "row_key")
    results = results.select(
        col("key").alias(key_column), col("finding").alias(output_column)
    )
    keyed_docs = docs.withColumn(key_column, key)
    return join_null_safe(
        keyed_docs, broadcast_if_small(results), [key_column], "left"
    ).drop(key_column)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table too large to broadcast, salting hot keys to handle skew.

    ``lookup_df`` must have one row per key and no null keys. Its ``count_column`` estimates how many
    rows of ``df`` have that key. Rows with a hot key are salted by their source partition id.
    """
    lookup_df = materialize(lookup_df)
    rows_per_salt = max(
        (lookup_df.agg(F.sum(count_column)).first()[0] or 0) / _MAX_SHARES,
        _FEWEST_SHARE_ROWS,
    )
    num_salts = ceil(col(count_column) / rows_per_salt).cast("int")
    hot_keys = broadcast(
        lookup_df.filter(num_salts > 1).select(join_key, num_salts.alias("salt"))
    )
    salt = coalesce(spark_partition_id() % col("salt"), lit(0))
    replicated = lookup_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        df.join(hot_keys, join_key, "left")
        .withColumn("salt", salt)
        .join(replicated, [join_key, "salt"], how)
        .drop("salt")
    )
