"""Writers for packed integer files.

Each non-empty partition is written to one file, named by partition ID. A retried task
overwrites the same file, so retries create no duplicates. The new files replace the directory's
previous dataset only once all of them are complete.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.integers import UINT32_MAX
from tallymill.sources.files import create_directory, new_file
from tallymill.sources.packed import RECORD_DTYPE, RECORD_BYTES, task_count
from tallymill.sources.publishing import replacing

_VALUES_PER_DRAW = 65_536


def write_packed(values: DataFrame, folder: str, column: str = "value") -> int:
    """Replace the dataset in ``folder`` with a column's values and return the number written.

    A null or out-of-range value fails the job and leaves the previous dataset active.
    """
    with replacing(values.sparkSession, folder) as path:
        return write_packed_files(values, path, column)


def write_packed_files(values: DataFrame, path: str, column: str = "value") -> int:
    """Like ``write_packed``, but write to a new path that the caller publishes along with other output."""
    if dict(values.dtypes)[column] not in ("tinyint", "smallint", "int", "bigint"):
        raise TypeError(f"Only integer columns can be packed, and {column!r} is none")

    def validate_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        batch_values = batch.column(0).fill_null(-1).to_numpy()
        if batch_values.min() < 0 or batch_values.max() > UINT32_MAX:
            raise ValueError(
                f"Packed files hold only non-null values from 0 to {UINT32_MAX}"
            )
        yield batch_values

    return _write(values.select(col(column).cast("long")), validate_values, path)


def write_random(spark: SparkSession, folder: str, count: int, seed: int) -> int:
    """Write ``count`` uniform random values and return the number written.

    Spark distributes position ranges across tasks, and each task generates its values with an RNG
    keyed by seed and position. The output is therefore byte-identical across clusters and retries.
    """
    if count < 0:
        raise ValueError(f"Cannot make {count} values")

    def generate_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start in batch.column(0).to_pylist():
            rng = np.random.Philox(key=np.array([seed % 2**64, start], np.uint64))
            # Reinterpret each random 64-bit value as two 32-bit records.
            yield rng.random_raw(_VALUES_PER_DRAW // 2).astype("<u8", copy=False).view(
                RECORD_DTYPE
            )[: count - start]

    start_positions = spark.range(
        0, count, _VALUES_PER_DRAW, task_count(spark, count * RECORD_BYTES)
    )
    with replacing(spark, folder) as path:
        return _write(start_positions, generate_values, path)


def _write(
    rows: DataFrame,
    get_values: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    path: str,
) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            values
            for batch in batches
            if batch.num_rows
            for values in get_values(batch)
        )
        chunks = (
            values.astype(RECORD_DTYPE, copy=False).tobytes() for values in arrays
        )
        first_chunk = next(chunks, None)
        if first_chunk is not None:
            with new_file(
                f"{path}/part-{TaskContext.get().partitionId():09d}.bin"
            ) as file:
                bytes_written = sum(
                    file.write(chunk)
                    for chunk in itertools.chain([first_chunk], chunks)
                )
            yield pa.record_batch({"byte_count": [bytes_written]})

    create_directory(path)
    file_sizes = rows.mapInArrow(write_partition, "byte_count bigint")
    return (file_sizes.agg(F.sum("byte_count")).first()[0] or 0) // RECORD_BYTES
