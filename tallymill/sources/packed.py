"""Readers for packed integer files: 4-byte big-endian unsigned records without a header.

Readers take a *file list*: a DataFrame with ``file_name``, ``byte_count`` and
``status``, plus either the ``path`` of each file or its ``content``. Valid files are split
into record-aligned blocks so that multiple tasks can read one large file in parallel.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    substring,
    when,
)

from tallymill.runtime import (
    MEBIBYTE,
    get_parallelism,
    materialize,
    repartition_small_input,
)
from tallymill.sources.files import get_file_size, open_file
from tallymill.sources.listing import list_files_recursively
from tallymill.sources.publishing import resolve_current_paths

RECORD_DTYPE = ">u4"
RECORD_BYTES = 4
TASK_BYTES = 256 * MEBIBYTE

_MIN_BLOCK_BYTES = MEBIBYTE // 4
_MAX_BLOCK_BYTES = 8 * MEBIBYTE
_VALUES_PER_ROW = 16_384

# (file name, position of the block's first record in the file, block values)
Block = tuple[str, int, np.ndarray]


def list_files(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Build a file list from files, published datasets or directories, including subdirectories.

    Listing runs on the executors, and paths are used as file names. ``paths`` can also be a
    DataFrame of unique ``file_name`` and ``path``.
    """
    if isinstance(paths, DataFrame):
        return _with_status(_look_up_sizes(paths))
    if isinstance(paths, str):
        raise ValueError("Give a list of paths")
    roots = {root for path in paths for root in resolve_current_paths(spark, path)}
    listing = list_files_recursively(spark, roots).select(
        col("path").alias("file_name"), "path", "byte_count"
    )
    # Deduplicate, since one root may be nested inside another.
    return _with_status(listing.distinct() if len(roots) > 1 else listing)


def list_inline_files(df: DataFrame) -> DataFrame:
    """Build a file list from a table or stream of ``file_name`` and ``content``; null content means a missing file."""
    files = df.select(
        "file_name", "content", F.length("content").cast("long").alias("byte_count")
    )
    return _with_status(files)


def get_skipped_files(files: DataFrame) -> DataFrame:
    """Return the files that readers skip: those with status ``missing``, ``empty`` or ``misaligned``."""
    return files.filter(col("status") != "ok").select(
        "file_name", "status", "byte_count"
    )


def validate_files(files: DataFrame) -> None:
    """Raise ``FileNotFoundError`` for a missing file, ``ValueError`` for an empty or misaligned one."""
    invalid_file = get_skipped_files(files).first()
    if invalid_file is not None:
        error_type = (
            FileNotFoundError if invalid_file["status"] == "missing" else ValueError
        )
        raise error_type(
            f"The packed file {invalid_file['file_name']} is {invalid_file['status']}"
        )


def read_packed(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Read the valid files as one row of ``file_name``, ``pos`` and ``value`` per record."""
    records = read_packed_arrays(files, block_bytes).select(
        "*", posexplode("values").alias("index", "value")
    )
    return records.select(
        "file_name", (col("first_pos") + col("index")).alias("pos"), "value"
    )


def read_packed_arrays(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Read the valid files as short ``values`` arrays, each with its ``file_name`` and ``first_pos``."""

    def to_array_batch(blocks: list[Block]) -> pa.RecordBatch:
        chunks = [
            (file_name, first_pos + start, values[start : start + _VALUES_PER_ROW])
            for file_name, first_pos, values in blocks
            for start in range(0, len(values), _VALUES_PER_ROW)
        ]
        file_names, positions, values = zip(*chunks)
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        arrays = pa.ListArray.from_arrays(
            offsets, np.concatenate(values, dtype=np.int64)
        )
        return pa.record_batch(
            {"file_name": file_names, "first_pos": positions, "values": arrays}
        )

    schema = "file_name string, first_pos bigint, values array<bigint>"
    return _map_blocks(files, to_array_batch, schema, block_bytes)


def compute_block_stats(
    files: DataFrame,
    compute_stats: Callable[[np.ndarray], Iterable[int]],
    stat_names: Sequence[str],
    block_bytes: int | None = None,
) -> DataFrame:
    """Compute one row of statistics per block of the valid files, which is much cheaper than one row per value.

    Each row has ``file_name``, ``first_pos``, ``value_count`` and, in the ``stat_names`` columns,
    the integers that ``compute_stats`` returns for the block's values.
    """
    columns = ["first_pos", "value_count", *stat_names]

    def to_stats_batch(blocks: list[Block]) -> pa.RecordBatch:
        rows = [
            (first_pos, len(values), *compute_stats(values.astype(np.uint32)))
            for _, first_pos, values in blocks
        ]
        stats = dict(zip(columns, np.array(rows, np.int64).T))
        return pa.record_batch(
            {"file_name": [file_name for file_name, _, _ in blocks], **stats}
        )

    schema = ", ".join(["file_name string", *(f"{name} bigint" for name in columns)])
    return _map_blocks(files, to_stats_batch, schema, block_bytes)


def task_count(spark: SparkSession, byte_count: int) -> int:
    """Return the number of tasks to use for ``byte_count`` bytes of packed data."""
    return max(get_parallelism(spark), math.ceil(byte_count / TASK_BYTES))


def sum_valid_bytes(files: DataFrame) -> int:
    """Return the total size of the valid files in bytes."""
    return files.filter(col("status") == "ok").agg(F.sum("byte_count")).first()[0] or 0


def _look_up_sizes(files: DataFrame) -> DataFrame:
    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [get_file_size(path) for path in batch["path"].to_pylist()]
            yield batch.append_column("byte_count", pa.array(sizes, pa.int64()))

    repartitioned_files = files.select("file_name", "path").repartition(
        get_parallelism(files.sparkSession)
    )
    return materialize(
        repartitioned_files.mapInArrow(
            add_sizes, "file_name string, path string, byte_count bigint"
        )
    )


def _with_status(files: DataFrame) -> DataFrame:
    size = col("byte_count")
    status = (
        when(size.isNull(), "missing")
        .when(size == 0, "empty")
        .when(size % RECORD_BYTES != 0, "misaligned")
        .otherwise("ok")
    )
    return files.withColumn("status", status)


def _map_blocks(
    files: DataFrame,
    convert: Callable[[list[Block]], pa.RecordBatch],
    schema: str,
    block_bytes: int | None,
) -> DataFrame:
    """Apply ``convert`` to the blocks of the valid files, in batches of about 1 MiB or one larger block."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_blocks, buffered_bytes = [], 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            content = block["content"] if "content" in block else _read_block(block)
            first_pos = block["offset"] // RECORD_BYTES
            buffered_blocks.append(
                (block["file_name"], first_pos, np.frombuffer(content, RECORD_DTYPE))
            )
            buffered_bytes += len(content)
            if buffered_bytes >= MEBIBYTE:
                yield convert(buffered_blocks)
                buffered_blocks, buffered_bytes = [], 0
        if buffered_blocks:
            yield convert(buffered_blocks)

    if block_bytes is not None and (
        not 0 < block_bytes <= TASK_BYTES or block_bytes % RECORD_BYTES
    ):
        raise ValueError(
            f"A block must be a multiple of {RECORD_BYTES} bytes, up to {TASK_BYTES}"
        )
    split_into_blocks = (
        _split_inline_blocks if "content" in files.columns else _plan_file_blocks
    )
    return split_into_blocks(
        files.filter(col("status") == "ok"), block_bytes
    ).mapInArrow(decode, schema)


def _split_inline_blocks(files: DataFrame, block_bytes: int | None) -> DataFrame:
    block_bytes = block_bytes or _MIN_BLOCK_BYTES
    content = substring("content", col("offset").cast("int") + 1, block_bytes)
    blocks = _with_block_offsets(files, block_bytes).select(
        "file_name", "offset", content.alias("content")
    )
    return repartition_small_input(blocks, uneven=True)


def _plan_file_blocks(files: DataFrame, block_bytes: int | None) -> DataFrame:
    total_bytes = sum_valid_bytes(files)
    num_tasks = task_count(files.sparkSession, total_bytes)
    if block_bytes is None:
        # Large blocks mean fewer reads, but every task should still get several blocks.
        block_bytes = (
            _MAX_BLOCK_BYTES
            if total_bytes > 4 * num_tasks * _MAX_BLOCK_BYTES
            else _MIN_BLOCK_BYTES
        )
    length = least(col("byte_count") - col("offset"), lit(block_bytes))
    blocks = _with_block_offsets(files, block_bytes).select(
        "file_name", "path", "offset", length.alias("length")
    )
    return blocks.repartition(num_tasks)


def _with_block_offsets(files: DataFrame, block_bytes: int) -> DataFrame:
    offsets = sequence(
        lit(0).cast("long"), col("byte_count") - 1, lit(block_bytes).cast("long")
    )
    return files.withColumn("offset", explode(offsets))


def _read_block(block: dict) -> bytes:
    with open_file(block["path"]) as file:
        content = file.read_at(block["length"], block["offset"])
    if len(content) != block["length"]:
        raise OSError(f"{block['path']} has become shorter since it was listed")
    return content
