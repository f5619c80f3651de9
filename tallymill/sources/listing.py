"""Recursive file listing, distributed across executors."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.runtime import get_parallelism, materialize
from tallymill.sources.files import list_directory, get_file_size, is_directory

_ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "byte_count": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_BATCH_ROWS = 10_000


def list_files_recursively(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``path`` and ``byte_count``, with the input path it was found under as ``root``.

    An input path that does not exist has a null size. Each directory level takes one pass.
    """
    roots = pa.array(sorted(set(paths)), pa.string())
    current_level = spark.createDataFrame(pa.table({"root": roots, "path": roots}))
    all_files = None
    while True:
        entries = materialize(
            current_level.mapInArrow(_list_level, from_arrow_schema(_ENTRY_SCHEMA))
        )
        files = entries.filter("not is_folder").drop("is_folder")
        all_files = files if all_files is None else all_files.union(files)
        if entries.filter("is_folder").isEmpty():
            return all_files
        current_level = entries.filter("is_folder").repartition(get_parallelism(spark))


def _list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in _list_entries(row["root"], row["path"])
    )
    while chunk := list(islice(entries, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _list_entries(root: str, path: str) -> list[tuple]:
    if not is_directory(path):
        return [(root, path, get_file_size(path), False)]
    return [
        (root, f"{path}/{entry.base_name}", entry.size, not entry.is_file)
        for entry in list_directory(path)
    ]
