"""Read and write Parquet tables that any reader can open by folder path."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from tallymill.operators.joins import broadcast_if_small, join_null_safe
from tallymill.operators.ranking import get_latest_per_key
from tallymill.runtime import create_empty_df
from tallymill.sources.files import (
    list_directory,
    get_file_size,
    is_directory,
    qualify_path,
    rename_directory,
)
from tallymill.sources.publishing import (
    VERSION,
    get_staging_folder,
    resolve_current_paths,
    get_latest_snapshot,
)

# Metadata columns on delta rows: the change sequence number and a tombstone flag for deleted keys.
CHANGE_SCHEMA = "change_no bigint, is_withdrawn boolean"

# Filters a table's rows, preserving all columns.
RowFilter = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plain Parquet path, or the current snapshot of a table in a store."""
    folder = qualify_path(spark, folder)
    paths = resolve_current_paths(spark, folder)
    if not paths:
        raise FileNotFoundError(f"No rows have been published at {folder}")
    if paths == [folder]:
        return spark.read.parquet(folder)
    store_folder, _, table_name = folder.rpartition("/")
    df = (
        spark.read.option("basePath", folder)
        .parquet(*paths)
        .drop(VERSION, "change_no", "is_withdrawn")
    )
    key = get_latest_snapshot(store_folder).keys.get(table_name)
    return read_with_upserts(spark, df.schema.toDDL(), paths, folder, key)


def read_parquet(
    spark: SparkSession, schema: str, paths: Sequence[str], base: str | None = None
) -> DataFrame:
    """Read the columns in ``schema`` from zero or more paths, with partition discovery starting at ``base``."""
    if not paths:
        return create_empty_df(spark, schema)
    read_schema = StructType.fromDDL(schema)
    reader = spark.read.schema(read_schema)
    if base is not None:
        reader = reader.option("basePath", base)
    return reader.parquet(*paths).select(read_schema.names)


def read_with_upserts(
    spark: SparkSession,
    schema: str,
    paths: Sequence[str],
    base: str,
    key: Sequence[str] | None,
    row_filter: RowFilter | None = None,
    unique: bool = False,
) -> DataFrame:
    """Like ``read_parquet``, but within each partition, rows from later paths replace those with the same ``key``.

    A partition's first path holds its base data, and later paths hold deltas. Base rows are joined
    with the deltas only if their partition has any, and only after ``row_filter`` is applied.
    This scans the deltas three times. If they exceed half the size of the base data and keys are
    ``unique``, base and deltas are read together in a single scan instead.
    """
    row_filter = row_filter or (lambda df: df)
    if not key:
        return row_filter(read_parquet(spark, schema, paths, base))

    def read(scan_paths: list[str]) -> DataFrame:
        return read_parquet(spark, f"{schema}, {CHANGE_SCHEMA}", scan_paths, base)

    paths_by_partition = defaultdict(list)
    for path in paths:
        paths_by_partition[path.rpartition(f"/{VERSION}=")[2].partition("/")[2]].append(
            path
        )
    df = row_filter(
        read(
            [
                base_path
                for base_path, *deltas in paths_by_partition.values()
                if not deltas
            ]
        )
    )
    updated = [history for history in paths_by_partition.values() if len(history) > 1]
    base_paths = [history[0] for history in updated]
    delta_paths = [path for history in updated for path in history[1:]]
    if unique and _get_total_bytes(delta_paths) > _get_total_bytes(base_paths) / 2:
        df = df.unionByName(
            row_filter(
                get_latest_per_key(read(base_paths + delta_paths), key, ["change_no"])
            )
        )
    elif updated:
        base_df = read(base_paths)
        delta_df = read(delta_paths)
        unchanged_df = join_null_safe(
            row_filter(base_df),
            broadcast_if_small(delta_df.select(*key)),
            key,
            "left_anti",
        )
        df = df.unionByName(unchanged_df).unionByName(
            row_filter(get_latest_per_key(delta_df, key, ["change_no"]))
        )
    return df.filter(isnull("is_withdrawn")).drop("change_no", "is_withdrawn")


def write_table(
    df: DataFrame, folder: str, partition_by: str | None = None, clustered: bool = False
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return it as written. See ``write_parquet``."""
    spark = df.sparkSession
    staging_path = new_staging_path(spark, folder)
    write_parquet(df, staging_path, partition_by, clustered)
    return promote_staged_table(spark, staging_path, folder, df.schema.toDDL())


def new_staging_path(spark: SparkSession, folder: str) -> str:
    """Return a new staging path next to ``folder``. Raise ValueError if the folder holds anything but a table."""
    folder = qualify_path(spark, folder)
    if get_file_size(folder) is not None:
        raise ValueError(f"{folder} is a file; name a folder for the table")
    for entry in list_directory(folder):
        if not (
            entry.base_name.endswith(".parquet")
            if entry.is_file
            else "=" in entry.base_name
        ):
            raise ValueError(
                f"{folder} holds {entry.base_name}, which is no part of a table"
            )
    return f"{get_staging_folder(folder)}/draft-{uuid.uuid4().hex}"


def promote_staged_table(
    spark: SparkSession, staging_path: str, folder: str, schema: str
) -> DataFrame:
    """Rename a fully staged table to ``folder`` and read it. The previous table is kept in the staging folder."""
    folder = qualify_path(spark, folder)
    if is_directory(folder):
        rename_directory(
            spark, folder, f"{get_staging_folder(folder)}/earlier-{uuid.uuid4().hex}"
        )
    rename_directory(spark, staging_path, folder)
    return read_parquet(spark, schema, [folder])


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None, clustered: bool = False
) -> None:
    """Write to a new path, rebalancing partitioned output to get well-sized files despite skew.

    The shuffle is skipped if ``df`` is ``clustered``, meaning each task already holds only a few partition values.
    """
    if partition_by is None:
        df.write.parquet(path)
    else:
        clustered_df = df if clustered else df.hint("rebalance", partition_by)
        clustered_df.write.partitionBy(partition_by).parquet(path)


def _get_total_bytes(folders: Sequence[str]) -> int:
    return sum(
        entry.size
        for folder in folders
        for entry in list_directory(folder)
        if entry.is_file
    )
