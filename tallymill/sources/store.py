"""Parquet tables with row-level and partition-level updates and atomic multi-table commits."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymill.runtime import MEBIBYTE
from tallymill.sources.files import (
    list_directory,
    is_directory,
    move_files,
    qualify_path,
)
from tallymill.sources.publishing import Snapshot, get_latest_snapshot, publish_snapshot
from tallymill.sources.tables import (
    RowFilter,
    read_parquet,
    read_with_upserts,
    write_parquet,
)

# A partition is compacted into one folder if it has more than _MOST_FOLDERS folders, or if its
# deltas are larger than both half of its base data and _TOLERATED_BYTES.
_MOST_FOLDERS = 32
_TOLERATED_BYTES = 8 * MEBIBYTE
_CHANGES = "changes"
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A stored table's definition. The partition column has low cardinality: days or hash buckets."""

    name: str
    schema: str
    partition_by: str | None = None
    # Key columns for row-level upserts, including the partition column.
    key: Sequence[str] = ()
    # Whether keys are unique within each write, which makes reads cheaper after large upserts.
    unique: bool = False


class Store:
    """Transactional access to the tables in one job's folder.

    Changes are visible through this object immediately, and to other readers after ``commit``.
    A job that stops before committing has changed nothing and can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._edition = get_latest_snapshot(self.folder)
        self._finish_handovers()

    def mark(self, name: str) -> int | None:
        """Return the value of a progress marker, or None if it is unset."""
        return self._edition.marks.get(name)

    def partitions(self, table: Table) -> set[str]:
        """Return a table's partition values as strings."""
        return set(map(_parse_partition_value, self._folders(table)))

    def is_empty(self, table: Table, partitions: Collection | None = None) -> bool:
        """Return whether the table, or the given partitions of it, have no files."""
        return not self._folders(table, partitions)

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        only: RowFilter | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by ``partitions`` and ``only``. An unwritten table is empty."""
        paths = [f"{self.folder}/{name}" for name in self._folders(table, partitions)]
        base = f"{self.folder}/{table.name}"
        return read_with_upserts(
            self.spark, table.schema, paths, base, table.key, only, table.unique
        )

    def read_plain(self, table: Table) -> DataFrame:
        """Read a plain Parquet table populated by ``hand_over``."""
        folder = f"{self.folder}/{table.name}"
        return read_parquet(
            self.spark, table.schema, [folder] if is_directory(folder) else []
        )

    def draft(self) -> str:
        """Return a new staging path for files to be passed to ``hand_over``."""
        return f"{self.folder}/{self._edition.new_folder()}"

    def hand_over(self, path: str, table: Table) -> None:
        """Register staged files to be moved into a plain, append-only Parquet table on commit."""
        self._edition.handovers[path.removeprefix(f"{self.folder}/")] = table.name

    def append(
        self, table: Table, rows: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Append rows and return them as written. See ``write_parquet`` for ``clustered``."""
        return self.replace(table, rows, [], clustered)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Drop the given partitions (all by default), then append ``rows`` and return them as written."""
        columns = StructType.fromDDL(table.schema).names
        written_paths = self._write(
            table, rows.select(columns), self._folders(table, partitions), clustered
        )
        return read_parquet(
            self.spark, table.schema, written_paths, base=f"{self.folder}/{table.name}"
        )

    def revise(
        self, table: Table, upserts: DataFrame, stale: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``stale``, then insert or replace the rows in ``upserts`` by key.

        Only the changes are written. Readers resolve the latest version (merge-on-read) until a
        partition has accumulated enough deltas to be worth compacting.
        """
        change_no = (self.mark(_CHANGES) or 0) + 2
        self.set_mark(_CHANGES, change_no)
        self._edition.keys[table.name] = list(table.key)
        changes = upserts.select(
            *StructType.fromDDL(table.schema).names, lit(change_no).alias("change_no")
        )
        if stale is not None:
            tombstone = {"change_no": lit(change_no - 1), "is_withdrawn": lit(True)}
            changes = changes.unionByName(
                stale.select(*table.key).withColumns(tombstone),
                allowMissingColumns=True,
            )
        self._write(
            table, changes.withColumn("change_no", col("change_no").cast("long")), []
        )

    def clear(self) -> None:
        """Remove all tables and progress markers from the snapshot."""
        self._edition = Snapshot(self._edition.number)

    def set_mark(self, name: str, value: int) -> None:
        """Set a progress marker, to be published with the next commit."""
        self._edition.marks[name] = value

    def commit(self) -> None:
        """Publish all pending changes atomically."""
        self._edition.number += 1
        publish_snapshot(self.folder, self._edition)
        self._finish_handovers()

    def _finish_handovers(self) -> None:
        """Move staged files into their tables. Also runs on open, in case a job stopped right after its commit."""
        for source, table in self._edition.handovers.items():
            move_files(f"{self.folder}/{source}", f"{self.folder}/{table}")
        self._edition.handovers = {}

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        replaced_folders: list[str],
        clustered: bool = False,
    ) -> list[str]:
        name = f"{table.name}/{self._edition.new_folder()}"
        path = f"{self.folder}/{name}"
        write_parquet(rows, path, table.partition_by, clustered)
        if table.partition_by is None:
            new_folders = [name]
        else:
            new_folders = [
                f"{name}/{child.base_name}"
                for child in list_directory(path)
                if not child.is_file
            ]
        removed = set(replaced_folders)
        self._edition.folders = [
            folder for folder in self._edition.folders if folder not in removed
        ] + new_folders
        self._gather_scattered(table, new_folders)
        return [f"{self.folder}/{name}" for name in new_folders]

    def _folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        folders = [
            name for name in self._edition.folders if name.startswith(f"{table.name}/")
        ]
        if partitions is None:
            return folders
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            name for name in folders if _parse_partition_value(name) in partition_values
        ]

    def _gather_scattered(self, table: Table, new_folders: list[str]) -> None:
        """Compact fragmented data so that a stream's many small writes do not slow down reads."""
        if table.partition_by is None:
            if len(self._folders(table)) > _MOST_FOLDERS:
                self.replace(table, self.read(table).hint("rebalance"))
            return
        folders_by_partition = defaultdict(list)
        for name in self._folders(table, set(map(_parse_partition_value, new_folders))):
            folders_by_partition[_parse_partition_value(name)].append(name)
        if to_compact := [
            value
            for value, names in folders_by_partition.items()
            if self._is_scattered(table, names)
        ]:
            self.replace(table, self.read(table, to_compact), to_compact)

    def _is_scattered(self, table: Table, folders: list[str]) -> bool:
        if not table.key or not 1 < len(folders) <= _MOST_FOLDERS:
            return len(folders) > _MOST_FOLDERS
        base, *deltas = (
            sum(file.size for file in list_directory(f"{self.folder}/{name}"))
            for name in folders
        )
        return sum(deltas) > max(base / 2, _TOLERATED_BYTES)


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column to the driver."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
