"""Atomically update a multi-table store or a packed dataset without deleting any data.

A job writes to a new subdirectory of its output directory and then commits a small numbered
manifest listing the active subdirectories. Readers use the latest manifest, so an interrupted
run leaves the previous output active and a reader never sees a mix of two runs.
Each output directory supports one writer at a time.

    random/_editions/edition=v1-5f0c.../part-00000.bin
    random/_editions/edition=v2-91be.../part-00000.bin
    random/_published/000000000002.json

Version directories are hidden so that a reader that bypasses the manifest cannot combine versions.
"""

import bisect
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tallymill.sources.files import (
    list_directory,
    get_file_size,
    is_directory,
    create_directory,
    new_file,
    open_file,
    qualify_path,
)

# Subdirectories use Hive-style partition names so that Spark can read several of them as one table.
VERSION = "edition"
_VERSIONS_DIR = "_editions"
_MANIFESTS_DIR = "_published"


@dataclass
class Snapshot:
    """The active subdirectories of an output, and the markers a job uses to track its progress."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    # Primary key columns of each merge-on-read table, where later directories update earlier ones.
    keys: dict[str, list[str]] = field(default_factory=dict)
    # Maps staged subdirectories to the unversioned tables their files move into once this snapshot is published.
    handovers: dict[str, str] = field(default_factory=dict)

    def new_folder(self) -> str:
        """Return a subdirectory name for the next version that is unique across attempts."""
        return f"{_VERSIONS_DIR}/{VERSION}=v{self.number + 1}-{uuid.uuid4().hex[:12]}"


def get_latest_snapshot(folder: str) -> Snapshot:
    """Return the latest snapshot of an output directory, or snapshot 0 if nothing has been published."""

    def is_manifest_missing(version: int) -> bool:
        return get_file_size(_get_manifest_path(folder, version)) is None

    # Streams write one manifest per batch. Versions are contiguous, so exponential search avoids a long listing.
    upper_bound = 1
    while not is_manifest_missing(upper_bound):
        upper_bound *= 2
    latest_version = (
        bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_manifest_missing
        )
        - 1
    )
    if not latest_version:
        return Snapshot()
    with open_file(_get_manifest_path(folder, latest_version)) as manifest:
        return Snapshot(**json.loads(manifest.read()))


def publish_snapshot(folder: str, snapshot: Snapshot) -> None:
    """Commit a snapshot by writing its manifest."""
    create_directory(f"{folder}/{_MANIFESTS_DIR}")
    try:
        with new_file(
            _get_manifest_path(folder, snapshot.number), exclusive=True
        ) as manifest:
            manifest.write(json.dumps(asdict(snapshot), indent=1).encode())
    except FileExistsError as error:
        raise RuntimeError(
            f"Another job changed {folder} in the meantime; run this one again"
        ) from error


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write to, and publish it in place of the current output if the block succeeds."""
    folder = qualify_path(spark, folder)
    previous_snapshot = get_latest_snapshot(folder)
    version_dir = previous_snapshot.new_folder()
    yield f"{folder}/{version_dir}"
    publish_snapshot(folder, Snapshot(previous_snapshot.number + 1, [version_dir]))


def resolve_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the active data paths of an output directory or one of its tables. Other paths resolve to themselves."""
    path = qualify_path(spark, path)
    if (snapshot := get_latest_snapshot(path)).number:
        return [f"{path}/{name}" for name in snapshot.folders]
    if is_directory(f"{path}/{_VERSIONS_DIR}"):
        parent, _, table_name = path.rpartition("/")
        return [
            f"{parent}/{name}"
            for name in get_latest_snapshot(parent).folders
            if name.startswith(f"{table_name}/")
        ]
    return [path]


def get_staging_folder(folder: str) -> str:
    """Return the directory for an unversioned table's staged and previous data, beside it and hidden from readers."""
    parent, _, table_name = folder.rpartition("/")
    return f"{parent}/_aside/{table_name}"


def list_stale_folders(spark: SparkSession, folder: str) -> list[str]:
    """List directories left by superseded or interrupted runs. Safe to delete while no job is using the output."""
    folder = qualify_path(spark, folder)
    active_paths = set(resolve_current_paths(spark, folder))
    active_parents = {path.rpartition("/")[0] for path in active_paths}

    def find_stale_paths(parent: str) -> Iterator[str]:
        for path in _list_subfolders(parent):
            if path in active_parents:
                yield from find_stale_paths(path)
            elif path not in active_paths:
                yield path

    table_dirs = (folder, *_list_subfolders(folder))
    roots = (
        root
        for table_dir in table_dirs
        for root in (f"{table_dir}/{_VERSIONS_DIR}", get_staging_folder(table_dir))
    )
    return [path for root in roots for path in find_stale_paths(root)]


def _get_manifest_path(folder: str, version: int) -> str:
    return f"{folder}/{_MANIFESTS_DIR}/{version:012d}.json"


def _list_subfolders(folder: str) -> list[str]:
    return [
        f"{folder}/{child.base_name}"
        for child in list_directory(folder)
        if not child.is_file
    ]
