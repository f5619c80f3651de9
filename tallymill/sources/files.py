"""File system access from Python, for formats that Spark cannot read or write natively."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_REMOTE_ROOTS: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify a path so that Spark and Python resolve it to the same location."""
    path = os.fspath(path).rstrip("/") or "/"
    if urlsplit(path).scheme:
        return path
    default_fs = _get_default_file_system(spark)
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI instead of {path!r}")
    return default_fs.rstrip("/") + path


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its file system and the path within that file system."""
    scheme, host = urlsplit(path)[:2]
    fs_path = (
        path.removeprefix(f"{scheme}:").removeprefix(f"//{host}") if scheme else path
    )
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    if root_uri not in _REMOTE_ROOTS:
        _REMOTE_ROOTS[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _REMOTE_ROOTS[root_uri]
    return file_system, base_path.rstrip("/") + fs_path


def get_file_info(path: str) -> fs.FileInfo:
    """Return the metadata for a path, including its type and size."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.get_file_info(fs_path)


def get_file_size(path: str) -> int | None:
    """Return a file's size in bytes, or None if there is no such file."""
    info = get_file_info(path)
    return info.size if info.is_file else None


def is_directory(path: str) -> bool:
    """Return whether the path is a directory."""
    return get_file_info(path).type == fs.FileType.Directory


def list_directory(folder: str) -> list[fs.FileInfo]:
    """List a directory's entries, sorted by name. As in Spark, names starting with ``_`` or ``.`` are hidden."""
    file_system, fs_path = resolve_file_system(folder)
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    visible_entries = (
        entry for entry in entries if not entry.base_name.startswith(("_", "."))
    )
    return sorted(visible_entries, key=lambda entry: entry.base_name)


def walk_files(path: str) -> Iterator[str]:
    """Recursively yield the non-hidden files under a directory, or the path itself if it is a file."""
    if is_directory(path):
        for entry in list_directory(path):
            child_path = f"{path}/{entry.base_name}"
            yield from [child_path] if entry.is_file else walk_files(child_path)
    elif get_file_size(path) is not None:
        yield path


def move_files(source: str, target: str) -> int:
    """Move files between directories, preserving relative paths, and return the count. Safe to retry."""
    paths = list(walk_files(source))
    for path in paths:
        (file_system, source_path), target_path = (
            resolve_file_system(path),
            resolve_file_system(target + path.removeprefix(source))[1],
        )
        file_system.create_dir(posixpath.dirname(target_path))
        # Another process may be completing the same move concurrently.
        with suppress(FileNotFoundError):
            file_system.move(source_path, target_path)
    return len(paths)


def rename_directory(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory using the Hadoop FileSystem API, which also supports object stores."""
    source_path, target_path = map(
        spark._jvm.org.apache.hadoop.fs.Path, (source, target)
    )
    file_system = source_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise RuntimeError(
            f"{source} could not become {target}; is another job writing there?"
        )


def create_directory(folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, fs_path = resolve_file_system(folder)
    file_system.create_dir(fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def new_file(path: str, exclusive: bool = False) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``path`` once the write completes.

    If ``path`` already exists, an ``exclusive`` write raises ``FileExistsError``. On local file
    systems with hard links, this check is atomic and holds even for concurrent writers.
    """
    file_system, fs_path = resolve_file_system(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if exclusive and isinstance(file_system, fs.LocalFileSystem):
        # A hard link never overwrites a file. If linking fails for any reason, fall back to the check below.
        with suppress(OSError):
            os.link(temp_path, fs_path)
            file_system.delete_file(temp_path)
            return
    if exclusive and get_file_size(path) is not None:
        raise FileExistsError(path)
    file_system.move(temp_path, fs_path)


@lru_cache(maxsize=1)
def _get_default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]
