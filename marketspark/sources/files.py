"""File system helpers and a JSON version log, for any file system Spark is configured to use."""

import json
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# HDFS refuses to rename onto an existing file. On file systems that allow it, this lock still
# serializes commits from the jobs and streams of a single application.
_RENAME_LOCK = threading.Lock()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, independent of the working directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file, not a directory, glob or missing path."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths in `directory` that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_file_sizes(spark: SparkSession, root: str, location: str) -> dict[str, int]:
    """Return the size in bytes of a data file, or of each data file in a directory.

    Both `location` and the returned paths are relative to `root`.
    """
    file_system, path = _get_fs_and_path(spark, f"{root}/{location}")
    sizes = {
        entry.getPath().getName(): entry.getLen()
        for entry in file_system.listStatus(path)
    }
    directory = (
        location.rpartition("/")[0] if location.endswith(".parquet") else location
    )
    return {
        f"{directory}/{name}": size
        for name, size in sizes.items()
        if name.startswith("part-")
    }


class VersionLog:
    """An append-only log of numbered, immutable JSON documents, each written atomically.

    Versions are grouped into subdirectories of 1,000, so finding the latest stays fast after
    months of streaming.
    """

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._file_system, self._folder = _get_fs_and_path(spark, log_dir)
        _, self._pattern = _get_fs_and_path(spark, escape_glob(log_dir))

    def newest(self) -> tuple[int, dict | None]:
        """Return the latest version and its document, or (0, None) if the log is empty."""
        for subdir in self._last_first("/*xxx"):
            for path in self._last_first(f"/{subdir.getName()}/*.json"):
                version = int(path.getName().removesuffix(".json"))
                return version, self.read(version)
        return 0, None

    def read(self, version: int) -> dict:
        """Read the document of an existing version."""
        with closing(self._file_system.open(self._path_of(version))) as stream:
            return json.loads(stream.readAllBytes())

    def add(self, version: int, document: dict) -> bool:
        """Write `document` as `version`. Return False if another writer committed it first."""
        dest = self._path_of(version)
        tmp_path = dest.getParent().suffix(f"/{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(tmp_path, False)) as stream:
            stream.write(json.dumps(document, indent=1).encode())
        with _RENAME_LOCK:
            if not self._file_system.exists(dest) and self._file_system.rename(
                tmp_path, dest
            ):
                return True
        if not self._file_system.exists(dest):
            raise OSError(f"could not create {dest.toString()}")
        return False

    def _path_of(self, version: int) -> Any:
        return self._folder.suffix(f"/{version // 1000:09d}xxx/{version:012d}.json")

    def _last_first(self, pattern: str) -> Iterator[Any]:
        statuses = self._file_system.globStatus(self._pattern.suffix(pattern)) or []
        return (status.getPath() for status in reversed(statuses))
