"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

# Streaming file source options. By default, Spark ignores files over a week older than the newest one it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path. Supports shared mounts, HDFS, S3, GCS and Azure."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_files(
    spark: SparkSession, paths: list[str], file_format: str, **options: object
) -> DataFrame:
    """Read the given files with globbing disabled.

    File names are chosen upstream, and Hadoop cannot glob a path containing a colon, even when escaped.
    """
    return spark.read.option("__globPaths__", False).load(
        paths, file_format, recursiveFileLookup=True, **options
    )


class ListedFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


class Folder:
    """A directory on cluster storage. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._fs.makeQualified(root_path)
        self.root: str = qualified_path.toString().rstrip("/")
        self.depth: int = qualified_path.depth()

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return this directory's PyArrow file system and path, which can be serialized for Python tasks."""
        return resolve_arrow_path(self.root)

    def is_open_to_tasks(self) -> bool:
        """Return whether PyArrow can access this directory. Some storage backends are only accessible via Hadoop."""
        try:
            arrow_fs, root = self.for_tasks()
            return arrow_fs.get_file_info(root).type == FileType.Directory
        except (OSError, ArrowException):
            return False

    def lister(self) -> Callable[[str], Iterator[tuple[str, int, int]]]:
        """Return a function that lists a single directory, yielding tuples that match the `ListedFile` fields.

        The function can be serialized for Python tasks. Directory paths end with a slash, and the root path is empty.
        """
        arrow_fs, root = self.for_tasks()
        is_local = isinstance(arrow_fs, LocalFileSystem)

        def list_entries(folder: str):
            # Match Hadoop by skipping names that are not valid UTF-8 and its local checksum sidecar files.
            for entry in arrow_fs.get_file_info(FileSelector(f"{root}/{folder}")):
                try:
                    name = entry.base_name
                except UnicodeDecodeError:
                    continue
                if is_local and name.startswith(".") and name.endswith(".crc"):
                    continue
                if entry.is_file:
                    yield folder + name, entry.size, entry.mtime_ns // 1_000_000
                elif entry.type == FileType.Directory:
                    yield f"{folder}{name}/", 0, 0

        return list_entries

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._locate(relative_path))

    def list_files(self) -> list[ListedFile]:
        """List all files recursively, including names starting with `_` or `.`, which Spark's own listing skips."""
        list_entries = (
            self.lister() if self.is_open_to_tasks() else self._hadoop_entries
        )
        files, pending_dirs = [], [""]
        while pending_dirs:
            for entry in map(ListedFile._make, list_entries(pending_dirs.pop())):
                if entry.path.endswith("/"):
                    pending_dirs.append(entry.path)
                else:
                    files.append(entry)
        return files

    def size(self, relative_path: str) -> int:
        return self._fs.getContentSummary(self._locate(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._locate(relative_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        target_path = self._locate(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._locate(source), target_path):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def temporary(self) -> TemporaryFolder:
        """Create a uniquely named temporary subdirectory."""
        return TemporaryFolder(self._fs, self._locate(f"tmp-{generate_unique_name()}"))

    def _hadoop_entries(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Yield the same entries as `lister` via Hadoop. Works on any backend but costs several JVM calls per entry."""
        for status in self._fs.listStatus(self._locate(folder)):
            path = folder + status.getPath().getName()
            yield (
                (f"{path}/", 0, 0)
                if status.isDirectory()
                else (path, status.getLen(), status.getModificationTime())
            )

    def _locate(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))


class TemporaryFolder:
    """A temporary directory for the current run, deleted when `remove` is called or the application exits."""

    def __init__(self, fs, hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._fs, self._location = fs, hadoop_path
        self.root: str = hadoop_path.toString()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)
