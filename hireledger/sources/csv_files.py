"""CSV sources that expose a file listing and numbered lines, backed by a directory tree or landing tables."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions import csv_fields
from hireledger.functions.dates import to_utc_timestamp_ntz
from hireledger.operators.lookups import broadcast_if_small, filter_by_keys
from hireledger.operators.shaping import union_all, with_column_once
from hireledger.runtime.filesystem import WATCH_OPTIONS, Folder, escape_glob, read_files
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import materialize
from hireledger.sources.file_order import (
    relative_path,
    logical_file_path,
    with_positions,
    with_read_order,
    with_split_metadata,
)
from hireledger.sources.quoted_lines import join_quoted_lines

logger = logging.getLogger(__name__)

_FAILED_READ_PATTERN = re.compile(
    r"FAILED_READ_FILE\S* Encountered error while reading file (\S+)\.\s"
)


def path_contains(file_name: str, path: str = "file_path") -> Column:
    """Check whether the path, including directory names, contains the literal `file_name`, ignoring case."""
    return F.lower(path).contains(file_name.lower())


class CsvSource(ABC):
    """Base class for CSV sources. `listing` has the `file_id` and `file_path` of every file, including empty files."""

    listing: DataFrame

    def files_named(self, file_name: str) -> DataFrame:
        return self.listing.filter(path_contains(file_name)).select(
            "file_id", "file_path"
        )

    @abstractmethod
    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return `file_id`, `line_no` and `line_text` for every line of the given files."""

    @abstractmethod
    def records_of(self, files: DataFrame, n_fields: int) -> DataFrame:
        """Return `file_id`, `line_no`, `is_utf8` and at least the first `n_fields` `fields` of every record."""

    @abstractmethod
    def upload_times(self) -> DataFrame:
        """Return `file_id` and `uploaded_at` for every file."""

    def parsed(self, n_fields: int, *file_sets: DataFrame) -> CsvSource:
        """Return a source for repeated reads of these files. Subclasses can override this to parse them only once."""
        return self

    def unreadable_ids(self) -> list[int]:
        """Return the IDs of files requested so far that could not be fully read. All of their lines are excluded."""
        return []


class LandedCsv(CsvSource):
    """A CSV source backed by two landing tables: a file listing with `uploaded_at`, and the raw lines."""

    def __init__(self, listing: DataFrame, lines: DataFrame):
        self.listing = listing
        self.lines = lines

    def lines_of(self, files: DataFrame) -> DataFrame:
        return filter_by_keys(self.lines, files, "file_id")

    def records_of(self, files: DataFrame, n_fields: int) -> DataFrame:
        return _drop_blank_lines(_parse_lines(self.lines_of(files), n_fields))

    def upload_times(self) -> DataFrame:
        return self.listing.select("file_id", "uploaded_at")

    def parsed(self, n_fields: int, *file_sets: DataFrame) -> CsvSource:
        indexed_sets = (
            files.select("file_id", F.lit(index).alias("set_no"))
            for index, files in enumerate(file_sets)
        )
        set_by_file = (
            union_all(indexed_sets)
            .groupBy("file_id")
            .agg(F.min("set_no").alias("set_no"))
        )
        records = self.records_of(set_by_file, n_fields).join(
            broadcast_if_small(set_by_file), "file_id"
        )
        return _ParsedCsv(
            self, materialize(records, partition_by=["set_no"]).drop("set_no")
        )


class _ParsedCsv(LandedCsv):
    """A landed CSV source with materialized records, partitioned by each load's file set."""

    def __init__(self, source: LandedCsv, records: DataFrame):
        super().__init__(source.listing, source.lines)
        self._records = records

    def records_of(self, files: DataFrame, n_fields: int) -> DataFrame:
        return filter_by_keys(self._records, files, "file_id")

    def parsed(self, n_fields: int, *file_sets: DataFrame) -> CsvSource:
        return self


class CsvFolder(CsvSource):
    """A CSV source over all files in a directory tree, regardless of name, listed once at construction.

    A file is unreadable if it is corrupt or its base name starts with `_` or `.`, since Spark will not open those.
    With `part_folders`, a directory of Spark- or Hadoop-style `part-<n>` files is treated as one logical file.
    Each line is one record unless `multi_line` is set. In that mode, line breaks in quoted fields are preserved
    exactly, records end in LF or CRLF, `line_no` counts records, and files with unbalanced quotes are unreadable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        multi_line: bool = False,
        part_folders: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._multi_line = multi_line
        self._part_folders = part_folders
        self._unreadable: set[int] = set()
        file_metadata = create_local_df(
            spark, self._folder.list_files(), "path string, size long, modified_ms long"
        )
        self._stored = file_metadata.withColumns(self._file_columns(F.col("path")))
        self._parts = self._stored.collect()
        files = {(part.file_id, part.file_path) for part in self._parts}
        self.listing = create_local_df(
            spark, sorted(files), "file_id long, file_path string"
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        return self._read(files)

    def records_of(self, files: DataFrame, n_fields: int) -> DataFrame:
        lines = self._read_multi_line(files) if self._multi_line else self._read(files)
        return _drop_blank_lines(_parse_lines(lines, n_fields))

    def upload_times(self) -> DataFrame:
        uploaded_at = to_utc_timestamp_ntz(F.timestamp_millis(F.max("modified_ms")))
        return self._stored.groupBy("file_id").agg(uploaded_at.alias("uploaded_at"))

    def unreadable_ids(self) -> list[int]:
        return sorted(self._unreadable)

    def id_of(self, uri: Column) -> Column:
        return self._file_columns(relative_path(uri, self._folder))["file_id"]

    def _file_columns(self, path: Column) -> dict[str, Column]:
        file_path = logical_file_path(path) if self._part_folders else path
        return {"file_id": file_id(self._folder, file_path), "file_path": file_path}

    def _read(self, files: DataFrame, **options: str) -> DataFrame:
        """Materialize and number the lines. If a file fails to read, exclude it entirely and retry the rest."""
        # Spark needs a list of paths to plan the scan. Safe to collect: the full listing is already on the driver.
        requested_ids = {file.file_id for file in files.select("file_id").collect()}
        non_empty_parts = [
            part for part in self._parts if part.file_id in requested_ids and part.size
        ]
        id_by_path = {
            self._folder.path(part.path): part.file_id for part in non_empty_parts
        }
        failed_paths = [
            path
            for path in id_by_path
            if path.rpartition("/")[2].startswith(("_", "."))
        ]
        while True:
            for path in failed_paths:
                logger.warning("%s cannot be read", path)
                self._unreadable.add(id_by_path[path])
            paths = [
                path
                for path, logical_file_id in id_by_path.items()
                if logical_file_id not in self._unreadable
            ]
            try:
                scan = with_split_metadata(
                    read_files(self._spark, paths, "text", **options)
                )
                raw_lines = materialize(with_read_order(scan))
                break
            except (Py4JJavaError, PySparkException) as exc:
                error_paths = {
                    unquote(uri).replace(":///", ":/", 1)
                    for uri in _FAILED_READ_PATTERN.findall(str(exc))
                }
                if not (failed_paths := error_paths.intersection(paths)):
                    raise
        lines = with_positions(raw_lines, self.id_of(F.col("uri")))
        return lines.withColumnsRenamed(
            {"file_key": "file_id", "position": "line_no", "value": "line_text"}
        )

    def _read_multi_line(self, files: DataFrame) -> DataFrame:
        records, malformed_files = join_quoted_lines(self._read(files, lineSep="\n"))
        for file in self.listing.join(malformed_files, "file_id").collect():
            logger.warning("the quotes of %s do not pair up", file.file_path)
            self._unreadable.add(file.file_id)
        return records


def stream_file_arrivals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Stream the `uri` of each file arriving under `folder` without opening it. Files must arrive by atomic rename."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    scan = spark.readStream.load(
        escape_glob(folder.root), "binaryFile", schema, **WATCH_OPTIONS
    )
    return scan.select(F.col("_metadata.file_path").alias("uri"))


def file_id(folder: Folder, file_path: Column) -> Column:
    """Hash the full path so that files with the same name in different directories get distinct IDs in the load log."""
    return F.xxhash64(F.lit(folder.root), file_path)


def _parse_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    line = F.col("line_text")
    fields = F.array(
        *[
            csv_fields.get_field_text(F.col("written"), index)
            for index in range(n_fields)
        ]
    )
    lines = with_column_once(lines, "written", csv_fields.split_line(line, n_fields))
    lines = with_column_once(lines, "fields", fields)
    flags = {"is_utf8": F.is_valid_utf8(line), "is_blank": csv_fields.is_blank(line)}
    return lines.withColumns(flags).drop("line_text", "written")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("is_blank")).drop("is_blank")
