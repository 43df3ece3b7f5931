"""Versioned Parquet tables and JSON logs with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, and separate writes cannot share a commit. Each write therefore
goes to a new folder (a *part*), and a versioned manifest lists the parts of each table. Changes become visible to
readers only when the next manifest is published:

    <root>/<table>/<part>/...              written by Spark, immutable and never deleted
    <root>/_versions/<n>/manifest.json     the parts of each table, and the jobs' progress markers

Concurrent writers require a file system with atomic folder renames. On other storage, run one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.runtime.filesystem import Folder, escape_glob, generate_unique_name
from hireledger.runtime.literals import create_local_df
from hireledger.sources.json_records import JSON_OPTIONS
from hireledger.tables import KEY, TABLES

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

SMALL_PARTS_PER_MERGE = 16
_SMALL_PART_BYTES = 64 << 20
_STORED_TABLES = {("table", table.name) for table in TABLES}


class WriteConflict(RuntimeError):
    """A concurrent writer committed to the same tables first. None of this transaction's changes are visible."""


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table. `last_id` is the maximum id in the first `parts_scanned` parts."""

    schema: dict
    file_format: str = "parquet"
    parts: list[str] = field(default_factory=list)
    last_id: int | None = None
    parts_scanned: int = 0


class Version:
    """A view of all tables as of one commit. `version[name]` is unaffected by later writes."""

    def __init__(self, spark: SparkSession, folder: Folder, version_no: int):
        self.spark = spark
        self.number = version_no
        self._folder = folder
        self._entries = {
            table.name: _ManifestEntry(table.schema.jsonValue()) for table in TABLES
        }
        self.marks: dict[str, Any] = {}
        if version_no:
            manifest = json.loads(folder.read_text(_manifest_path(version_no)))
            self._entries = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
            self.marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_parts(name, self.parts(name))

    def get(self, name: str, schema: StructType | str) -> DataFrame:
        """Return the table, or an empty DataFrame with `schema` if it does not exist yet."""
        return self[name] if name in self else create_local_df(self.spark, [], schema)

    def parts(self, name: str) -> list[str]:
        """Return the table's parts, oldest first. An append extends this list and a replace resets it."""
        return list(self._entries[name].parts)

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        entry = self._entries[name]
        return self._read(entry.file_format, StructType.fromJson(entry.schema), parts)

    def last_id(self, name: str) -> int:
        """Return the table's maximum id, or 0 if it is empty. Parts scanned by an earlier commit are skipped."""
        entry = self._entries[name]
        if unscanned_parts := entry.parts[entry.parts_scanned :]:
            max_id = self.read_parts(name, unscanned_parts).agg(F.max(KEY)).first()[0]
            entry.last_id = max(
                (value for value in (entry.last_id, max_id) if value is not None),
                default=None,
            )
            entry.parts_scanned = len(entry.parts)
        return entry.last_id or 0

    def _state(self) -> dict[tuple[str, str], Any]:
        """Return a copy of the table parts and progress markers, keyed by (kind, name)."""
        tables = {
            ("table", name): list(entry.parts) for name, entry in self._entries.items()
        }
        return tables | {
            ("mark", name): deepcopy(value) for name, value in self.marks.items()
        }

    def _changes_since(self, state: dict[tuple[str, str], Any]) -> set[tuple[str, str]]:
        return {key for key, value in self._state().items() if state.get(key) != value}

    def _read(
        self, file_format: str, schema: StructType, parts: Sequence[str]
    ) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], schema)
        # Managed parts use relative paths so the warehouse can be moved; attached external parts use full URIs.
        paths = [
            escape_glob(part if ":/" in part else self._folder.path(part))
            for part in parts
        ]
        return self.spark.read.load(paths, file_format, schema, **_options(file_format))


class Transaction(Version):
    """An uncommitted version that reads its own writes. Threads may write to different tables concurrently."""

    def __init__(self, spark: SparkSession, folder: Folder, version_no: int):
        super().__init__(spark, folder, version_no)
        self._state_at_start = self._state()

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._entries.setdefault(name, _ManifestEntry(schema.jsonValue()))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows.

        Columns outside the table schema, such as lineage columns, are stored in the part but not exposed by the table.
        """
        entry = self._entries.setdefault(name, _ManifestEntry(df.schema.jsonValue()))
        return self._write(name, entry, df)

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a JSON Lines log with a `logged_at` timestamp and return the written rows."""
        log_df = df.select(F.current_timestamp().alias("logged_at"), "*")
        entry = self._entries.setdefault(
            name, _ManifestEntry(log_df.schema.jsonValue(), "json")
        )
        return self._write(name, entry, log_df)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. Stored tables keep their schema."""
        schema = next(
            (table.schema for table in TABLES if table.name == name), df.schema
        )
        entry = _ManifestEntry(
            schema.jsonValue(),
            self._entries[name].file_format if name in self else "parquet",
        )
        written_df = self._write(name, entry, df, partition_by)
        self._entries[name] = entry
        return written_df

    def note_last_id(self, name: str, last_id: int) -> None:
        """Cache a maximum id that the job has already computed, so `last_id` can skip the scan."""
        entry = self._entries[name]
        entry.last_id, entry.parts_scanned = last_id, len(entry.parts)

    def merge_small_parts(self) -> None:
        """Compact each modified table's trailing small parts into one part once enough have accumulated.

        This keeps a stream's part count proportional to its data volume rather than its batch count. Parts
        referenced by a job's progress marker are not compacted.
        """
        marks_json = json.dumps(self.marks)
        for name in [
            name
            for kind, name in self._changes_since(self._state_at_start)
            if kind == "table"
        ]:
            entry = self._entries[name]
            if len(entry.parts) < SMALL_PARTS_PER_MERGE:
                continue
            eligible_parts = takewhile(
                lambda part: ":/" not in part and part not in marks_json,
                reversed(entry.parts),
            )
            small_parts = list(
                takewhile(
                    lambda part: self._folder.size(part) < _SMALL_PART_BYTES,
                    eligible_parts,
                )
            )
            if len(small_parts) >= SMALL_PARTS_PER_MERGE:
                del entry.parts[-len(small_parts) :]
                entry.parts_scanned = min(entry.parts_scanned, len(entry.parts))
                self._write(
                    name, entry, self.read_parts(name, small_parts).hint("rebalance")
                )

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Replace the table's contents with a reference to existing Parquet data, without copying it."""
        self._entries[name] = _ManifestEntry(
            schema.jsonValue(), parts=[Folder(self.spark, path).root]
        )

    def commit(self) -> None:
        """Publish the changes, rebasing onto any non-conflicting concurrent commits.

        Raises `WriteConflict` if a concurrent commit changed the same table or progress marker. The stored tables
        are treated as one unit because they are linked by ids and foreign keys.
        """
        changes = self._changes_since(self._state_at_start)
        latest = self
        while changes and not self._publish_after(latest, changes):
            latest = Version(self.spark, self._folder, latest.number + 1)
            concurrent_changes = latest._changes_since(self._state_at_start)
            if changes & concurrent_changes or (
                changes & _STORED_TABLES and concurrent_changes & _STORED_TABLES
            ):
                raise WriteConflict(
                    f"version {latest.number} of {self._folder.root} changed the same tables"
                )

    def _publish_after(self, base: Version, changes: set[tuple[str, str]]) -> bool:
        """Try to publish `changes` on top of `base` as the next version. Return False if another writer did first."""
        writer_id = generate_unique_name()
        version_no = base.number + 1
        entries = base._entries | {
            name: self._entries[name] for kind, name in changes if kind == "table"
        }
        marks = base.marks | {
            name: self.marks[name] for kind, name in changes if kind == "mark"
        }
        tables = {name: asdict(entry) for name, entry in entries.items()}
        manifest = {"writer": writer_id, "tables": tables, "marks": marks}
        if not self._folder.exists(_manifest_path(version_no)):
            # A folder rename never overwrites a manifest, so exactly one racing writer reads back its own id.
            self._folder.write_text(
                f"_drafts/{writer_id}/manifest.json", json.dumps(manifest)
            )
            self._folder.move(f"_drafts/{writer_id}", f"_versions/{version_no}")
        return (
            json.loads(self._folder.read_text(_manifest_path(version_no)))["writer"]
            == writer_id
        )

    def _write(
        self,
        name: str,
        entry: _ManifestEntry,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        part = f"{name}/{generate_unique_name()}"
        writer = df.write.format(entry.file_format).options(
            **_options(entry.file_format)
        )
        writer.partitionBy(*partition_by).save(self._folder.path(part))
        written_df = self._read(entry.file_format, df.schema, [part])
        # Skip extra empty parts: most micro-batches have no rows for most tables, and each part slows later reads.
        if not entry.parts or not written_df.isEmpty():
            entry.parts.append(part)
        return written_df


class Warehouse:
    """A folder of versioned tables. A new warehouse starts with the three stored tables, all empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known_version = 0

    def current(self) -> Version:
        return self.version(self._latest_version())

    def version(self, version_no: int) -> Version:
        return Version(self.spark, self.folder, version_no)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        txn = Transaction(self.spark, self.folder, self._latest_version())
        yield txn
        txn.commit()

    def write(self, job: Callable[[Transaction], Result], attempts: int = 10) -> Result:
        """Run `job` in a transaction, retrying against the latest version on `WriteConflict`."""
        while True:
            try:
                with self.transaction() as txn:
                    return job(txn)
            except WriteConflict as conflict:
                attempts -= 1
                if attempts <= 0:
                    raise
                logger.info("%s; trying again", conflict)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by small appends into one part of evenly sized files."""
        self.write(lambda txn: txn.replace(name, txn[name].hint("rebalance")))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, and a full listing is unbounded."""
        latest, step = self._known_version, 1
        while step:
            if self.folder.exists(_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._known_version = latest
        return latest


def _manifest_path(version_no: int) -> str:
    return f"_versions/{version_no}/manifest.json"


def _options(file_format: str) -> dict[str, str]:
    return JSON_OPTIONS if file_format == "json" else {}
