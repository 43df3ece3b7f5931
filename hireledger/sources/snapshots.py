"""Read the catalog and records of backup snapshots stored in Avro files or landing tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.lookups import broadcast_if_small, filter_by_keys
from hireledger.runtime.filesystem import Folder
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import materialize
from hireledger.sources.avro import read_avro
from hireledger.sources.file_order import (
    folder_uri,
    relative_path,
    logical_file_path,
    with_positions,
    with_read_order,
    with_split_metadata,
)
from hireledger.tables import NAMESPACE, Table

_SNAPSHOT_PATH_PATTERN = (
    rf"^{NAMESPACE}/([^/]+)/\1_(\d{{4}})_(\d\d)_(\d\d)_(\d\d)_(\d\d)_(\d\d)\.avro\z"
)


def snapshot_path(table_name: str, taken_at: datetime) -> str:
    """Return a snapshot's path relative to the backup folder."""
    return f"{NAMESPACE}/{table_name}/{table_name}_{taken_at:%Y_%m_%d_%H_%M_%S}.avro"


def read_snapshot(
    spark: SparkSession, path: str, table: Table, numbered: bool = False
) -> DataFrame:
    """Read a snapshot file or folder with the table's schema, adding a 1-based `record_no` if `numbered`."""
    records_df = read_avro(spark, [path], table.schema)
    if not numbered:
        return records_df
    scan_df = materialize(with_read_order(with_split_metadata(records_df)))
    numbered_df = with_positions(scan_df, folder_uri(F.col("uri"), Folder(spark, path)))
    return numbered_df.select(F.col("position").alias("record_no"), *table.columns)


class Snapshots(ABC):
    """A snapshot source. `catalog` has one row per snapshot: `backup_id`, `table_name`, `taken_at` and `file_path`."""

    catalog: DataFrame

    def of(self, table: Table) -> DataFrame:
        """Return the catalog entries for `table`."""
        return self.catalog.filter(F.col("table_name") == table.name)

    def newest_first(self, table: Table) -> DataFrame:
        return self.of(table).orderBy(F.desc("taken_at"), F.desc("backup_id"))

    def newest(self, table: Table) -> DataFrame:
        """Return the catalog entry for the table's latest snapshot, or an empty DataFrame if there is none."""
        return self.newest_first(table).limit(1)

    @abstractmethod
    def records(
        self, table: Table, entries_df: DataFrame | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the records for the catalog entries in `entries_df`, defaulting to all of the table's snapshots.

        Returns `backup_id`, the table's columns and, if `numbered`, the position within the snapshot as `record_no`.
        """


class LandedSnapshots(Snapshots):
    """Snapshots backed by one landing table per stored table."""

    def __init__(self, catalog: DataFrame, landing_tables: Mapping[str, DataFrame]):
        self.catalog = catalog
        self.landed = landing_tables

    def records(
        self, table: Table, entries_df: DataFrame | None = None, numbered: bool = False
    ) -> DataFrame:
        df = filter_by_keys(
            self.landed[table.name],
            self.of(table) if entries_df is None else entries_df,
            "backup_id",
        )
        return df.select(
            "backup_id", *(["record_no"] if numbered else []), *table.columns
        )


class AvroSnapshots(Snapshots):
    """Avro snapshots in a backup folder. If no `catalog` is given, they are discovered by file name."""

    def __init__(
        self, spark: SparkSession, root: str, catalog: DataFrame | None = None
    ):
        self._spark = spark
        self.folder = Folder(spark, root)
        self.catalog = self._discover() if catalog is None else catalog

    def records(
        self, table: Table, entries_df: DataFrame | None = None, numbered: bool = False
    ) -> DataFrame:
        # Spark needs the paths to plan the scan. This collects only one row per backup, regardless of table size.
        entries = (
            (self.of(table) if entries_df is None else entries_df)
            .select("backup_id", "file_path")
            .collect()
        )
        columns = ["backup_id", *(["record_no"] if numbered else []), *table.columns]
        if not entries:
            null_long = F.lit(None).cast("long")
            empty_df = create_local_df(self._spark, [], table.schema)
            return empty_df.withColumns(
                {"backup_id": null_long, "record_no": null_long}
            ).select(columns)

        paths = sorted({self.folder.path(entry.file_path) for entry in entries})
        scan_df = read_avro(self._spark, paths, table.schema)
        backup_ids_df = broadcast_if_small(
            create_local_df(self._spark, entries, "backup_id long, file_key string")
        )
        file_key = logical_file_path(relative_path(F.col("uri"), self.folder))
        if numbered:
            records_df = with_positions(
                materialize(with_read_order(with_split_metadata(scan_df))), file_key
            )
        elif len(entries) == 1:
            return scan_df.withColumn(
                "backup_id", F.lit(entries[0].backup_id).cast("long")
            ).select(columns)
        else:
            records_df = with_split_metadata(scan_df).withColumn("file_key", file_key)
        return (
            records_df.join(backup_ids_df, "file_key")
            .withColumnRenamed("position", "record_no")
            .select(columns)
        )

    def _discover(self) -> DataFrame:
        uris = []
        if self.folder.exists(NAMESPACE):
            uris = read_avro(
                self._spark, [self.folder.path(NAMESPACE)], "id long"
            ).inputFiles()
        path = F.col("file_path")
        timestamp_str = F.regexp_replace(
            path, _SNAPSHOT_PATH_PATTERN, "$2-$3-$4 $5:$6:$7"
        )
        return (
            create_local_df(self._spark, [(uri,) for uri in uris], "uri string")
            .select(
                logical_file_path(relative_path(F.col("uri"), self.folder)).alias(
                    "file_path"
                )
            )
            .filter(path.rlike(_SNAPSHOT_PATH_PATTERN))
            .select(
                F.xxhash64(path).alias("backup_id"),
                F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, 1).alias("table_name"),
                timestamp_str.try_cast("timestamp_ntz").alias("taken_at"),
                path,
            )
            .distinct()
        )
