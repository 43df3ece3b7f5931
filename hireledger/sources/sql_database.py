"""Read and write tables in an external SQL database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import is_single_process, new_scratch_path
from hireledger.tables import KEY, TABLES

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.hireledger.jdbc."
_DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "8"}


class _TableStats(NamedTuple):
    rows: int
    lowest_id: int | None
    highest_id: int | None


@dataclass(frozen=True)
class SqlDatabase:
    """A database of tables keyed by `id`. `options` are Spark's JDBC options: `url`, `user`, `password` and so on.

    `numPartitions` limits the number of concurrent connections. Each connection commits independently, so other
    clients can see partial writes.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> SqlDatabase:
        """The database whose options are the session's `spark.hireledger.jdbc.<option>` settings.

        Without a `url`, a single-process session gets an `embedded` one to try things out on. No other process
        could reach that, so a cluster must name its database.
        """
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" in options:
            return cls(spark, options)
        if not is_single_process(spark):
            raise ValueError(
                f"set {SETTING_PREFIX}url to a database that every executor can reach"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> SqlDatabase:
        """Create a Derby database in scratch space with empty stored tables. It runs in the driver JVM."""
        database = cls(
            spark,
            {
                "url": f"jdbc:derby:{new_scratch_path(spark).removeprefix('file:')};create=true"
            },
        )
        # Serialize writers with table locks and no lock timeout; in Derby this is much faster than page contention.
        database.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
        )
        for table in TABLES:
            database._clear(table.name, table.schema)
            database.execute(f"ALTER TABLE {table.name} LOCKSIZE TABLE")
        return database

    def replace(self, name: str, df: DataFrame) -> None:
        """Truncate the table and load `df`, preserving the table definition. Creates the table if it is missing."""
        self._clear(name, df.schema)
        self.append(name, df)

    def append(self, name: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Append `df` exactly once or not at all. Its ids must be greater than the table's maximum id.

        A task that fails just after committing is retried and inserts duplicates. The row count is therefore
        verified after the write, and a failure or count mismatch is rolled back by deleting the new id range.
        """
        existing = self._extent(name)
        incoming = _TableStats(*df.agg(F.count("*"), F.min(KEY), F.max(KEY)).first())
        if not incoming.rows:
            return
        if existing.rows and incoming.lowest_id <= existing.highest_id:
            raise ValueError(
                f"ids from {incoming.lowest_id} do not follow those in {name}, up to {existing.highest_id}"
            )
        rollback_sql = f"DELETE FROM {name} WHERE {self._key(name)} BETWEEN {incoming.lowest_id} AND {incoming.highest_id}"
        for _ in range(max_attempts):
            try:
                df.write.save(format="jdbc", mode="append", **self._options(name))
            except Exception:
                self.execute(rollback_sql)
                raise
            if self._extent(name).rows == existing.rows + incoming.rows:
                return
            logger.warning(
                "%s does not hold exactly the %d rows written; writing them again",
                name,
                incoming.rows,
            )
            self.execute(rollback_sql)
        raise RuntimeError(
            f"could not append exactly {incoming.rows} rows to {name}; is something else writing to it?"
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read the full table in parallel, partitioned by id range, keeping the database's column names.

        This lets reports and backups use the database in place of a warehouse version.
        """
        stats = self._extent(name)
        if not stats.rows:
            return self._reader(name).load()
        return self._reader(name).load(
            partitionColumn=KEY, lowerBound=stats.lowest_id, upperBound=stats.highest_id
        )

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows, which Spark's reader and writer do not support."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _clear(self, name: str, schema: StructType) -> None:
        empty_df = create_local_df(self.spark, [], schema)
        empty_df.write.save(
            format="jdbc", mode="overwrite", truncate=True, **self._options(name)
        )

    def _extent(self, name: str) -> _TableStats:
        key = self._key(name)
        query = f"(SELECT COUNT(*) AS n, MIN({key}) AS lowest, MAX({key}) AS highest FROM {name}) extent"
        return _TableStats(*self._reader(query).load().first())

    def _key(self, name: str) -> str:
        """Return the id column name in the table's casing, quoted for the database's JDBC dialect."""
        column = next(
            column
            for column in self._reader(name).load().columns
            if column.lower() == KEY
        )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        return dialect.quoteIdentifier(column)

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options(name))

    def _options(self, name: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "dbtable": name}
