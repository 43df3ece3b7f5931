"""CSV load definitions, record parsing and validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions import csv_fields
from hireledger.functions.conditions import any_of
from hireledger.functions.text import concat_matching_names
from hireledger.operators.constraints import (
    is_too_long,
    violates_foreign_key,
    explode_violations,
    join_parent_tables,
)
from hireledger.operators.lookups import broadcast_if_small
from hireledger.operators.shaping import with_column_once
from hireledger.sources.csv_files import CsvSource, path_contains
from hireledger.tables import KEY, TABLES, Field, Table, TableProvider, get_table


@dataclass(frozen=True)
class CsvLoad:
    """Configuration for loading the files whose path contains `file_name` into `table`.

    `file_columns` names the fields by position, and `insert_columns` selects which of them are stored. The table
    generates new ids unless `id` is an insert column.
    """

    file_name: str
    table: Table
    file_columns: tuple[str, ...]
    insert_columns: tuple[str, ...]
    null_markers: tuple[str, ...] = csv_fields.NULL_MARKERS

    def __post_init__(self) -> None:
        if not self.file_name or not self.insert_columns:
            raise ValueError("a load needs a file name and at least one insert column")
        if len(set(self.file_columns)) < len(self.file_columns):
            raise ValueError(f"file columns repeat: {self.file_columns}")
        if unknown := set(self.insert_columns) - (
            set(self.file_columns) & set(self.table.columns)
        ):
            raise ValueError(
                f"insert columns must be in the files and in {self.table.name}: {sorted(unknown)}"
            )
        required = {
            field.name for field in self.table.value_fields if not field.nullable
        }
        if missing := required - set(self.insert_columns):
            raise ValueError(f"{self.table.name} cannot do without {sorted(missing)}")

    @classmethod
    def into(
        cls,
        table_name: str,
        file_name: str | None = None,
        file_columns: Sequence[str] | None = None,
        insert_columns: Sequence[str] | None = None,
    ) -> CsvLoad:
        """Create a load that defaults to files named `<table>.csv`, the table's column order and generated ids."""
        table = get_table(table_name)
        return cls(
            f"{table.name}.csv" if file_name is None else file_name,
            table,
            tuple(table.columns if file_columns is None else file_columns),
            tuple(table.value_columns if insert_columns is None else insert_columns),
        )

    @property
    def keeps_ids(self) -> bool:
        return KEY in self.insert_columns

    @property
    def insert_fields(self) -> list[Field]:
        return [
            field for field in self.table.fields if field.name in self.insert_columns
        ]


STANDARD_LOADS = tuple(CsvLoad.into(table.name) for table in TABLES)


def parse_records(
    source: CsvSource,
    files: DataFrame,
    columns: Sequence[str],
    null_markers: Sequence[str] = csv_fields.NULL_MARKERS,
) -> DataFrame:
    """Parse each non-blank line into a record with `file_id`, `line_no`, `is_utf8` and a `text` struct of fields."""
    fields = [
        csv_fields.unless_null_marker(F.col("fields")[index], null_markers).alias(name)
        for index, name in enumerate(columns)
    ]
    return with_column_once(
        source.records_of(files, len(columns)), "text", F.struct(*fields)
    ).drop("fields")


def preparse_source(
    source: CsvSource, loads: Sequence[CsvLoad] = STANDARD_LOADS
) -> CsvSource:
    """Return `source` with the files of all `loads` scanned and parsed in a single pass."""
    n_fields = max(len(load.file_columns) for load in loads)
    return source.parsed(
        n_fields, *[source.files_named(load.file_name) for load in loads]
    )


def scan_csv(source: CsvSource, file_name: str, columns: Sequence[str]) -> DataFrame:
    """Read all files matching `file_name` into one DataFrame of unvalidated string `columns` plus lineage columns."""
    files = source.files_named(file_name)
    records = parse_records(source, files, columns)
    return records.join(broadcast_if_small(files), "file_id").select(
        "file_id", "line_no", "file_path", "text.*"
    )


def match_files(
    source: CsvSource, loads: Sequence[CsvLoad] = STANDARD_LOADS
) -> DataFrame:
    """Return each listed file's target tables (`loaded_into`), near matches (`resembles`) and count of `records`.

    A file that matches two loads is loaded into both tables. A file whose path contains a table's name but not the
    load's file name is silently skipped by the load, and reported here under `resembles`.
    """
    normalized_path = F.regexp_replace(F.lower("file_path"), "[^a-z]", "")
    matches = {load.table.name: path_contains(load.file_name) for load in loads}
    near_matches = {
        name: normalized_path.contains(name.replace("_", "")) & ~matched
        for name, matched in matches.items()
    }
    records = source.records_of(source.listing, 1)
    return source.listing.join(
        records.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id",
        "file_path",
        F.nullif(concat_matching_names(matches), F.lit("")).alias("loaded_into"),
        F.nullif(concat_matching_names(near_matches), F.lit("")).alias("resembles"),
        F.coalesce("count", F.lit(0)).alias("records"),
    )


def read_records(
    source: CsvSource, load: CsvLoad, files: DataFrame | None = None
) -> DataFrame:
    """Read `files` with `parse_records`, defaulting to all files that match the load.

    Adds the table's typed columns, which are null if the load does not insert them or integer parsing fails,
    and a `rejected` flag, which is true if the raw value of any insert column is missing.
    """
    files = source.files_named(load.file_name) if files is None else files
    records = parse_records(source, files, load.file_columns, load.null_markers)
    typed_columns = {
        field.name: F.lit(None).cast(field.spark_type) for field in load.table.fields
    }
    for field in load.insert_fields:
        typed_columns[field.name] = (
            csv_fields.parse_integer(get_field_text(field))
            if field.is_integer
            else get_field_text(field)
        )
    rejected = any_of(get_field_text(field).isNull() for field in load.insert_fields)
    return records.withColumns({**typed_columns, "rejected": rejected})


def get_field_text(field: Field) -> Column:
    return F.col("text")[field.name]


def to_log_entries(
    records: DataFrame, files: DataFrame, load: CsvLoad, *extra_columns: str
) -> DataFrame:
    """Convert records to log entries with lineage columns, raw `fields` and the names of their `null_columns`.

    Fields are stored as a map so that loads with different columns can share one log.
    """
    fields = F.create_map(
        *[
            part
            for name in load.file_columns
            for part in (F.lit(name), F.col("text")[name])
        ]
    )
    null_columns = concat_matching_names(
        {field.name: get_field_text(field).isNull() for field in load.insert_fields}
    )
    return records.join(broadcast_if_small(files), "file_id").select(
        "file_id",
        "file_path",
        "line_no",
        fields.alias("fields"),
        null_columns.alias("null_columns"),
        *extra_columns,
    )


def get_field_error(field: Field) -> Column:
    """Return the field's error code, or null if its value is valid or missing. Requires `join_parent_tables` first."""
    if not field.is_integer:
        return F.when(is_too_long(field), "too_long")
    error = F.when(
        get_field_text(field).isNotNull() & F.col(field.name).isNull(), "not_integer"
    )
    return (
        error.when(violates_foreign_key(field), "unknown_id") if field.parent else error
    )


def with_rejection_flags(
    records: DataFrame, load: CsvLoad, tables: TableProvider
) -> DataFrame:
    """Add comma-separated `refused_columns` and flag non-UTF-8 or complete but invalid records as `refused`."""
    error_flags = {
        field.name: get_field_error(field).isNotNull() for field in load.insert_fields
    }
    refused = ~F.col("is_utf8") | (~F.col("rejected") & any_of(error_flags.values()))
    return join_parent_tables(records, load.insert_fields, tables).select(
        *records.columns,
        concat_matching_names(error_flags).alias("refused_columns"),
        refused.alias("refused"),
    )


def find_invalid_values(
    source: CsvSource, load: CsvLoad, tables: TableProvider
) -> DataFrame:
    """Return the `problem` and `bad_value` for each value in a complete record that causes its file to fail."""
    complete_records = read_records(source, load).filter(~F.col("rejected"))
    violations = {
        field.name: {
            "problem": get_field_error(field),
            "bad_value": get_field_text(field),
        }
        for field in load.insert_fields
    }
    return explode_violations(
        join_parent_tables(complete_records, load.insert_fields, tables),
        ["file_id", "line_no"],
        violations,
    )
