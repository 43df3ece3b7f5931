"""Single source of truth for the stored table definitions.

Spark and Avro schemas, JSON validation, CSV typing and constraint checks all derive from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

NAMESPACE = "migration_tables"
KEY = "id"


class TableProvider(Protocol):
    """Maps a table name to a DataFrame. Implemented by datasets, warehouse versions and plain dicts."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Field:
    """A column definition. A `date_text` is stored as the raw input string and parsed on demand."""

    name: str
    kind: Literal["integer", "text", "date_text"]
    nullable: bool = True
    max_length: int | None = None
    parent: str | None = None

    @property
    def is_integer(self) -> bool:
        return self.kind == "integer"

    @property
    def spark_type(self) -> LongType | StringType:
        return LongType() if self.is_integer else StringType()


KEY_FIELD = Field(KEY, "integer", nullable=False)


@dataclass(frozen=True)
class Table:
    """A table with a generated 64-bit primary key named `id`, followed by `value_fields`."""

    name: str
    record_name: str
    value_fields: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (KEY_FIELD, *self.value_fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def name_column(self) -> str:
        """The column that holds the department, job or employee name."""
        return self.value_fields[0].name

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.value_fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )


DEPARTMENTS = Table(
    "departments",
    "Department",
    (Field("department", "text", nullable=False, max_length=255),),
)
JOBS = Table("jobs", "Job", (Field("job", "text", nullable=False, max_length=255),))
HIRES = Table(
    "hired_employees",
    "HiredEmployee",
    (
        Field("name", "text", max_length=255),
        Field("datetime", "date_text", max_length=100),
        Field("department_id", "integer", parent=DEPARTMENTS.name),
        Field("job_id", "integer", parent=JOBS.name),
    ),
)
# Auxiliary table of free-text notes on hires. It can be loaded from files, but is not part of backups or requests.
NOTES = Table(
    "hire_notes",
    "HireNote",
    (Field("employee_id", "integer"), Field("payload", "text")),
)

DIMENSIONS = (DEPARTMENTS, JOBS)
# Load order: parent tables come before the tables that reference them.
TABLES = (*DIMENSIONS, HIRES)


def get_table(name: str) -> Table:
    """Look up a table by its exact name, with or without the namespace."""
    for table in TABLES:
        if name in (table.name, f"{NAMESPACE}.{table.name}"):
            return table
    raise ValueError(
        f"unknown table {name!r}; expected one of {[table.name for table in TABLES]}"
    )


def get_foreign_key_column(dimension: Table) -> str:
    """Return the foreign key column of the hires table that references `dimension`."""
    return next(
        field.name for field in HIRES.foreign_keys if field.parent == dimension.name
    )
