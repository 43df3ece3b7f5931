"""Read and write Avro container files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireledger.runtime.filesystem import escape_glob
from hireledger.tables import NAMESPACE, Table

# The class ships with Spark; only the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def build_avro_schema(table: Table) -> str:
    """Build the table's Avro record schema as JSON, using null unions only for nullable fields."""
    fields = []
    for field in table.fields:
        avro_type = "long" if field.is_integer else "string"
        fields.append(
            {
                "name": field.name,
                "type": ["null", avro_type] if field.nullable else avro_type,
            }
        )
    return json.dumps(
        {
            "type": "record",
            "name": table.record_name,
            "namespace": NAMESPACE,
            "fields": fields,
        }
    )


def write_avro(df: DataFrame, path: str, table: Table | str) -> None:
    """Write Avro files to a new directory. A `Table` supplies the schema; a string sets only the record name."""
    writer = df.write.format(AVRO_FORMAT)
    if isinstance(table, Table):
        writer.save(path, avroSchema=build_avro_schema(table))
    else:
        writer.save(path, recordName=table, recordNamespace=NAMESPACE)


def read_avro(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Avro files or directories with the given `schema`.

    Each file is decoded with its writer schema and fields are matched by name, so one scan handles schema evolution:
    missing fields are null, extra fields are dropped, and 32-bit integers are widened.
    """
    return spark.read.load(
        [escape_glob(path) for path in paths],
        AVRO_FORMAT,
        schema,
        recursiveFileLookup=True,
    )
