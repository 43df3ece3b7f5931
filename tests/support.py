"""Test data builders and assertion helpers. All people, files and requests in the tests are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hireledger import HIRES
from hireledger.runtime.literals import create_local_df
from hireledger.sources.csv_files import LandedCsv
from hireledger.sources.request_files import REQUEST_SCHEMA

START_TIME = datetime(2024, 3, 10)
VALID_HIRE = {
    "name": "Ana",
    "datetime": "2021-01-15T09:00:00Z",
    "department_id": 1,
    "job_id": 1,
}


def rows(df, *columns):
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, sorted ascending with nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_hires_df(spark, records):
    return create_local_df(spark, records, HIRES.schema)


def store_hires(warehouse, records):
    warehouse.write(
        lambda txn: txn.append(HIRES.name, make_hires_df(warehouse.spark, records))
    )
    return warehouse.current()


def make_hire(**overrides):
    return {**VALID_HIRE, **overrides}


def make_request_body(table_name, *records):
    return json.dumps({"table_name": table_name, "rows": records})


def requests(spark, bodies):
    """Build a DataFrame with one request per body, with IDs starting at 1 and timestamps one minute apart."""
    records = [
        (request_id, START_TIME + timedelta(minutes=request_id), body)
        for request_id, body in enumerate(bodies, 1)
    ]
    return create_local_df(spark, records, REQUEST_SCHEMA)


def generate_mutations(texts, alphabet, count):
    """Return distinct fuzz inputs: samples of `texts` with up to three character insertions, deletions or substitutions.

    New characters are drawn from `alphabet`.
    """
    rng, mutations = random.Random(0), set()
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


def make_landed_csv(spark, files):
    """Build a `LandedCsv` from `{path: lines}`. File IDs (starting at 1) and upload times follow insertion order."""
    file_rows = [
        (file_id, path, START_TIME + timedelta(days=file_id))
        for file_id, path in enumerate(files, 1)
    ]
    line_rows = [
        (file_id, *line)
        for file_id, content in enumerate(files.values(), 1)
        for line in enumerate(content, 1)
    ]
    return LandedCsv(
        create_local_df(
            spark,
            file_rows,
            "file_id long, file_path string, uploaded_at timestamp_ntz",
        ),
        create_local_df(
            spark, line_rows, "file_id long, line_no long, line_text string"
        ),
    )


def write_files(root, files):
    """Write `{path: lines or bytes}` under `root` and return `root` as a string."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content
            if isinstance(content, bytes)
            else "".join(f"{line}\n" for line in content).encode()
        )
    return str(root)


def write_parquet_atomically(df, path):
    """Write a Parquet file under a hidden name, then rename it so readers never see a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path.with_name("_uploading"))
    path.with_name("_uploading").rename(path)


def read_json_lines(directory):
    """Read the records from all JSON part files under `directory`, in path order."""
    paths = sorted(Path(directory).rglob("part-*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def run_sql(data_dir, sql) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))
