"""Edge-case variants of a dataset directory, for end-to-end query tests."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.support import run_sql

_BACKUP_RECORDS_SQL = "SELECT * REPLACE (record_no * 7 - 20 AS record_no, {}) FROM {} ORDER BY hash(record_no)"

# Synthetic data quality issues: unknown and negative IDs, nulls, duplicates, timestamp ties, gaps and orphaned rows.
_EDGE_CASE_QUERIES = {
    "departments": "SELECT * FROM departments WHERE id NOT IN (40, 41) UNION ALL SELECT -3, ''",
    "jobs": "SELECT * FROM jobs",
    "hired_employees": """
        SELECT * REPLACE (id - 700 AS id, if(id % 11 = 0, NULL, name) AS name) FROM hired_employees
        UNION ALL SELECT 5000000000, 'First Ever', '0001-01-01', 0, -1
        UNION ALL SELECT 5000000001, 'Last Ever', '9999-12-31T23:59:59.999999999+18:00', -3, NULL
        UNION ALL SELECT 6000000000 + range, 'Loaded Often', '2021-03-14T02:30:00Z', 7, 8 FROM range(60)""",
    "hire_notes": "SELECT * REPLACE (if(note_id % 9 = 0, NULL, payload) AS payload) FROM hire_notes",
    "csv_files": r"""
        SELECT * REPLACE (uploaded_at + INTERVAL 60 DAY AS uploaded_at, CASE file_id
            WHEN 10 THEN '_old/hired_employees.csv' WHEN 17 THEN 'a:b/[x]*{y}?/.hired_employees.csv.gz'
            WHEN 25 THEN '../k=v/hired_employees.csv/part-00001' WHEN 26 THEN 'jobs.csv\#/hired_employees.csv '
            ELSE file_path END AS file_path)
        FROM csv_files WHERE file_id <> 27""",
    "csv_lines": "SELECT * REPLACE (line_no * 30011 - 500000 AS line_no) FROM csv_lines ORDER BY hash(line_no)",
    "batch_requests": """
        SELECT request_id - 100 AS request_id, received_at::DATE + INTERVAL 150 MINUTE AS received_at,
               if(request_id % 23 = 0, NULL, body) AS body
        FROM batch_requests, range(2) WHERE range = 0 OR request_id % 3 = 0""",
    "report_requests": "SELECT * FROM report_requests UNION ALL SELECT * FROM report_requests",
    "backup_files": """
        SELECT * REPLACE (if(backup_id = 18, 'Jobs', table_name) AS table_name,
                          date_trunc('month', taken_at)::TIMESTAMP AS taken_at)
        FROM backup_files WHERE backup_id <> 4 UNION ALL SELECT 99, 'departments', TIMESTAMP '2024-01-01', 'empty'""",
    "backup_hires": _BACKUP_RECORDS_SQL.format(
        "if(record_no % 13 = 0, NULL, name) AS name", "backup_hires"
    ),
    "backup_jobs": _BACKUP_RECORDS_SQL.format(
        "if(backup_id = 1, id // 2, id) AS id", "backup_jobs"
    ),
    "backup_departments": _BACKUP_RECORDS_SQL.format(
        "if(backup_id = 7, NULL, department) AS department", "backup_departments"
    ),
}


def write_variant(variant, data_dir, output_dir):
    """Write the `awkward` (edge-case) or `empty` variant of `data_dir` to `output_dir`."""
    for name, sql in _EDGE_CASE_QUERIES.items():
        table = run_sql(
            data_dir, sql if variant == "awkward" else f"SELECT * FROM {name} LIMIT 0"
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
