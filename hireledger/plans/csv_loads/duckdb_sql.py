"""Independent DuckDB SQL reference queries that give the expected results of the CSV jobs in tests."""

from hireledger.functions.csv_fields import NULL_MARKERS
from hireledger.functions.duckdb_sql import parse_csv_integer

RECORDS = f"""
files AS (
    SELECT * FROM csv_files JOIN (VALUES ('departments'), ('jobs'), ('hired_employees')) t (table_name)
    ON contains(lower(file_path), table_name || '.csv')),
hire_files AS (SELECT * FROM files WHERE table_name = 'hired_employees'),
split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        .list_transform(lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)
        .list_transform(lambda x: CASE WHEN x NOT IN {("", *NULL_MARKERS)} THEN x END) AS f
    FROM csv_lines JOIN files USING (file_id) WHERE trim(line_text, ' ' || chr(9)) <> ''),
hire_records AS (
    SELECT *, {parse_csv_integer("f[1]")} AS source_id, f[2] AS name, f[3] AS datetime,
           {parse_csv_integer("f[4]")} AS department_id, {parse_csv_integer("f[5]")} AS job_id,
           list_count(f[2:5]) = 4 AS complete, length(f[2]) <= 255 AND length(f[3]) <= 100 AS fits
    FROM split WHERE table_name = 'hired_employees'),
dimension_records AS (
    SELECT *, {parse_csv_integer("f[1]")} AS source_id, f[2] AS name FROM split WHERE table_name <> 'hired_employees'
    QUALIFY coalesce(max(length(f[2])) OVER (PARTITION BY table_name, file_id), 0) <= 255),
new_dimensions AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY file_path, line_no) AS id
    FROM dimension_records WHERE name IS NOT NULL),
new_departments AS (SELECT * FROM new_dimensions WHERE table_name = 'departments'),
new_jobs AS (SELECT * FROM new_dimensions WHERE table_name = 'jobs')"""

_HIRE_LOAD = """
checked AS (
    SELECT *, coalesce(complete AND fits AND department_id IN (SELECT id FROM {departments})
                       AND job_id IN (SELECT id FROM {jobs}), false) AS storable
    FROM hire_records),
file_outcomes AS (
    SELECT file_id, hire_files.file_path,
           CASE WHEN count(*) FILTER (complete AND NOT storable) > 0 THEN 'failed' ELSE 'processed' END AS status,
           count(line_no) AS records, count(*) FILTER (NOT complete) AS rejected,
           CASE WHEN status = 'failed' THEN 0 ELSE records - rejected END AS inserted,
           records - rejected - inserted AS rolled_back
    FROM hire_files LEFT JOIN checked USING (file_id) GROUP BY file_id, hire_files.file_path),
new_hires AS (
    SELECT *, {last_id} + row_number() OVER (ORDER BY file_path, line_no) AS id
    FROM checked WHERE complete AND file_id IN (SELECT file_id FROM file_outcomes WHERE status = 'processed'))"""

_LAST_ID = "(SELECT coalesce(max(id), 0) FROM hired_employees)"
LOADED = f"{RECORDS}, {_HIRE_LOAD.format(departments='departments', jobs='jobs', last_id=_LAST_ID)}"
MIGRATED = f"{RECORDS}, {_HIRE_LOAD.format(departments='new_departments', jobs='new_jobs', last_id=0)}"

FILE_NAME_MATCH = """
WITH named AS (
    SELECT *, ['departments', 'jobs', 'hired_employees'] AS names,
           list_filter(names, lambda t: contains(lower(file_path), t || '.csv')) AS matched,
           list_filter(names, lambda t: t NOT IN matched
               AND contains(regexp_replace(lower(file_path), '[^a-z]', '', 'g'), replace(t, '_', ''))) AS alike
    FROM csv_files)
SELECT file_id, file_path, nullif(array_to_string(matched, ','), '') AS loaded_into,
       nullif(array_to_string(alike, ','), '') AS resembles,
       (SELECT count(*) FROM csv_lines l WHERE l.file_id = n.file_id AND trim(line_text, ' ' || chr(9)) <> '')
           AS records
FROM named n"""

LOAD_TOTALS = f"""
WITH {MIGRATED},
per_file AS (
    SELECT 'hired_employees' AS table_name, status = 'failed' AS failed, rejected, records - rejected AS complete
    FROM file_outcomes
    UNION ALL
    SELECT table_name, coalesce(max(length(f[2])), 0) > 255, count(line_no) - count(f[2]), count(f[2])
    FROM files LEFT JOIN split USING (table_name, file_id)
    WHERE table_name <> 'hired_employees' GROUP BY table_name, file_id)
SELECT table_name, count(*) FILTER (NOT failed) AS files_processed, count(*) FILTER (failed) AS files_failed,
       coalesce(sum(complete) FILTER (NOT failed), 0)::BIGINT AS rows_inserted,
       coalesce(sum(rejected), 0)::BIGINT AS rows_rejected,
       coalesce(sum(complete) FILTER (failed), 0)::BIGINT AS rows_rolled_back
FROM (VALUES ('departments'), ('jobs'), ('hired_employees')) t (table_name) LEFT JOIN per_file USING (table_name)
GROUP BY table_name"""

CSV_REJECTS = f"""
WITH {RECORDS}
SELECT table_name, file_id, line_no, f[1] AS source_id, name, datetime, f[4] AS department_id, f[5] AS job_id,
       array_to_string(list_filter(['name', 'datetime', 'department_id', 'job_id'], lambda c, i: f[i + 1] IS NULL), ',')
           AS null_columns
FROM hire_records WHERE NOT complete
UNION ALL
SELECT table_name, file_id, line_no, f[1], NULL, NULL, NULL, NULL, rtrim(table_name, 's')
FROM split WHERE table_name <> 'hired_employees' AND f[2] IS NULL"""

CSV_REFUSED_ROWS = f"""
WITH {RECORDS}, r AS (SELECT * FROM hire_records WHERE complete)
SELECT file_id, line_no, 'name' AS column_name, 'too_long' AS problem, name AS bad_value FROM r WHERE length(name) > 255
UNION ALL SELECT file_id, line_no, 'datetime', 'too_long', datetime FROM r WHERE length(datetime) > 100
UNION ALL
SELECT file_id, line_no, 'department_id', if(department_id IS NULL, 'not_integer', 'unknown_id'), f[4]
FROM r ANTI JOIN departments d ON d.id = department_id
UNION ALL
SELECT file_id, line_no, 'job_id', if(job_id IS NULL, 'not_integer', 'unknown_id'), f[5]
FROM r ANTI JOIN jobs j ON j.id = job_id"""

CSV_FILE_OUTCOMES = f"WITH {LOADED} SELECT * FROM file_outcomes"

RESUME_CSV_LOAD = f"""
WITH {LOADED},
runs AS (
    SELECT *, if(uploaded_at < '2024-01-22', 1, 2) AS run_no
    FROM file_outcomes JOIN csv_files USING (file_id, file_path)),
ended AS (SELECT *, ({_LAST_ID} + sum(inserted) OVER (ORDER BY run_no, file_path))::BIGINT AS reached FROM runs)
SELECT file_id, run_no, status, inserted, if(inserted > 0, reached - inserted + 1, NULL) AS first_id,
       if(inserted > 0, reached, NULL) AS last_id
FROM ended"""

UPSERT_CSV_BY_ID = f"""
WITH {LOADED},
winners AS (
    SELECT source_id AS id, name, datetime, department_id, job_id FROM checked WHERE storable AND source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY uploaded_at DESC, file_path DESC, line_no DESC) = 1),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM hired_employees)
SELECT *, if(id IN (SELECT id FROM hired_employees), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM hired_employees ANTI JOIN changed USING (id)"""

RECONCILE_CSV_WITH_TABLE = f"""
WITH {RECORDS},
sides AS (
    SELECT name, datetime, department_id, job_id, 'files' AS side FROM hire_records
    WHERE complete AND department_id IS NOT NULL AND job_id IS NOT NULL
    UNION ALL SELECT name, datetime, department_id, job_id, 'table' FROM hired_employees)
SELECT name, datetime, department_id, job_id, count(*) FILTER (side = 'files') AS in_files,
       count(*) FILTER (side = 'table') AS in_table
FROM sides GROUP BY ALL HAVING in_files <> in_table"""

MIGRATION_ID_DRIFT = f"""
WITH {MIGRATED}
SELECT r.table_name, r.file_id, r.line_no, r.source_id, r.name, own.id AS new_id, other.name AS now_named,
       r.source_id IS NOT NULL AND r.source_id IS DISTINCT FROM own.id AS drifted,
       (SELECT count(*) FROM new_hires h WHERE if(r.table_name = 'jobs', h.job_id, h.department_id) = r.source_id)
           AS hires
FROM dimension_records r
LEFT JOIN new_dimensions own USING (table_name, file_id, line_no)
LEFT JOIN new_dimensions other ON other.table_name = r.table_name AND other.id = r.source_id"""

MIGRATE_WITH_KEY_REMAP = f"""
WITH {RECORDS},
mapped AS (SELECT table_name, source_id, min(id) AS id, arg_min(name, id) AS name FROM new_dimensions GROUP BY ALL)
SELECT row_number() OVER (ORDER BY file_path, line_no) AS id, h.name, datetime, d.id AS department_id, j.id AS job_id,
       d.name AS department, j.name AS job
FROM hire_records h JOIN mapped d ON d.table_name = 'departments' AND d.source_id = h.department_id
JOIN mapped j ON j.table_name = 'jobs' AND j.source_id = h.job_id
WHERE fits"""

SQL_DATABASE_ROUND_TRIP = f"""
WITH {LOADED} SELECT * FROM hired_employees UNION ALL SELECT id, name, datetime, department_id, job_id FROM new_hires"""

# Exact Jaccard similarity of every file pair that shares a line, used to validate the estimates.
FILE_OVERLAPS = f"""
WITH {RECORDS},
contents AS (SELECT DISTINCT file_id, line_text FROM hire_records),
sized AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS size FROM contents)
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) / (max(a.size) + max(b.size) - count(*)) AS overlap
FROM sized a JOIN sized b ON a.line_text = b.line_text AND a.file_id < b.file_id GROUP BY ALL"""
