"""Independent DuckDB SQL implementations of the quality jobs, used as reference results in tests."""

from hireledger.plans.batches.duckdb_sql import APPENDED
from hireledger.plans.csv_loads.duckdb_sql import LOADED
from hireledger.plans.reports.duckdb_sql import FACTS
from hireledger.tables import TABLES

_PROFILE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count, min({measure}) AS low, max({measure}) AS high
FROM {table}"""

PROFILE_STORED_COLUMNS = " UNION ALL ".join(
    _PROFILE.format(
        table=table.name,
        column=f.name,
        measure=f.name if f.is_integer else f"length({f.name})",
    )
    for table in TABLES
    for f in table.fields
)

AUDIT_HIRE_DATES = f"""
WITH {FACTS}
SELECT regexp_replace(datetime, '[0-9]', '9', 'g') AS layout, hired_at IS NOT NULL AS is_valid, count(*) AS hires,
       min(id) AS first_id, min(hired_at) AS earliest, max(hired_at) AS latest
FROM dated GROUP BY ALL"""

_USAGE = """
SELECT '{table}' AS table_name, d.id, d.{name} AS name, count(h.id) AS hires, count(h.id) - count(hired_at) AS undated,
       min(hired_at) AS first_hired, max(hired_at) AS last_hired
FROM {table} d LEFT JOIN dated h ON h.{name}_id = d.id GROUP BY ALL"""

DIMENSION_USAGE = f"""
WITH {FACTS} {_USAGE.format(table="departments", name="department")}
UNION ALL {_USAGE.format(table="jobs", name="job")}"""

DEDUPLICATE_HIRES = """
SELECT min(id) AS id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees WHERE name IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
UNION ALL SELECT *, 1 FROM hired_employees WHERE name IS NULL OR datetime IS NULL"""

MERGE_DUPLICATE_DIMENSIONS = """
WITH d AS (SELECT id, min(id) OVER (PARTITION BY lower(rtrim(department, ' '))) AS survivor FROM departments),
j AS (SELECT id, min(id) OVER (PARTITION BY lower(rtrim(job, ' '))) AS survivor FROM jobs)
SELECT h.id, coalesce(d.survivor, h.department_id) AS department_id, coalesce(j.survivor, h.job_id) AS job_id,
       coalesce(d.survivor <> d.id OR j.survivor <> j.id, false) AS moved
FROM hired_employees h LEFT JOIN d ON d.id = h.department_id LEFT JOIN j ON j.id = h.job_id"""

# DuckDB's built-in edit distance counts bytes, so the single-edit check is implemented over code points.
LINK_REPEATED_HIRES = f"""
WITH RECURSIVE {FACTS},
keyed AS (
    SELECT id, department_id, job_id, lower(trim(name, ' ')) AS folded, hired_at::DATE AS day FROM dated
    WHERE length(folded) >= 8 AND day NOTNULL AND department_id NOTNULL AND job_id NOTNULL),
members AS (SELECT *, min(id) OVER (PARTITION BY department_id, job_id, folded, day) AS entry FROM keyed),
entries AS (SELECT * EXCLUDE (id), count(*) AS hires FROM members GROUP BY ALL),
near AS MATERIALIZED (
    SELECT a.entry AS a, b.entry AS b, a.folded AS x, b.folded AS y
    FROM entries a JOIN entries b USING (department_id, job_id)
    WHERE abs(a.day - b.day) <= 7 AND a.entry <> b.entry AND abs(length(x) - length(y)) <= 1),
links AS MATERIALIZED (
    SELECT a, b FROM near
    WHERE list_bool_or(list_transform(range(length(x) + 1), lambda i: left(x, i) = left(y, i) AND (
        substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))))),
reached (entry, other) AS (SELECT entry, entry FROM entries UNION SELECT entry, b FROM reached JOIN links ON a = other),
grouped AS (
    SELECT r.entry, min(other) AS group_id, sum(hires)::BIGINT AS group_size
    FROM reached r JOIN entries e ON e.entry = other GROUP BY r.entry)
SELECT id, coalesce(group_id, id) AS group_id, coalesce(group_size, 1) AS group_size
FROM hired_employees LEFT JOIN members USING (id) LEFT JOIN grouped USING (entry)"""

INTAKE_ROW_ACCOUNTING = f"""
WITH {LOADED}, {APPENDED},
units AS (
    SELECT 'csv' AS channel, 'hired_employees' AS table_name, status, records AS offered, inserted, rejected
    FROM file_outcomes
    UNION ALL SELECT 'api', table_name, status, offered, inserted, rejected FROM outcomes)
SELECT channel, table_name, count(status) AS units, count(*) FILTER (status = 'failed') AS failed_units,
       coalesce(sum(u.offered), 0)::BIGINT AS offered, coalesce(sum(u.inserted), 0)::BIGINT AS inserted,
       coalesce(sum(u.rejected), 0)::BIGINT AS rejected,
       coalesce(sum(u.offered - u.rejected) FILTER (status = 'failed'), 0)::BIGINT AS rolled_back
FROM (
    VALUES ('csv', 'hired_employees'), ('api', 'hired_employees'), ('api', 'departments'), ('api', 'jobs')
) accounts (channel, table_name)
LEFT JOIN units u USING (channel, table_name) GROUP BY ALL"""

# Exact counts used to validate the name sketch estimates.
DISTINCT_NAMES = f"""
WITH {FACTS}
SELECT ['department_year', 'department', 'year', 'all'][grouping(known_department, hire_year) + 1] AS grain,
       known_department AS department_id, hire_year, count(*) AS hires,
       count(DISTINCT lower(trim(name, ' '))) AS distinct_names
FROM counted WHERE trim(name, ' ') <> '' GROUP BY CUBE (known_department, hire_year) HAVING count(*) > 0"""

NAME_COUNTS = "SELECT lower(trim(name, ' ')), count(*) FROM hired_employees WHERE name IS NOT NULL GROUP BY ALL"
