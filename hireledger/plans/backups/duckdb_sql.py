"""Independent DuckDB SQL reference queries that the tests compare with the backup jobs' results."""

STORED = """
stored AS (
    SELECT 'hired_employees' AS table_name, * FROM hired_employees
    UNION ALL SELECT 'departments', *, NULL, NULL, NULL FROM departments
    UNION ALL SELECT 'jobs', *, NULL, NULL, NULL FROM jobs)"""

SAVED = f"""{STORED},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY taken_at DESC, backup_id DESC) AS age
    FROM backup_files WHERE table_name IN ('departments', 'jobs', 'hired_employees')),
saved AS (
    SELECT *, id IS NULL OR count(*) OVER (PARTITION BY backup_id, id) > 1 AS bad_key,
           coalesce(length(name) > 255, table_name <> 'hired_employees') OR coalesce(length(datetime) > 100, false)
               AS bad_value,
           department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments)
               OR job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs) AS orphan
    FROM (
        SELECT 'hired_employees' AS table_name, * EXCLUDE (badge) FROM backup_hires
        UNION ALL SELECT 'departments', *, NULL, NULL, NULL FROM backup_departments
        UNION ALL SELECT 'jobs', *, NULL, NULL, NULL FROM backup_jobs
    ) JOIN listed USING (backup_id, table_name)),
saved_hires AS (SELECT * FROM saved WHERE table_name = 'hired_employees'),
citations AS (
    SELECT 'departments' AS table_name, department_id AS id FROM hired_employees WHERE department_id IS NOT NULL
    UNION ALL SELECT 'jobs', job_id FROM hired_employees WHERE job_id IS NOT NULL),
stranded AS (
    SELECT backup_id, count(*) AS hires FROM listed JOIN citations USING (table_name)
    ANTI JOIN saved USING (backup_id, id) GROUP BY backup_id),
audits AS (
    SELECT backup_id, l.table_name, count(record_no) AS records, count(*) FILTER (bad_key) AS bad_keys,
           count(*) FILTER (bad_value) AS bad_values, coalesce(max(hires), count(*) FILTER (orphan)) AS orphans,
           CASE WHEN records = 0 THEN 'empty' WHEN bad_keys + bad_values + orphans > 0 THEN 'refused'
                ELSE 'restorable' END AS status
    FROM listed l LEFT JOIN saved USING (backup_id) LEFT JOIN stranded USING (backup_id)
    GROUP BY backup_id, l.table_name)"""

_VALUES = "name, datetime, department_id, job_id"

# Backup paths include the backup timestamp, so only the rows can be compared.
BACKED_UP_ROWS = f"WITH {STORED} SELECT * FROM stored"

BACKUP_CONVERT_TYPES = """
SELECT note_id, employee_id, try(decode(n.payload)) AS payload, epoch_us(n.written_at) // 1000 AS written_at,
       n.payload IS NOT NULL AND try(decode(n.payload)) IS NULL AS undecodable
FROM hire_notes n"""

BACKUP_RESTORE_DRILL = f"""
WITH {STORED}
SELECT table_name, count(id) AS stored_rows, count(id) AS restored_rows, 0::BIGINT AS differing_rows,
       width * count(id) - count(id) - count(name) - count(datetime) - count(department_id) - count(job_id)
           AS null_cells,
       (coalesce(sum(length(name)), 0) + coalesce(sum(length(datetime)), 0))::BIGINT AS text_chars
FROM (VALUES ('departments', 2), ('jobs', 2), ('hired_employees', 5)) t (table_name, width)
LEFT JOIN stored USING (table_name) GROUP BY table_name, width"""

AUDIT_SNAPSHOTS = f"WITH {SAVED} SELECT * FROM audits"

_CHANGED = ", ".join(
    f"if(b.{name} IS DISTINCT FROM h.{name}, '{name}', NULL)"
    for name in _VALUES.split(", ")
)

INCREMENTAL_BACKUP = f"""
WITH {SAVED},
base AS (
    SELECT * FROM saved_hires WHERE age = 1 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1)
SELECT coalesce(h.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'insert' WHEN h.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       h.* EXCLUDE (id), if(change = 'update', concat_ws(',', {_CHANGED}), NULL) AS changed_columns
FROM base b FULL JOIN hired_employees h ON h.id = b.id WHERE changed_columns IS DISTINCT FROM ''"""

MERGE_SNAPSHOT_INTO_TABLE = f"""
WITH {SAVED},
usable AS (
    SELECT id, {_VALUES} FROM saved_hires WHERE age = 1 AND id IS NOT NULL AND NOT bad_value AND NOT orphan
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1),
changed AS (SELECT * FROM usable EXCEPT SELECT * FROM hired_employees)
SELECT *, if(id IN (SELECT id FROM hired_employees), 'reverted', 'recovered') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM hired_employees ANTI JOIN changed USING (id)"""

HIRE_HISTORY_FROM_SNAPSHOTS = f"""
WITH {SAVED},
series AS (
    SELECT backup_id, taken_at, row_number() OVER (ORDER BY taken_at, backup_id) AS step
    FROM (SELECT DISTINCT backup_id, taken_at FROM saved_hires)),
states AS (
    SELECT id, {_VALUES}, step FROM saved_hires JOIN series USING (backup_id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY backup_id, id ORDER BY record_no DESC) = 1),
islands AS (SELECT *, step - row_number() OVER (PARTITION BY id, {_VALUES} ORDER BY step) AS island FROM states),
versions AS (SELECT id, {_VALUES}, island, min(step) AS first_step, max(step) AS last_step FROM islands GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY first_step))::INT AS version_no, {_VALUES},
       a.taken_at AS valid_from, b.taken_at AS valid_to
FROM versions JOIN series a ON a.step = first_step LEFT JOIN series b ON b.step = last_step + 1"""

CHECK_PRIMARY_KEYS = f"""
WITH {SAVED}
SELECT backup_id, id, table_name, if(id IS NULL, 'null_key', 'repeated') AS problem, count(*) AS records,
       count(DISTINCT ({_VALUES})) AS variants, min(record_no) AS first_record_no
FROM saved WHERE bad_key GROUP BY ALL"""

CHECK_FOREIGN_KEYS = f"""
WITH {SAVED},
hires AS (
    SELECT backup_id, record_no AS row_no, id, department_id, job_id FROM saved_hires
    UNION ALL SELECT NULL, id, id, department_id, job_id FROM hired_employees)
SELECT backup_id, row_no, 'department_id' AS column_name, id, department_id AS missing_id
FROM hires WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments)
UNION ALL
SELECT backup_id, row_no, 'job_id', id, job_id
FROM hires WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs)"""

CHECK_COLUMN_RULES = f"""
WITH {SAVED},
named AS (SELECT *, if(table_name = 'hired_employees', 'name', rtrim(table_name, 's')) AS column_name FROM saved),
numbers AS (
    UNPIVOT (SELECT backup_id, record_no, table_name, id, department_id, job_id FROM saved)
    ON id, department_id, job_id INTO NAME column_name VALUE number)
SELECT backup_id, record_no, column_name, table_name, if(name IS NULL, 'null_value', 'too_long') AS problem,
       length(name) AS measure
FROM named WHERE length(name) > 255 OR name IS NULL AND column_name <> 'name'
UNION ALL
SELECT backup_id, record_no, 'datetime', table_name, 'too_long', length(datetime)
FROM saved WHERE length(datetime) > 100
UNION ALL
SELECT backup_id, record_no, column_name, table_name, 'out_of_range', number
FROM numbers WHERE number NOT BETWEEN -2147483648 AND 2147483647"""
