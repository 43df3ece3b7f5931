"""Independent DuckDB SQL implementations of the batch request jobs, used as reference results in tests."""

from hireledger.functions.duckdb_sql import parse_timestamp_ntz

_EMPTY = """('null', 'false', '0', '0.0', '""', '[]', '{}')"""

ENVELOPES = f"""
requests AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM (SELECT DISTINCT * FROM batch_requests)),
envelopes AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.rows') = 'ARRAY' THEN json_array_length(doc, '$.rows')::BIGINT END AS row_count,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce((doc -> 'table_name')::VARCHAR, 'null') IN {_EMPTY} THEN 'missing_table_name'
                WHEN coalesce((doc -> 'rows')::VARCHAR, 'null') IN {_EMPTY} THEN 'missing_rows'
                WHEN row_count IS NULL THEN 'rows_not_list'
                WHEN row_count > 1000 THEN 'too_many_rows'
                WHEN (doc ->> 'table_name') NOT IN ('departments', 'jobs', 'hired_employees') THEN 'unknown_table'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN doc ->> 'table_name' END AS table_name
    FROM requests)"""

JUDGED = f"""{ENVELOPES},
elements AS (
    SELECT request_id, received_at, table_name, unnest(range(row_count))::INT AS row_index,
           unnest(json_extract(doc, '$.rows[*]')) AS element
    FROM envelopes WHERE status = 'ok'),
objects AS (SELECT * FROM elements WHERE json_type(element) = 'OBJECT'),
declared (table_name, key_name, wanted_type, place) AS (
    VALUES ('departments', 'department', 'string', 1), ('jobs', 'job', 'string', 1),
           ('hired_employees', 'name', 'string', 1), ('hired_employees', 'datetime', 'string', 2),
           ('hired_employees', 'department_id', 'integer', 4), ('hired_employees', 'job_id', 'integer', 5)),
entries AS (
    SELECT o.* EXCLUDE (element), e.key AS key_name, e.value ->> '$' AS text,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       WHEN 'DOUBLE' THEN 'number' ELSE lower(e.type) END AS json_type
    FROM objects o, json_each(o.element) e
    QUALIFY row_number() OVER (PARTITION BY request_id, row_index, e.key ORDER BY e.id DESC) = 1),
reasons AS (
    SELECT request_id, row_index, 0 AS place, 'not_object' AS reason
    FROM elements ANTI JOIN objects USING (request_id, row_index)
    UNION ALL
    SELECT request_id, row_index, -1, 'missing_keys:' || string_agg(key_name, ',' ORDER BY key_name)
    FROM objects JOIN declared USING (table_name) ANTI JOIN entries USING (request_id, row_index, key_name)
    GROUP BY request_id, row_index
    UNION ALL
    SELECT request_id, row_index, 0, 'unexpected_keys:' || string_agg(key_name, ',' ORDER BY key_name)
    FROM entries ANTI JOIN declared USING (table_name, key_name) GROUP BY request_id, row_index
    UNION ALL
    SELECT request_id, row_index, place, 'wrong_type:' || key_name
    FROM entries JOIN declared USING (table_name, key_name) WHERE json_type <> wanted_type
    UNION ALL
    SELECT request_id, row_index, 3, 'bad_format:datetime' FROM entries
    WHERE table_name = 'hired_employees' AND key_name = 'datetime' AND ({parse_timestamp_ntz("text")}) IS NULL),
judged AS (
    SELECT *, reasons IS NULL AS accepted
    FROM elements
    LEFT JOIN (
        SELECT request_id, row_index, string_agg(reason, ';' ORDER BY place) AS reasons FROM reasons GROUP BY ALL
    ) USING (request_id, row_index)
    LEFT JOIN (
        SELECT request_id, row_index, max(text) FILTER (place = 1) AS name, max(text) FILTER (place = 2) AS datetime,
               try_cast(max(text) FILTER (place = 4) AS BIGINT) AS department_id,
               try_cast(max(text) FILTER (place = 5) AS BIGINT) AS job_id
        FROM entries JOIN declared USING (table_name, key_name) WHERE json_type = wanted_type GROUP BY ALL
    ) USING (request_id, row_index))"""

_NEXT_ID = """coalesce((SELECT max(id) FROM stored s WHERE s.table_name = f.table_name), 0)
        + row_number() OVER (PARTITION BY table_name ORDER BY received_at, request_id, row_index)"""

APPENDED = f"""{JUDGED},
stored AS (
    SELECT 'departments' AS table_name, id FROM departments UNION ALL SELECT 'jobs', id FROM jobs
    UNION ALL SELECT 'hired_employees', id FROM hired_employees),
fitting AS (
    SELECT * FROM judged WHERE accepted QUALIFY max(length(name)) OVER (PARTITION BY request_id) <= 255),
sent_dimensions AS (SELECT *, {_NEXT_ID} AS id FROM fitting f WHERE table_name <> 'hired_employees'),
citable AS (
    SELECT table_name, id, TIMESTAMP '-infinity' AS since, 0 AS since_request FROM stored
    UNION ALL SELECT table_name, id, received_at, request_id FROM sent_dimensions),
orphaned AS (
    SELECT request_id FROM fitting f
    LEFT JOIN citable d ON d.table_name = 'departments' AND d.id = department_id
    LEFT JOIN citable j ON j.table_name = 'jobs' AND j.id = job_id
    WHERE f.table_name = 'hired_employees' AND (d.id IS NULL OR j.id IS NULL
        OR (d.since, d.since_request) > (received_at, request_id)
        OR (j.since, j.since_request) > (received_at, request_id))),
appended AS (
    SELECT * FROM sent_dimensions
    UNION ALL
    SELECT *, {_NEXT_ID} FROM fitting f
    WHERE table_name = 'hired_employees' AND request_id NOT IN (SELECT request_id FROM orphaned)),
outcomes AS (
    SELECT request_id, e.table_name,
           CASE WHEN count(*) FILTER (j.accepted) > count(a.id) THEN 'failed' ELSE e.status END AS status,
           count(a.id) AS inserted, count(j.reasons) AS rejected, count(row_index) AS offered
    FROM envelopes e LEFT JOIN judged j USING (request_id) LEFT JOIN appended a USING (request_id, row_index)
    GROUP BY request_id, e.table_name, e.status)"""

CHECK_ENVELOPES = (
    f"WITH {ENVELOPES} SELECT request_id, status, table_name, row_count FROM envelopes"
)

VALIDATE_HIRE_ROWS = f"""
WITH {JUDGED} SELECT request_id, row_index, accepted, reasons FROM judged WHERE table_name = 'hired_employees'"""

VALIDATE_DIMENSION_ROWS = f"""
WITH {JUDGED}
SELECT request_id, row_index, table_name, accepted, reasons, CASE WHEN accepted THEN name END AS name
FROM judged WHERE table_name <> 'hired_employees'"""

# Whitespace, key order and number formatting in `row_data` may vary, so parse it before comparing.
REJECTED_ELEMENTS = f"""
WITH {JUDGED}
SELECT request_id, row_index, table_name, received_at, reasons, coalesce(element::VARCHAR, 'null') AS row_data
FROM judged WHERE NOT accepted"""

INGEST_JSON_BATCHES = f"WITH {APPENDED} SELECT request_id, table_name, status, inserted, rejected FROM outcomes"

BATCH_APPENDED_ROWS = f"""
WITH {APPENDED} SELECT table_name, id, name, datetime, department_id, job_id, request_id, row_index FROM appended"""

BATCH_REFUSED_ROWS = f"""
WITH {APPENDED},
cited AS (
    SELECT request_id, received_at, row_index, unnest(['departments', 'jobs']) AS parent,
           unnest([department_id, job_id]) AS cited_id
    FROM judged WHERE accepted AND table_name = 'hired_employees')
SELECT request_id, row_index, if(table_name = 'hired_employees', 'name', rtrim(table_name, 's')) AS column_name,
       'too_long' AS problem, name AS bad_value
FROM judged WHERE accepted AND length(name) > 255
UNION ALL
SELECT request_id, row_index, rtrim(parent, 's') || '_id', 'unknown_id', cited_id::VARCHAR
FROM cited LEFT JOIN citable ON table_name = parent AND id = cited_id
WHERE id IS NULL OR (since, since_request) > (received_at, request_id)"""

REJECT_REASONS_BY_DAY = f"""
WITH {JUDGED},
dated AS (SELECT *, received_at::DATE AS received_on FROM elements),
sized AS (SELECT *, count(*) OVER (PARTITION BY received_on, table_name) AS day_size FROM dated)
SELECT received_on, table_name, reason, count(*) AS elements, count(DISTINCT request_id) AS requests,
       count(*) / max(day_size) AS share
FROM sized JOIN reasons USING (request_id, row_index) GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {JUDGED}
SELECT table_name, key_name, json_type, coalesce(json_type = wanted_type, false) AS expected, count(*) AS elements,
       count(DISTINCT request_id) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM entries LEFT JOIN declared USING (table_name, key_name) GROUP BY ALL"""

RESENT_BATCHES = f"""
WITH {APPENDED}
SELECT request_id, first_value(request_id) OVER sends AS first_request_id, row_number() OVER sends AS attempt,
       (epoch_us(received_at) - lag(epoch_us(received_at)) OVER sends) // 1000000 AS gap_seconds, inserted
FROM envelopes e JOIN outcomes USING (request_id) WHERE e.status = 'ok'
WINDOW sends AS (PARTITION BY body ORDER BY received_at, request_id) QUALIFY attempt > 1"""

_REPAIRED_ID = r"""try_cast(max(text) FILTER (key_name = '{0}' AND (
        json_type = 'integer' OR json_type = 'string' AND regexp_full_match(text, '\d{{1,18}}'))) AS BIGINT) AS {0}"""

REPAIR_REJECTED_HIRES = f"""
WITH {JUDGED},
repaired AS (
    SELECT request_id, row_index, max(text) FILTER (key_name = 'name' AND json_type = 'string') AS name,
           trim(max(text) FILTER (key_name = 'datetime' AND json_type = 'string'), ' ') AS datetime,
           {_REPAIRED_ID.format("department_id")}, {_REPAIRED_ID.format("job_id")}
    FROM entries SEMI JOIN reasons USING (request_id, row_index) WHERE table_name = 'hired_employees' GROUP BY ALL)
SELECT * FROM repaired
WHERE length(name) <= 255 AND ({parse_timestamp_ntz("datetime")}) IS NOT NULL
    AND department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs)"""

# Exact lags in ascending order, used to verify the approximate quantiles.
REPORTING_LAGS = f"""
WITH {JUDGED}
SELECT department_id, list_sort(list(received_at::DATE - ({parse_timestamp_ntz("datetime")})::DATE)) AS lags
FROM judged WHERE accepted AND department_id IN (SELECT id FROM departments) GROUP BY department_id"""
