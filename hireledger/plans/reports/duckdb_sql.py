"""Independent DuckDB SQL implementations of the reports, used as reference results in tests."""

from hireledger.functions.duckdb_sql import parse_timestamp_ntz
from hireledger.plans.batches.duckdb_sql import APPENDED

FACTS = f"""
dated AS (SELECT *, {parse_timestamp_ntz("datetime")} AS hired_at FROM hired_employees),
facts AS (
    SELECT h.*, year(hired_at)::INT AS hire_year, quarter(hired_at)::INT AS hire_quarter,
           d.id AS known_department, d.department, j.job
    FROM dated h LEFT JOIN departments d ON d.id = h.department_id LEFT JOIN jobs j ON j.id = h.job_id),
counted AS (SELECT * FROM facts WHERE hired_at IS NOT NULL),
yearly AS (
    SELECT known_department AS id, hire_year, department, count(DISTINCT counted.id) AS hired
    FROM counted GROUP BY known_department, hire_year, department),
totals AS (SELECT id, department, sum(hired)::BIGINT AS hired FROM yearly GROUP BY id, department)"""

QUARTER_COUNTS = ", ".join(
    f"count(DISTINCT id) FILTER (quarter(hired_at) = {n}) AS q{n}" for n in (1, 2, 3, 4)
)

HIRES_BY_QUARTER = f"""
WITH {FACTS}
SELECT department, job, {QUARTER_COUNTS} FROM counted WHERE hire_year = 2021
GROUP BY department, job ORDER BY department NULLS FIRST, job NULLS FIRST"""

HIRES_BY_QUARTER_FOLDED_NAMES = f"""
WITH {FACTS}
SELECT lower(rtrim(department, ' ')) AS department, lower(rtrim(job, ' ')) AS job, {QUARTER_COUNTS}
FROM counted WHERE hire_year = 2021 GROUP BY 1, 2"""

DEPARTMENTS_ABOVE_MEAN = f"""
WITH {FACTS}
SELECT * FROM totals WHERE hired > (SELECT avg(hired) FROM yearly WHERE hire_year = 2021) ORDER BY hired DESC"""

HIRES_PER_DEPARTMENT_YEAR = f"""
WITH {FACTS}
SELECT y.*, t.hired AS hired_all_years FROM yearly y JOIN totals t ON t.id IS NOT DISTINCT FROM y.id"""

MEAN_HIRES_PER_YEAR = f"""
WITH {FACTS},
means AS (
    SELECT hire_year, sum(hired)::BIGINT AS hired, count(*) AS hiring_groups,
           floor(avg(yearly.hired))::BIGINT AS mean_hired
    FROM yearly GROUP BY hire_year)
SELECT *, (SELECT count(*) FROM totals t WHERE t.hired > mean_hired) AS groups_above FROM means"""

DEPARTMENTS_ABOVE_OWN_YEAR_MEAN = f"""
WITH {FACTS}
SELECT hire_year, id, department, hired, avg(hired) OVER (PARTITION BY hire_year) AS mean_hired
FROM yearly QUALIFY hired > mean_hired"""

HIRING_SUBTOTALS = f"""
WITH {FACTS}
SELECT CASE grouping(hire_year, department, job)
           WHEN 0 THEN 'job' WHEN 1 THEN 'department' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       hire_year, department, job, {QUARTER_COUNTS}, count(*) AS hired
FROM counted GROUP BY ROLLUP (hire_year, department, job)"""

TOP_JOBS_PER_DEPARTMENT = f"""
WITH {FACTS}
SELECT hire_year, department,
       (row_number() OVER (PARTITION BY hire_year, department ORDER BY count(*) DESC, job))::INT AS place,
       job, count(*) AS hired, count(*) / sum(count(*)) OVER (PARTITION BY hire_year, department) AS share
FROM counted WHERE department IS NOT NULL AND job IS NOT NULL
GROUP BY hire_year, department, job QUALIFY place <= 3"""

HIRING_GROWTH_BY_QUARTER = f"""
WITH {FACTS},
cells AS (
    SELECT known_department AS department_id, hire_year, hire_quarter, count(*) AS hired FROM counted GROUP BY 1, 2, 3)
SELECT c.*, coalesce(b.hired, 0) AS year_before, (c.hired - b.hired) / b.hired AS growth,
       (sum(c.hired) OVER (PARTITION BY c.department_id ORDER BY c.hire_year, c.hire_quarter))::BIGINT AS hired_to_date
FROM cells c LEFT JOIN cells b ON b.department_id IS NOT DISTINCT FROM c.department_id
    AND b.hire_year = c.hire_year - 1 AND b.hire_quarter = c.hire_quarter"""

BUILD_HIRE_FACTS = f"""
WITH {FACTS}
SELECT id, name, hired_at, hire_year, hire_quarter, department_id, department, job_id, job FROM facts"""

RUN_NAMED_REPORTS = rf"""
WITH {FACTS},
answers AS (
    SELECT 'employees-by-quarter' AS report_name, hire_year, count(DISTINCT (department, job)) AS row_count,
           count(*) AS hires
    FROM counted GROUP BY hire_year
    UNION ALL
    SELECT 'employees-hired', hire_year, count(*), sum(t.hired)::BIGINT
    FROM (SELECT hire_year, avg(hired) AS mean FROM yearly GROUP BY hire_year) JOIN totals t ON t.hired > mean
    GROUP BY hire_year),
asked AS (
    SELECT DISTINCT request_id, report_name,
           nullif(try_cast(regexp_extract(year_text, '^ *([+-]?\d{{1,9}}) *$', 1) AS INT), 0) AS hire_year,
           CASE WHEN coalesce(report_name, '') NOT IN ('employees-by-quarter', 'employees-hired') THEN 'unknown_report'
                WHEN hire_year IS NULL THEN 'bad_year' ELSE 'ok' END AS status
    FROM report_requests)
SELECT request_id, status, CASE WHEN status = 'ok' THEN hire_year END AS report_year,
       CASE WHEN status = 'ok' THEN coalesce(row_count, 0) END AS row_count,
       CASE WHEN status = 'ok' THEN coalesce(hires, 0) END AS hires
FROM asked LEFT JOIN answers USING (report_name, hire_year)"""

REFRESH_QUARTER_REPORT = f"""
WITH {FACTS}, {APPENDED},
names AS (
    SELECT 'departments' AS table_name, * FROM departments UNION ALL SELECT 'jobs', * FROM jobs
    UNION ALL SELECT table_name, id, name FROM appended),
everyone AS (
    SELECT id, hired_at, department, job, false AS is_new FROM counted
    UNION ALL
    SELECT a.id, {parse_timestamp_ntz("a.datetime")}, d.department, j.department, true
    FROM appended a JOIN names d ON d.table_name = 'departments' AND d.id = a.department_id
    JOIN names j ON j.table_name = 'jobs' AND j.id = a.job_id)
SELECT year(hired_at)::INT AS hire_year, department, job, {QUARTER_COUNTS}, count(*) FILTER (is_new) AS added
FROM everyone GROUP BY 1, 2, 3"""
