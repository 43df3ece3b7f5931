-- Hires per department, job and quarter.
SELECT hire_year AS report_year,
       q1 + q2 + q3 + q4 AS hires,
       struct(department, job, q1 AS Q1, q2 AS Q2, q3 AS Q3, q4 AS Q4) AS record
FROM {quarter_report}
ORDER BY report_year, record.department, record.job
