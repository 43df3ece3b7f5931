-- Departments whose hires over all years exceed the mean of the report's year.
SELECT hire_year AS report_year,
       hired AS hires,
       struct(id, department, hired) AS record
FROM {departments_above_mean}
ORDER BY report_year, hires DESC, record.id
