"""Batch jobs, grouped by domain.

In each package, `queries` runs the jobs over a dataset directory as `(spark, data_dir) -> DataFrame`, and
`duckdb_sql` provides independent reference implementations that the tests compare against.
"""
