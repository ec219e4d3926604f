"""Predefined plans that run the jobs and reports against a data directory.

A plan is a function `(spark, data_dir) -> DataFrame`. It reads the tables in `plans.inputs` without
modifying them and writes any output to scratch space. Where the result can be expressed in SQL,
`sql/<plan>.sql` provides an independent reference query in DuckDB's dialect.
"""
