"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the record history ``telemetry.parquet`` and, where a
job needs them, ``landing_lines.parquet`` (raw lines of newly landed daily
files) and ``browse_requests.parquet`` (record-grid requests). Reference
SQL beside a job states its result for DuckDB over the same tables.
"""
