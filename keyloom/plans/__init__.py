"""End-to-end batch jobs and reports over the raw input tables.

Each report is a function ``(spark, tables_dir) -> DataFrame`` over a folder
holding the parquet tables; each job (``run_*``) reads input paths, writes
its outputs and a quarantine of bad input rows.
"""
