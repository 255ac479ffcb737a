"""Batch jobs, grouped by subject area.

Each job is a function that takes DataFrames. Its ``run_<name>(spark, data_dir)`` entry point runs it
on a directory of Parquet tables, and ``<name>.sql``, where present, is the equivalent DuckDB query.
Entry points of jobs that write tables accept a ``store`` output directory; without one, the tables
are temporary and last only for the lifetime of the application.
"""
