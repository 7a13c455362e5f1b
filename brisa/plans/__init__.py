"""Batch jobs.

Each module defines functions that operate on DataFrames or a warehouse, followed by entry points of
the form ``job(spark, data_dir)``. An entry point treats the input tables in ``data_dir`` as read-only;
any writes go to a new scratch warehouse. The ``.sql`` file of the same name defines the expected
result as a DuckDB query.
"""
