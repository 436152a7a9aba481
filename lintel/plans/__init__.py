"""Batch jobs, organised by domain.

Each module has DataFrame transformations, which contain the logic, and jobs that take ``(spark, data_dir)``,
read the input tables, write their output to the warehouse and return the result. Each ``sql`` module
provides independent DuckDB reference queries, which the tests compare with the Spark results.
"""
