"""ETL jobs, with one package per source system.

In each package, ``job.run`` is the entry point and takes paths. ``queries`` contains functions that take a SparkSession
and a folder of Parquet feeds, and ``sql`` contains independent DuckDB SQL implementations of them for the tests.
"""
