"""Predefined queries over a landing zone folder of Parquet tables.

Each query takes a SparkSession and the folder path. Queries that write use a new store in the
session's scratch space. Where a query can be expressed in SQL, the constant below its function
holds an independent DuckDB reference implementation, and the tests compare the two results.
"""
