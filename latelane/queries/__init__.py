"""Ready-to-run queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that can be expressed in SQL are paired with an equivalent DuckDB statement, which the tests
use as an independent reference implementation.
"""
