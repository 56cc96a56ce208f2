"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

Queries that write output use a new scratch directory and return the data read back from it. Each
module has a companion `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
