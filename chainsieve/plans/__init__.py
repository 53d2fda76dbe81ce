"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the output
read back from it. The ``*_sql`` modules define the same results in DuckDB SQL, as independent
reference implementations for the tests.
"""
