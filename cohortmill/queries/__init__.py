"""Predefined queries for the default study. Each takes a SparkSession and a folder of `<table>.parquet` inputs.

Queries that write output use a new workspace inside the session's shared folder. The `sql` folder holds independent
DuckDB SQL implementations of many of the queries; the tests compare the results of the two.
"""
