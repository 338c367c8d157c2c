"""Predefined queries over a folder of the fleet's Parquet tables, called as `query(spark, folder)`.

Jobs that write output use a new path in the session's shared folder. Each module has a matching
`*_sql` module with an independent DuckDB SQL reference implementation for the tests.
"""
