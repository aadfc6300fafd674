"""Predefined queries over a data directory. Each takes a Spark session and that directory, and returns a DataFrame.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in the DuckDB dialect. This reference
SQL is written for clarity rather than scale, and the tests validate the query against it.

Queries that run a batch or streaming job write to a new subdirectory of ``spark.checkpoint.dir`` and return the
output read back from it.
"""
