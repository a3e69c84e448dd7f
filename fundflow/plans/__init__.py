"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a sandbox warehouse on top of the directory, so they preview the job's
output without modifying the source data.

``sql/`` contains equivalent DuckDB SQL, which tests use as a reference implementation.
"""
