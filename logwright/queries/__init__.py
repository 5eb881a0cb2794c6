"""Predefined queries over a data directory with the layout described in `logwright.sources.tables`.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new scratch directory.
Each query has a `*_SQL` constant with the equivalent DuckDB SQL, and the tests compare the two results.
"""
