"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Some queries also accept ``settings`` and an ``output`` folder. Rerunning a query with the same
output folder overwrites its tables, except that delivery loads only add new data. If ``output`` is
omitted, the query uses a new work folder under ``spark.checkpoint.dir``.

Each module's ``_sql`` counterpart provides equivalent DuckDB SQL, used as a reference in tests.
"""
