"""Built-in queries over a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that can be expressed in plain SQL are followed by a constant with the DuckDB reference SQL.
It shares no partitioning or pruning logic with the Spark code, and the tests compare their results.
"""
