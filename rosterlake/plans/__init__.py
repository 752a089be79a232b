"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` points to either the raw feeds (Parquet tables or landed files) or a loaded warehouse.
Decimal columns are returned as doubles. Each query with an exact result has an equivalent DuckDB
`.sql` file alongside it, and the tests verify that both produce the same output.
"""
