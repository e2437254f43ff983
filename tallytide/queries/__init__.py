"""Ready-to-run queries that apply each job, with standard parameters, to a data directory's tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write use a new directory
under `spark.checkpoint.dir` and return the data read back from it; `data_dir` is never modified.
The `sql` directory holds DuckDB reference implementations of most queries for the tests.
"""
