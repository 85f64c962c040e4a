"""Predefined analyses over a directory of tables, each a function of `(spark, data_dir)`.

Analyses that write data also take an `output` directory, which defaults to a new one under
`spark.checkpoint.dir`. Each `*_sql` module holds DuckDB reference queries for the corresponding
analysis module, which the tests use as an independent check.
"""
