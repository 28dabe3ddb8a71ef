"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the jobs in ``plans`` and ``streaming`` directly to
choose the output path.

Where a query can be expressed in plain SQL, an adjacent ``..._SQL`` constant provides a DuckDB
reference implementation, written for clarity rather than scale. The tests compare each query against it.
"""
