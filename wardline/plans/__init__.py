"""End-to-end jobs composed from the operators.

Each module defines configurable stages, followed by predefined jobs that run them with standard settings. A job has
the signature ``job(spark, data_dir)`` and returns its main result. Jobs that write tables also accept ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests compare with the Spark results.
"""
