"""End-to-end jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a companion ``<module>_sql`` with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
