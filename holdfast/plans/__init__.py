"""Spark jobs. Each takes a Spark session and the source table directory, and returns a DataFrame.

Jobs that write results also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each NAME_sql module holds the DuckDB reference queries for the jobs in module NAME,
and the tests compare job output against them.
"""
