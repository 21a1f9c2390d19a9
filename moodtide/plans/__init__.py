"""Batch jobs.

Most take ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and return a DataFrame.
Jobs that write results also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. A job's companion ``*_sql`` module provides a reference implementation in
DuckDB SQL, and the tests compare the two.
"""
