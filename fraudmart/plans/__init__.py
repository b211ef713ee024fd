"""Predefined jobs that run on a directory of bank tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output do so under
their ``out`` argument, by default a new directory under ``spark.checkpoint.dir``. Input tables are
never modified. For jobs with an exact expected result, ``sql/`` holds a reference SQL query.
"""
