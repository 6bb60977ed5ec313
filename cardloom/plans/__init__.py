"""Runnable batch jobs and reports.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory
contains reference SQL queries, named after their jobs, that the tests compare results against.
"""
