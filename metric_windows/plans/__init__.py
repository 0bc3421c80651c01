"""Predefined jobs over an ``Archive``. Each takes a SparkSession and the archive directory and returns a DataFrame.

Jobs that write output take a ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Reruns
with the same ``work_dir`` are idempotent: streams resume from their checkpoint, and no job duplicates its output.

Each job module has a matching ``_sql`` module with independent reference queries for the tests.
"""
