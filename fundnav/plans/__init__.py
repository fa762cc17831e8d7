"""Batch jobs that write to a warehouse: builds, test runs, publication, landing and merges.

Each job takes a ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
