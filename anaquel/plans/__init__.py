"""Batch jobs and reports, each a function that takes a Spark session and a data directory.

A report returns a DataFrame and publishes nothing. A job also takes ``out_dir``, publishes its
outputs there as one version of a :class:`anaquel.store.Store`, and returns its main result.
Without ``out_dir``, it publishes to a new directory under ``spark.checkpoint.dir``.
"""
