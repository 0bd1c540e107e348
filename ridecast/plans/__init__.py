"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job gives it a new base directory on the cluster's shared storage and returns
the job's output. The data directory is never modified.
"""
