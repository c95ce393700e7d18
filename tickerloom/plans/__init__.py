"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write files also take an `output_dir`, which defaults to a new subdirectory of the shared directory.
"""
