"""Whole jobs.  Each takes ``(spark, data_dir, **params)`` and returns a DataFrame;
jobs that write take their output paths as parameters."""
