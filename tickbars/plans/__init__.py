"""Predefined ``query(spark, data_dir)`` functions over a data directory (see ``sources.tables``).

Each query runs a job or operator over the full source tables and returns the result. Jobs write to
a new directory under the shared workspace, so the source data is never modified.
"""
