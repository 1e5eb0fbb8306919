"""Batch jobs that take their input and output paths, and are safe to rerun if interrupted."""
