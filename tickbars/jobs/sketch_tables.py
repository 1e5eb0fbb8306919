"""Append-only sketch tables that load new trades incrementally without rescanning old ones.

Each load appends its own sketches and leaves existing ones unchanged, so it may contain any trades,
including late arrivals. Sketches for the same symbol and period are merged on read.
"""

from pyspark.sql import DataFrame

from tickbars.operators.sketches import daily_id_sketches, hourly_size_sketches
from tickbars.sinks.batches import Batch, append_batch, read_batches


def add_id_sketches(trades: DataFrame, path: str, load: str) -> DataFrame:
    """Append trade ID sketches unless ``load`` was already written; return the full table."""
    return _append_sketch_batch(daily_id_sketches(trades), path, load)


def add_size_sketches(trades: DataFrame, path: str, load: str) -> DataFrame:
    """Append trade size sketches unless ``load`` was already written; return the full table."""
    return _append_sketch_batch(hourly_size_sketches(trades), path, load)


def _append_sketch_batch(sketches: DataFrame, path: str, load: str) -> DataFrame:
    append_batch(sketches, path, Batch(load, 0))
    return read_batches(sketches.sparkSession, path, sketches.schema).select(
        *sketches.columns
    )
