"""Readers for capture files: JSON Lines with one captured trade per line.

Files are read as text and decoded by ``operators.decoding``. Spark's JSON reader would explode a
line containing an array into multiple records, and would not preserve the raw line text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType

from tickbars.schemas import nullable_schema
from tickbars.sources.streams import file_stream

# Sort columns that order lines by file, then by position within the file.
LINE_ORDER = ("file_path", "split_start", "line_place")

_LINE_SCHEMA = nullable_schema(line_text=StringType())


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` from one capture file, or from all files under a folder."""
    return spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)


def read_ordered_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the ``LINE_ORDER`` columns. Large files are still split across tasks."""
    escaped_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return read_capture_lines(spark, path).select(
        url_decode(escaped_path).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_place"),
        "line_text",
    )


def stream_capture_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``line_text`` of capture files as they land under a folder."""
    return file_stream(spark, path, "text", _LINE_SCHEMA, files_per_batch)
