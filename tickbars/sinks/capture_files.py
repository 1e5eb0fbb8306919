"""Writers for capture files: JSON Lines with one captured trade per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickbars.operators.decoding import trade_to_json
from tickbars.schemas import CAPTURED_TRADE_SCHEMA
from tickbars.sinks.batches import Batch, append_batch


def append_captured_trades(trades: DataFrame, path: str, batch: Batch) -> None:
    """Append a batch of trades to a capture directory as new files, keeping existing ones."""
    append_batch(
        trades.select(trade_to_json(CAPTURED_TRADE_SCHEMA.names)), path, batch, "text"
    )


def restore_capture_files(lines: DataFrame, path: str) -> None:
    """Write a table of capture lines back to text files, partitioned by ``file_name``.

    File names are hashed so that the directory names are valid on any file system. There is no
    shuffle, so a file that spans several input splits is written as several part files.
    """
    (
        lines.withColumn("file", xxhash64("file_name"))
        .sortWithinPartitions("file", "line_no")
        .select("file", "line_text")
        .write.partitionBy("file")
        .text(path)
    )


def restore_ordered_capture_files(lines: DataFrame, path: str) -> None:
    """Write a table of capture lines to evenly sized text files, preserving global line order."""
    lines.orderBy("file_name", "line_no").select("line_text").write.text(path)
