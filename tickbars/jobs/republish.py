"""Replay capture files to a topic or a sharded stream to reprocess historical data.

Each line is keyed by symbol and sent unchanged, including unknown fields and original timestamps.
A line is valid if it is a single complete JSON object with a string symbol and an integer trade
time. Invalid lines are quarantined with a rejection reason.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
)

from tickbars.functions import first_matching_name
from tickbars.operators.decoding import decode_lines, decode_records
from tickbars.sinks.batches import Batch
from tickbars.sinks.shards import ShardStream
from tickbars.sinks.topic import Topic, to_keyed_records
from tickbars.sources.capture_files import LINE_ORDER, read_ordered_capture_lines
from tickbars.workspace import persisted, save_table, unique_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryResult:
    """Delivery receipts from a sharded stream, with counts of sent records and rejected attempts."""

    receipts: DataFrame
    sent: int
    refused: int

    def by_key(self) -> DataFrame:
        """Summarise the accepted records by partition key."""
        return (
            decode_records(self.receipts, ["trade_id", "trade_time"])
            .groupBy("partition_key")
            .agg(
                count("*").alias("records"),
                count_distinct("trade_id").alias("unique_trades"),
                F.min("trade_time").alias("first_trade_time"),
                F.max("trade_time").alias("last_trade_time"),
                F.max("call_size").alias("largest_call"),
            )
        )


def capture_to_topic(
    spark: SparkSession,
    capture_path: str,
    topic: Topic,
    quarantine_path: str,
    run_name: str | None = None,
) -> None:
    """Publish capture lines, preserving file and line order within each symbol.

    Folder topic writes are idempotent per ``run_name``, so reuse it to retry an interrupted run.
    """
    with _validated_lines(spark, capture_path, quarantine_path) as lines:
        records = to_keyed_records(lines, col("line_text"), LINE_ORDER)
        topic.publish(records, Batch(run_name or unique_name(), 0))


def capture_to_shards(
    spark: SparkSession,
    capture_path: str,
    stream: ShardStream,
    quarantine_path: str,
    receipts_path: str,
) -> DeliveryResult:
    """Send lines from their input partitions without a shuffle, and save the delivery receipts."""
    with _validated_lines(
        spark, capture_path, quarantine_path, stream.key_lengths
    ) as lines:
        records = lines.select(
            col("symbol").alias("partition_key"),
            col("line_text").cast("binary").alias("payload"),
        )
        receipts = stream.send(records, receipts_path)
    sent_count, rejection_count = receipts.agg(
        count("*"), coalesce(F.sum("refusals"), lit(0))
    ).first()
    log.info(
        "%s accepted %d records, after %d refusals",
        stream.name,
        sent_count,
        rejection_count,
    )
    return DeliveryResult(receipts, sent_count, rejection_count)


@contextmanager
def _validated_lines(
    spark: SparkSession,
    capture_path: str,
    quarantine_path: str,
    key_lengths: tuple[int, int] | None = None,
) -> Iterator[DataFrame]:
    lines = read_ordered_capture_lines(spark, capture_path)
    reason = first_matching_name(
        undecodable=~col("decodable"),
        bad_symbol=isnull("symbol"),
        bad_trade_time=isnull("trade_time"),
        bad_key=~length("symbol").between(*key_lengths) if key_lengths else lit(False),
    )
    validated = decode_lines(lines, ["symbol", "trade_time"]).select(
        *lines.columns, "symbol", reason.alias("reason")
    )
    with persisted(validated):
        rejected = validated.filter(isnotnull("reason"))
        save_table(rejected.select("file_path", "line_text", "reason"), quarantine_path)
        yield validated.filter(isnull("reason"))
