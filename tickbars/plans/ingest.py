"""Ingestion plans for the exchange feed, capture files and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tickbars.jobs import republish
from tickbars.jobs.cleaning import validate
from tickbars.operators import feed
from tickbars.operators.bars import with_event_time
from tickbars.operators.decoding import parse_captured_trades, decode_records
from tickbars.plans.sandbox import Sandbox
from tickbars.schemas import CAPTURED_TRADE_SCHEMA, TOPIC_POSITION, TRADE_SCHEMA
from tickbars.sinks.capture_files import (
    restore_capture_files,
    restore_ordered_capture_files,
)
from tickbars.sinks.shards import DryRunShardClient, ShardStream
from tickbars.sinks.topic import FolderTopic
from tickbars.sources.capture_files import read_capture_lines
from tickbars.sources.tables import read_table, stream_table
from tickbars.streaming.feed_jobs import FeedLog, feed_to_capture, feed_to_topic
from tickbars.workspace import new_folder_path, save_table


def feed_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed trades for watchlist products to a file-based topic and read them back."""
    sandbox = Sandbox(spark, "feed-to-topic")
    topic = FolderTopic(sandbox / "topic")
    messages = stream_table(spark, data_dir, "feed_messages")
    watchlist = read_table(spark, data_dir, "watchlist")
    sandbox.drain(feed_to_topic(messages, watchlist, topic, FeedLog(sandbox / "log")))
    published = decode_records(topic.read(spark))
    return published.select(col("record_key").cast("string"), *TRADE_SCHEMA.names)


def feed_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feed trades to JSON Lines files and read them back."""
    sandbox = Sandbox(spark, "feed-capture")
    messages = stream_table(spark, data_dir, "feed_messages")
    sandbox.drain(
        feed_to_capture(messages, sandbox / "capture", FeedLog(sandbox / "log"))
    )
    return parse_captured_trades(read_capture_lines(spark, sandbox / "capture"))


def feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid match messages into typed trades with their source message ID."""
    normalised = feed.normalise_messages(read_table(spark, data_dir, "feed_messages"))
    return feed.accepted_trades(normalised).select(
        "message_id", *CAPTURED_TRADE_SCHEMA.names
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed messages that cannot be parsed into trades, with a rejection reason."""
    normalised = feed.normalise_messages(read_table(spark, data_dir, "feed_messages"))
    quarantine = save_table(
        feed.rejected_messages(normalised), new_folder_path(spark, "feed-quarantine")
    )
    return quarantine.select("message_id", "connection_id", "reason")


def feed_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's subscription confirmations and errors for operational logging."""
    messages = read_table(spark, data_dir, "feed_messages")
    return feed.control_messages(feed.classify_messages(messages))


def capture_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish capture files to a file-based topic in per-symbol order and read them back."""
    sandbox = Sandbox(spark, "capture-to-topic")
    restore_ordered_capture_files(
        read_table(spark, data_dir, "capture_lines"), sandbox / "capture"
    )
    topic = FolderTopic(sandbox / "topic")
    republish.capture_to_topic(
        spark, sandbox / "capture", topic, sandbox / "quarantine"
    )
    fields = [name for name in CAPTURED_TRADE_SCHEMA.names if name != "symbol"]
    return decode_records(topic.read_numbered(spark), fields).select(
        col("record_key").cast("string"), "send_order", *fields
    )


def capture_to_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing capture files to a throttled stream and summarise accepted records."""
    sandbox = Sandbox(spark, "capture-to-shards")
    restore_capture_files(
        read_table(spark, data_dir, "capture_lines"), sandbox / "capture"
    )
    stream = ShardStream("rehearsal", DryRunShardClient, pause_seconds=0)
    return republish.capture_to_shards(
        spark, sandbox / "capture", stream, sandbox / "quarantine", sandbox / "receipts"
    ).by_key()


def decode_topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic records into typed trades with event time, topic, partition and offset."""
    trades = with_event_time(
        decode_records(read_table(spark, data_dir, "topic_records"))
    )
    return trades.select(*TOPIC_POSITION, *TRADE_SCHEMA.names, "event_time")


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split topic records into valid trades and quarantined records, and return the latter."""
    sandbox = Sandbox(spark, "topic-validation")
    records = read_table(spark, data_dir, "topic_records")
    quarantine = validate(
        records, sandbox / "trades", sandbox / "quarantine"
    ).quarantine
    payload_bytes = coalesce(octet_length("payload"), lit(0)).cast("long")
    return quarantine.select(
        *TOPIC_POSITION, "reason", payload_bytes.alias("payload_bytes")
    )
