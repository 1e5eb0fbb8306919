"""Delivery metrics and reconciliation for the feed, topic and shards."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import gaps, lateness, reconciling, transport
from tickbars.operators.decoding import decode_valid_trades
from tickbars.sources.tables import read_table


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_records")


def topic_shard_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the shards and return missing or mismatched trades."""
    return reconciling.diff_routes(
        _read_topic(spark, data_dir), _read_shards(spark, data_dir)
    )


def route_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly delivery lag for the topic and the shards."""
    return transport.route_lag(
        _read_topic(spark, data_dir), _read_shards(spark, data_dir)
    )


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades that would be dropped and the bars affected at each lateness threshold."""
    return lateness.audit_lateness_thresholds(
        decode_valid_trades(_read_topic(spark, data_dir))
    )


def late_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the bars that a streaming run would have finalised without their late trades."""
    return lateness.recompute_late_bars(
        decode_valid_trades(_read_topic(spark, data_dir))
    ).drop("avg_price")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges lost by the broker."""
    return gaps.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's throughput and bursts per minute."""
    return transport.topic_throughput(read_table(spark, data_dir, "topic_records"))


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's load and its hottest partition key (symbol)."""
    return transport.shard_load(read_table(spark, data_dir, "shard_records"))


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, errors and the longest idle period per feed connection."""
    return transport.connection_health(read_table(spark, data_dir, "feed_messages"))
