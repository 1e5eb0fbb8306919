"""Load, lag and health metrics for the transport layer: feed connections, topic and shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    octet_length,
    struct,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from tickbars.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_epoch_ms,
    floor_time,
    is_epoch_ms,
    epoch_period_index,
)
from tickbars.operators.decoding import decode_records
from tickbars.operators.feed import ERROR_TYPE, MATCH_TYPE, classify_messages
from tickbars.operators.profiling import lag_summary, combine_summaries


def union_routes(topic_records: DataFrame, shard_records: DataFrame) -> DataFrame:
    """Union the payloads and arrival times of both routes, tagging each row with its ``route``."""
    topic, shard = (
        records.select(lit(route).alias("route"), "payload", "arrived_at")
        for route, records in (("topic", topic_records), ("shard", shard_records))
    )
    return topic.unionByName(shard)


def route_lag(topic_records: DataFrame, shard_records: DataFrame) -> DataFrame:
    """Summarise arrival lag per route and hour of trade time."""
    with_hour = (
        decode_records(union_routes(topic_records, shard_records), ["trade_time"])
        .filter(is_epoch_ms("trade_time"))
        .withColumn("hour_start", floor_epoch_ms("trade_time", HOUR))
    )
    lag_ms = unix_millis("arrived_at") - col("trade_time")
    return lag_summary(with_hour, ["route", "hour_start"], lag_ms)


def topic_throughput(records: DataFrame) -> DataFrame:
    """Return record, byte and distinct key counts and peak per-second rate by arrival minute."""
    with_minute = records.withColumn("minute_start", floor_time("arrived_at", MINUTE))
    key_counts = with_minute.groupBy("minute_start").agg(
        count_distinct("record_key").alias("active_keys")
    )
    return combine_summaries(
        ["minute_start"], _aggregate_traffic(with_minute, ["minute_start"]), key_counts
    ).select(
        "minute_start", "records", "payload_bytes", "active_keys", "peak_per_second"
    )


def shard_load(records: DataFrame) -> DataFrame:
    """Return each shard's traffic, share of the stream and most frequent partition key."""
    shard_cols = ["stream_name", "shard_id"]
    top_entry = F.min(struct(-col("count"), "partition_key"))
    top_keys = (
        records.groupBy(*shard_cols, "partition_key")
        .count()
        .groupBy(*shard_cols)
        .agg(
            top_entry["partition_key"].alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    stream_records = F.sum("records").over(Window.partitionBy("stream_name"))
    return (
        _aggregate_traffic(records, shard_cols)
        .join(top_keys, shard_cols)
        .select(
            *shard_cols,
            "records",
            "payload_bytes",
            (col("records") / stream_records).alias("stream_share"),
            "peak_per_second",
            "top_key",
            "top_key_records",
        )
    )


def connection_health(messages: DataFrame) -> DataFrame:
    """Return message counts by type, first and last timestamps and longest gap per connection.

    Timestamps are rolled up into intervals by second, then day, then connection. Each level tracks
    the gaps between the intervals it merges, so no task sorts all of a connection's messages.
    """
    count_aggs = {
        "messages": count("*"),
        "undecodable": count_if(~col("decodable")),
        "matches": count_if(col("message_type") == MATCH_TYPE),
        "errors": count_if(col("message_type") == ERROR_TYPE),
    }
    intervals = (
        classify_messages(messages)
        .groupBy("connection_id", col("received_at").alias("first_at"))
        .agg(*[agg.alias(name) for name, agg in count_aggs.items()])
        .withColumns(
            {"last_at": col("first_at"), "silence": when(col("messages") > 1, 0)}
        )
    )
    for period in (
        epoch_period_index("first_at", SECOND),
        epoch_period_index("first_at", DAY),
        lit(0),
    ):
        period_window = Window.partitionBy("period", "connection_id").orderBy(
            "first_at"
        )
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(period_window)
        )
        intervals = (
            intervals.withColumn("period", period)
            .withColumn("silence", greatest("silence", gap_micros))
            .groupBy("period", "connection_id")
            .agg(
                *[F.sum(name).alias(name) for name in count_aggs],
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("silence").alias("silence"),
            )
        )
    gap_seconds = col("silence") / 1_000_000
    return intervals.withColumn("longest_silence_seconds", gap_seconds).drop(
        "period", "silence"
    )


def _aggregate_traffic(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_second = records.groupBy(*keys, unix_seconds("arrived_at")).agg(
        count("*").alias("records"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )
    return per_second.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("records").alias("peak_per_second"),
    )
