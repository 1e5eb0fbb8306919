"""Reconciliation of the archive against the store, and of the topic against the shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, least, struct

from tickbars.functions import first_matching_name
from tickbars.operators.bars import to_store_items, round_to_store_precision
from tickbars.operators.decoding import decode_records
from tickbars.operators.duplicates import TRADE_VALUE_COLUMNS
from tickbars.operators.history import METRIC_COLUMNS, deduplicate_bars
from tickbars.operators.transport import union_routes
from tickbars.schemas import BAR_KEY, TRADE_KEY


def diff_archive_and_store(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Return bars that differ between the store and the archive rounded to store precision."""
    values = struct("trade_count", *METRIC_COLUMNS)
    archive = round_to_store_precision(deduplicate_bars(bars)).select(
        *BAR_KEY, values.alias("archive")
    )
    store = _with_timestamp_key(items).select(*BAR_KEY, values.alias("store"))
    archive_count = col("archive.trade_count")
    store_count = col("store.trade_count")
    status = first_matching_name(
        only_archive=isnull("store"),
        only_store=isnull("archive"),
        count_differs=~archive_count.eqNullSafe(store_count),
        value_differs=col("archive") != col("store"),
    )
    return (
        archive.join(store, list(BAR_KEY), "full")
        .select(
            *BAR_KEY,
            status.alias("status"),
            archive_count.alias("archive_count"),
            store_count.alias("store_count"),
        )
        .filter(isnotnull("status"))
    )


def find_missing_or_stale_items(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Return items for archived bars that are missing from the store or have fewer trades there."""
    stored = _with_timestamp_key(items).select(
        *BAR_KEY, col("trade_count").alias("stored_count")
    )
    needs_repair = isnull("stored_count") | (col("stored_count") < col("trade_count"))
    return to_store_items(
        deduplicate_bars(bars).join(stored, list(BAR_KEY), "left").filter(needs_repair)
    )


def diff_routes(topic_records: DataFrame, shard_records: DataFrame) -> DataFrame:
    """Return trades that are missing from one route or whose values differ between routes."""
    versions = (
        decode_records(union_routes(topic_records, shard_records))
        .dropna(subset=list(TRADE_KEY))
        .groupBy(*TRADE_KEY, *TRADE_VALUE_COLUMNS)
        .agg(
            count_if(col("route") == "topic").alias("topic_copies"),
            count_if(col("route") == "shard").alias("shard_copies"),
        )
    )
    topic_copies = F.sum("topic_copies")
    shard_copies = F.sum("shard_copies")
    status = first_matching_name(
        only_topic=shard_copies == 0,
        only_shard=topic_copies == 0,
        differs=F.min(least("topic_copies", "shard_copies")) == 0,
    )
    return (
        versions.groupBy(*TRADE_KEY)
        .agg(
            status.alias("status"),
            topic_copies.alias("topic_copies"),
            shard_copies.alias("shard_copies"),
        )
        .filter(isnotnull("status"))
    )


def _with_timestamp_key(items: DataFrame) -> DataFrame:
    return items.withColumn("window_start", col("window_start").cast("timestamp_ltz"))
