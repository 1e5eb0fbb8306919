"""Readers for a data directory's recorded tables, each a ``<table>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.sources.streams import folder_stream

TABLE_SCHEMAS = {
    "feed_messages": schemas.FEED_MESSAGE_SCHEMA,
    "capture_lines": schemas.CAPTURE_LINE_SCHEMA,
    "captured_trades": schemas.CAPTURED_TRADE_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "shard_records": schemas.SHARD_RECORD_SCHEMA,
    "archived_bars": schemas.BAR_SCHEMA,
    "stored_bars": schemas.BAR_ITEM_SCHEMA,
    "store_upserts": schemas.STORE_UPSERT_SCHEMA,
    "chart_requests": schemas.CHART_REQUEST_SCHEMA,
    "watchlist": schemas.WATCHLIST_ENTRY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with all rows immediately available."""
    return folder_stream(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
