"""Schemas for all record types, from raw exchange messages to dashboard store items."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BINARY = BinaryType()
_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_STORED_PRICE = DecimalType(18, 2)
_STORED_VOLUME = DecimalType(24, 6)


def nullable_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A WebSocket text frame from the exchange, as logged by the receiver.
FEED_MESSAGE_SCHEMA = nullable_schema(
    message_id=_LONG, connection_id=_LONG, received_at=_TIMESTAMP, message_text=_STRING
)

# Times are epoch milliseconds. Trade IDs are sequential per symbol; buyer_maker marks a taker sell.
TRADE_SCHEMA = nullable_schema(
    symbol=_STRING,
    price=_DOUBLE,
    quantity=_DOUBLE,
    trade_time=_LONG,
    buyer_maker=_BOOLEAN,
    trade_id=_LONG,
)
CAPTURED_TRADE_SCHEMA = StructType(
    [*TRADE_SCHEMA, *nullable_schema(capture_time=_LONG)]
)
TRADE_KEY = ("symbol", "trade_id")

CAPTURE_LINE_SCHEMA = nullable_schema(
    file_name=_STRING, line_no=_LONG, line_text=_STRING
)

# Trades are delivered via both a Kafka topic and a Kinesis stream, as JSON payloads.
TOPIC_RECORD_SCHEMA = nullable_schema(
    record_key=_BINARY,
    payload=_BINARY,
    topic=_STRING,
    partition_no=_LONG,
    record_offset=_LONG,
    arrived_at=_TIMESTAMP,
)
TOPIC_POSITION = ("topic", "partition_no", "record_offset")
SHARD_RECORD_SCHEMA = nullable_schema(
    partition_key=_STRING,
    payload=_BINARY,
    arrived_at=_TIMESTAMP,
    sequence_number=_STRING,
    shard_id=_STRING,
    stream_name=_STRING,
)

BAR_SCHEMA = nullable_schema(
    symbol=_STRING,
    window_start=_TIMESTAMP,
    window_end=_TIMESTAMP,
    open=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    close=_DOUBLE,
    volume=_DOUBLE,
    trade_count=_LONG,
    vwap=_DOUBLE,
    avg_price=_DOUBLE,
)
BAR_KEY = ("symbol", "window_start")

# A bar in the dashboard store's format: ISO-8601 timestamps and rounded decimals.
BAR_ITEM_SCHEMA = nullable_schema(
    symbol=_STRING,
    window_start=_STRING,
    window_end=_STRING,
    open=_STORED_PRICE,
    high=_STORED_PRICE,
    low=_STORED_PRICE,
    close=_STORED_PRICE,
    volume=_STORED_VOLUME,
    trade_count=_LONG,
    vwap=_STORED_PRICE,
    avg_price=_STORED_PRICE,
)
# An entry in the store's upsert log. A higher batch number means a later write.
STORE_UPSERT_SCHEMA = StructType([*nullable_schema(batch_no=_LONG), *BAR_ITEM_SCHEMA])

CHART_REQUEST_SCHEMA = nullable_schema(request_id=_LONG, symbol=_STRING)
WATCHLIST_ENTRY_SCHEMA = nullable_schema(entry_no=_LONG, product_id=_STRING)
