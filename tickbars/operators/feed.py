"""Classify exchange feed messages and normalise trades.

A trade is a message of type ``match`` with a product id, string-encoded numbers and an ISO-8601
timestamp. All functions support batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    isnotnull,
    isnull,
    struct,
    substring,
    unix_millis,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from tickbars.functions import first_matching_name
from tickbars.functions.json_values import parse_decimal_number, json_string_or_null
from tickbars.functions.numbers import finite_or_null
from tickbars.functions.symbols import product_symbol
from tickbars.functions.times import parse_iso
from tickbars.operators.decoding import with_json_object
from tickbars.schemas import FEED_MESSAGE_SCHEMA, nullable_schema

# Exchange message types handled here, and the maximum logged length of a control message.
MATCH_TYPE = "match"
SUBSCRIPTIONS_TYPE = "subscriptions"
ERROR_TYPE = "error"
EXCERPT_LENGTH = 200

# Read price and size as strings to accept both quoted and unquoted numbers.
_FRAME_SCHEMA = nullable_schema(
    type=StringType(),
    product_id=StringType(),
    price=StringType(),
    size=StringType(),
    side=StringType(),
    trade_id=LongType(),
    time=StringType(),
)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``decodable`` and ``message_type`` without parsing the other message fields."""
    return _with_parsed_frame(messages, StructType([_FRAME_SCHEMA["type"]])).drop(
        "_frame"
    )


def normalise_messages(messages: DataFrame) -> DataFrame:
    """Add the type, product, captured-trade fields and rejection ``reason`` to each message.

    Pass the result to ``accepted_trades``, ``rejected_messages`` and ``control_messages``.
    """
    parsed = col("_frame")
    fields = struct(
        json_string_or_null(
            parsed["product_id"], col("message_text"), "product_id"
        ).alias("product_id"),
        parse_decimal_number(parsed["price"]).alias("price"),
        parse_decimal_number(parsed["size"]).alias("quantity"),
        unix_millis(parse_iso(parsed["time"])).alias("trade_time"),
        (parsed["side"] == "sell").alias("buyer_maker"),
        parsed["trade_id"].alias("trade_id"),
    )
    validation_error = first_matching_name(
        bad_product=isnull("product_id"),
        bad_price=finite_or_null("price").isNull(),
        bad_size=finite_or_null("quantity").isNull(),
        bad_time=isnull("trade_time"),
        bad_side=isnull("buyer_maker"),
        bad_trade_id=isnull("trade_id"),
    )
    reason = when(~col("decodable"), "undecodable").when(
        col("message_type") == MATCH_TYPE, validation_error
    )
    # Use a generator so each field is converted once instead of in every downstream filter.
    return (
        _with_parsed_frame(messages, _FRAME_SCHEMA)
        .select("*", inline_outer(array(fields)))
        .withColumns(
            {
                "symbol": product_symbol("product_id"),
                "capture_time": unix_millis("received_at"),
                "reason": reason,
            }
        )
        .drop("_frame")
    )


def accepted_trades(
    normalised: DataFrame, watchlist: DataFrame | None = None
) -> DataFrame:
    """Return valid ``match`` messages, optionally filtered to the products in a watchlist."""
    trades = normalised.filter((col("message_type") == MATCH_TYPE) & isnull("reason"))
    return (
        trades
        if watchlist is None
        else trades.join(watchlist, "product_id", "left_semi")
    )


def rejected_messages(normalised: DataFrame) -> DataFrame:
    """Return undecodable messages and invalid trades with their raw text and rejection reason."""
    return normalised.filter(isnotnull("reason")).select(
        *FEED_MESSAGE_SCHEMA.names, "reason"
    )


def control_messages(classified: DataFrame) -> DataFrame:
    """Return subscription confirmations and errors, truncated for logging."""
    return classified.filter(_is_control()).select(
        "message_id",
        "connection_id",
        "received_at",
        "message_type",
        substring("message_text", 1, EXCERPT_LENGTH).alias("excerpt"),
    )


def is_rejected_or_control() -> Column:
    """Check whether a normalised message was rejected or is a control message."""
    return isnotnull("reason") | _is_control()


def _is_control() -> Column:
    return col("message_type").isin(SUBSCRIPTIONS_TYPE, ERROR_TYPE)


def _with_parsed_frame(messages: DataFrame, schema: StructType) -> DataFrame:
    return with_json_object(
        messages, col("message_text"), schema, "_frame"
    ).withColumns(
        {"decodable": col("_frame").isNotNull(), "message_type": col("_frame.type")}
    )
