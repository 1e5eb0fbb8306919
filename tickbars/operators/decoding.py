"""Decode JSON trades from text or bytes into typed columns, and encode them (batch or streaming).

Decoding never drops rows or fails. Missing or mistyped fields become null while the other fields
are preserved. If the text is not exactly one complete JSON object, all fields are null.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnull,
    lit,
    size,
    struct,
    to_json,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickbars.functions import any_of, first_matching_name
from tickbars.functions.json_values import json_string_or_null, decode_utf8
from tickbars.functions.numbers import finite_or_null, is_finite
from tickbars.functions.times import from_epoch_ms, is_epoch_ms
from tickbars.schemas import CAPTURED_TRADE_SCHEMA, TRADE_SCHEMA

# The sentinel field name is random so that input data cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame, text: Column, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse JSON text into ``output_col``, which is null unless the text is one complete object.

    ``from_json`` ignores trailing content, so the text is wrapped in an array and followed by a
    sentinel, which is parsed as the second element only if nothing comes between them. The object
    is then extracted with a generator to block predicate pushdown. With a plain projection, each
    filter on a field would parse the text again.
    """
    if isinstance(schema, StructType):
        sentinel_schema = StructType(
            [*schema, StructField(_END_SENTINEL, BooleanType())]
        )
        elements = _null_if_malformed(
            _parse_json_array(text, sentinel_schema), text, schema.names
        )
    else:
        elements = _parse_json_array(text, schema)
    is_complete = (size("_elements") == 2) & get("_elements", 1)[
        _END_SENTINEL
    ].isNotNull()
    return (
        df.withColumn("_elements", elements)
        .withColumn(
            output_col, explode_outer(when(is_complete, F.slice("_elements", 1, 1)))
        )
        .drop("_elements")
    )


def decode_trades(df: DataFrame, text: Column, fields: Sequence[str]) -> DataFrame:
    """Add the given trade fields and a ``decodable`` flag, true for one complete JSON object."""
    schema = StructType([CAPTURED_TRADE_SCHEMA[name] for name in fields])
    values = {name: col("_trade")[name] for name in fields}
    for name, value in values.items():
        if schema[name].dataType == StringType():
            values[name] = json_string_or_null(value, text, name)
        elif schema[name].dataType == DoubleType():
            values[name] = finite_or_null(value)
    return (
        with_json_object(df, text, schema, "_trade")
        .withColumns({**values, "decodable": col("_trade").isNotNull()})
        .drop("_trade")
    )


def decode_records(
    records: DataFrame, fields: Sequence[str] = tuple(TRADE_SCHEMA.names)
) -> DataFrame:
    """Decode the binary ``payload`` of topic or shard records."""
    return decode_trades(records, decode_utf8(col("payload")), fields)


def decode_lines(
    lines: DataFrame, fields: Sequence[str] = tuple(CAPTURED_TRADE_SCHEMA.names)
) -> DataFrame:
    """Decode the ``line_text`` of capture files."""
    return decode_trades(lines, decode_utf8(col("line_text")), fields)


def parse_captured_trades(lines: DataFrame) -> DataFrame:
    """Parse each non-blank capture line into a typed record, including corrupt lines."""
    return decode_lines(lines.filter(col("line_text").rlike(r"\S"))).select(
        *CAPTURED_TRADE_SCHEMA.names
    )


def validate_records(
    records: DataFrame, max_lead_seconds: int | None = None
) -> DataFrame:
    """Decode records and add a rejection ``reason``, which is null for valid trades.

    If ``max_lead_seconds`` is set, reject trades dated more than that long after ``arrived_at``.
    """
    exceeds_max_lead = lit(False)
    if max_lead_seconds is not None:
        exceeds_max_lead = (
            col("trade_time") > unix_millis("arrived_at") + 1000 * max_lead_seconds
        )
    reason = first_matching_name(
        undecodable=~col("decodable"),
        bad_symbol=isnull("symbol"),
        bad_price=isnull("price"),
        bad_quantity=isnull("quantity"),
        bad_trade_time=from_epoch_ms("trade_time").isNull(),
        dated_after_arrival=exceeds_max_lead,
    )
    return decode_records(records).withColumn("reason", reason)


def has_symbol_and_time() -> Column:
    """Check that a trade has a symbol and a valid time. Supports Parquet predicate pushdown."""
    return col("symbol").isNotNull() & is_epoch_ms("trade_time")


def is_valid_trade() -> Column:
    """Check the fields required for bar aggregation: symbol, time, finite price and quantity."""
    return has_symbol_and_time() & is_finite("price") & is_finite("quantity")


def decode_valid_trades(records: DataFrame) -> DataFrame:
    """Decode records and keep the trades that are valid for bar aggregation."""
    return decode_records(records).filter(is_valid_trade())


def trade_to_json(fields: Sequence[str] = tuple(TRADE_SCHEMA.names)) -> Column:
    """Serialise the given trade fields to JSON, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _parse_json_array(text: Column, element_type: DataType) -> Column:
    array_json = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    return from_json(
        array_json, ArrayType(element_type), {"allowSingleQuotes": "false"}
    )


def _null_if_malformed(elements: Column, text: Column, fields: Sequence[str]) -> Column:
    """Set the parsed object to null if a requested field contains a JSON syntax error.

    The parser treats such an error as a type mismatch. Only text that produced a null field is
    parsed again with an empty schema, where a syntax error fails the entire parse.
    """
    is_well_formed = _parse_json_array(text, StructType()).isNotNull()

    def validate_element(element: Column, index: Column) -> Column:
        has_null_field = any_of(element[field].isNull() for field in fields)
        return when((index > 0) | ~has_null_field | is_well_formed, element)

    return transform(elements, validate_element)
