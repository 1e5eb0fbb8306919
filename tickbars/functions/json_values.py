"""Strict parsing of individual JSON values."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, schema_of_variant, try_validate_utf8, when

_DECIMAL_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_MAYBE_UNQUOTED = r'^([-+\d{\["]|true|false|NaN|INF|Inf)'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def json_string_or_null(value: Column, json_text: Column, field: str) -> Column:
    """Return a field parsed as a string, or null if its original JSON type is not string.

    With a string schema, ``12`` and ``"12"`` are indistinguishable. Only ambiguous values are
    reparsed as variants, which preserve the type but are more expensive.
    """
    variant = from_json(json_text, f"`{field}` variant")[field]
    return when(
        ~value.rlike(_MAYBE_UNQUOTED) | (schema_of_variant(variant) == "STRING"), value
    )


def parse_decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast also accepts ``0x1p3``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
