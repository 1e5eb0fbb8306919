"""Profile the fields and value types in JSON lines to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    isnull,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import MapType, StringType

from tickbars.operators.decoding import with_json_object

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the record count, file count and first file per top-level field and value type."""
    value_type = _json_value_type(col("value")).alias("value_kind")
    counts_per_file = (
        _explode_json_fields(lines, "file_name")
        .groupBy("field_name", value_type, "file_name")
        .count()
    )
    return counts_per_file.groupBy("field_name", "value_kind").agg(
        F.sum("count").alias("records"),
        count("*").alias("files"),
        F.min("file_name").alias("first_file"),
    )


def count_field_nulls(lines: DataFrame) -> DataFrame:
    """Count the records in which each observed top-level field is missing or null.

    Every non-blank line is a record. Malformed lines count as records with no fields.
    """
    record_count = lit(lines.filter(col("line_text").rlike(r"\S")).count()).cast("long")
    non_null_count = count("value")
    return (
        _explode_json_fields(lines)
        .groupBy("field_name")
        .agg(
            record_count.alias("records"),
            (record_count - non_null_count).alias("nulls"),
            (100 * non_null_count / record_count).alias("completeness_pct"),
            (non_null_count == record_count).alias("clean"),
        )
    )


def _explode_json_fields(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode fields into ``field_name`` and marked ``value``, keeping the last of duplicate keys.

    Objects are parsed as string maps, where ``"1.5"`` and ``1.5`` would be indistinguishable. To
    preserve the type, a marker is first inserted after each string's opening quote, including keys.
    """
    marked_json = regexp_replace(
        "line_text", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    parsed = with_json_object(
        lines, marked_json, MapType(StringType(), StringType()), "fields"
    )
    keys = map_keys("fields")
    fields = parsed.withColumn(
        "names_if_repeated", when(size(array_distinct(keys)) < size(keys), keys)
    ).select(*keep_cols, "names_if_repeated", posexplode("fields"))
    later_keys = F.slice("names_if_repeated", col("pos") + 2, size("names_if_repeated"))
    is_last = isnull("names_if_repeated") | ~array_contains(later_keys, col("key"))
    field_name = substr("key", lit(len(_STRING_MARKER) + 1)).alias("field_name")
    return fields.filter(is_last).select(*keep_cols, field_name, "value")


def _json_value_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d++$"), "integer")
        .otherwise("float")
    )
