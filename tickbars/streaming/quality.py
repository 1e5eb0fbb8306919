"""Streaming data quality monitoring. Each function takes and returns a streaming DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tickbars.functions.times import MINUTE, add_seconds, floor_time, from_epoch_ms
from tickbars.operators.bars import DEFAULT_LATENESS_SECONDS
from tickbars.operators.decoding import (
    parse_captured_trades,
    decode_records,
    validate_records,
)
from tickbars.operators.outliers import find_fence_breaches
from tickbars.operators.profiling import symbol_stat_aggs
from tickbars.schemas import TOPIC_POSITION


def quality_counts(
    records: DataFrame, delay_seconds: int = DEFAULT_LATENESS_SECONDS
) -> DataFrame:
    """Count valid, invalid and valid-but-delayed records per topic and arrival minute.

    There is no watermark, so late records are always counted. State grows by one small row per
    topic per minute.
    """
    is_valid = isnull("reason")
    is_delayed = col("arrived_at") > add_seconds(
        from_epoch_ms("trade_time"), delay_seconds
    )
    return (
        validate_records(records)
        .groupBy("topic", floor_time("arrived_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("records"),
            count_if(~col("decodable")).alias("undecodable"),
            count_if(col("decodable") & ~is_valid).alias("incomplete"),
            count_if(is_valid).alias("valid"),
            count_if(is_valid & is_delayed).alias("delayed"),
        )
    )


def outlier_alerts(records: DataFrame, fences: DataFrame) -> DataFrame:
    """Return topic records priced outside a profile's ``price_fences``. This is stateless."""
    trade_cols = ("symbol", "trade_id", "price")
    return find_fence_breaches(
        decode_records(records, trade_cols).select(*TOPIC_POSITION, *trade_cols), fences
    )


def running_symbol_stats(lines: DataFrame) -> DataFrame:
    """Compute running per-symbol statistics from capture lines, with one state row per symbol."""
    return (
        parse_captured_trades(lines)
        .groupBy("symbol")
        .agg(*symbol_stat_aggs(), F.max("trade_time").alias("latest_ms"))
    )
