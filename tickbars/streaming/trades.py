"""Stateful trade aggregations. Each function takes and returns streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide

from tickbars.functions.times import MINUTE
from tickbars.operators.bars import (
    DEFAULT_LATENESS_SECONDS,
    DEFAULT_WIDTH_SECONDS,
    stream_window,
    to_partial_bars,
    merge_partials_by_window,
    with_watermark,
    with_window_bounds,
)
from tickbars.operators.decoding import decode_valid_trades
from tickbars.operators.transport import union_routes
from tickbars.schemas import TRADE_KEY


def merged_bars(
    topic_records: DataFrame,
    shard_records: DataFrame,
    width_seconds: int = DEFAULT_WIDTH_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Build finalized bars from the union of both sources, counting each trade once.

    Deduplication uses a windowed aggregation instead of ``dropDuplicates``. This merges duplicates
    before the shuffle and accepts a trade for exactly as long as its bar is open.
    """
    trades = decode_valid_trades(union_routes(topic_records, shard_records))
    unique_trades = (
        with_watermark(trades, lateness_seconds)
        .groupBy(
            stream_window(width_seconds), *TRADE_KEY, "trade_time", "price", "quantity"
        )
        .count()
    )
    return merge_partials_by_window(
        to_partial_bars(unique_trades, "window"),
        stream_window(width_seconds, of="window"),
    )


def sliding_vwap(
    records: DataFrame,
    width_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Compute each symbol's volume-weighted average price (VWAP) over sliding windows."""
    volume = F.sum("quantity")
    window_stats = (
        with_watermark(decode_valid_trades(records), lateness_seconds)
        .groupBy("symbol", stream_window(width_seconds, slide_seconds))
        .agg(
            count("*").alias("trade_count"),
            volume.alias("volume"),
            try_divide(F.sum(col("price") * col("quantity")), volume).alias("vwap"),
        )
    )
    return with_window_bounds(window_stats).select(
        "symbol", "window_start", "window_end", "trade_count", "volume", "vwap"
    )


def latest_trades(records: DataFrame) -> DataFrame:
    """Return each symbol's latest trade by trade time, so late data never overwrites a newer price.

    There is no watermark: state is one row per symbol, and late trades are always counted.
    """
    latest_trade = F.max(struct("trade_time", "trade_id", "price", "quantity"))
    return (
        decode_valid_trades(records)
        .groupBy("symbol")
        .agg(latest_trade.alias("last"), count("*").alias("trades_seen"))
        .select("symbol", "last.*", "trades_seen")
    )
