"""Price bars: open, high, low, close, volume and average prices per symbol and time window.

Open and close are chosen by trade time, then trade id, then price, with nulls first. Bars are
therefore independent of input order and partitioning.

Bars are built from *partial bars*: partial aggregates that can be merged in any order. In streaming
mode each trade is one partial bar. In batch mode, trades are pre-aggregated into far fewer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    rint,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tickbars.functions.numbers import finite_or_null, round_exact
from tickbars.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    floor_epoch_ms,
    floor_time,
    from_epoch_ms,
    is_epoch_ms,
    format_iso,
)
from tickbars.schemas import BAR_SCHEMA, BAR_ITEM_SCHEMA, nullable_schema

DEFAULT_WIDTH_SECONDS = MINUTE
DEFAULT_LATENESS_SECONDS = 30

# The sort key within a partial bar packs into a long: 16 bits of milliseconds, id, then price ticks.
_ID_BITS, _TICK_BITS = 13, 34
_TICKS_PER_UNIT = 1e8

# Spark's initial watermark is the Unix epoch, so earlier events are treated as late. To keep them,
# stream time is shifted forward by more than the interval from year 1 to the epoch.
_STREAM_TIME_OFFSET_SECONDS = 720_000 * DAY

_BOUNDARY_TRADE_SCHEMA = nullable_schema(
    trade_time=LongType(), trade_id=LongType(), price=DoubleType()
)
PARTIAL_BAR_SCHEMA = nullable_schema(
    symbol=StringType(),
    event_time=TimestampType(),
    first=_BOUNDARY_TRADE_SCHEMA,
    last=_BOUNDARY_TRADE_SCHEMA,
    **dict.fromkeys(("high", "low", "volume", "turnover", "price_sum"), DoubleType()),
    **dict.fromkeys(("trade_count", "price_count"), LongType()),
)


def with_event_time(trades: DataFrame) -> DataFrame:
    """Add ``event_time`` by converting ``trade_time`` to a timestamp."""
    return trades.withColumn("event_time", from_epoch_ms("trade_time"))


def with_watermark(trades: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add ``stream_time`` to a stream, with a watermark delay of ``lateness_seconds``."""
    stream_time = add_seconds(from_epoch_ms("trade_time"), _STREAM_TIME_OFFSET_SECONDS)
    return trades.withColumn("stream_time", stream_time).withWatermark(
        "stream_time", f"{lateness_seconds} seconds"
    )


def stream_window(
    width_seconds: int, step_seconds: int = 0, of: str = "stream_time"
) -> Column:
    """Build windows over the shifted time from ``with_watermark``, epoch-aligned in trade time."""
    step = step_seconds or width_seconds
    offset = _STREAM_TIME_OFFSET_SECONDS % step
    return F.window(
        of, f"{width_seconds} seconds", f"{step} seconds", f"{offset} seconds"
    )


def with_window_bounds(windowed: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` in trade time, derived from the ``window`` column."""
    offset = _STREAM_TIME_OFFSET_SECONDS if windowed.isStreaming else 0
    return windowed.withColumns(
        {
            f"window_{bound}": add_seconds(f"window.{bound}", -offset)
            for bound in ("start", "end")
        }
    )


def build_bars(
    trades: DataFrame, width_seconds: int = DEFAULT_WIDTH_SECONDS
) -> DataFrame:
    """Aggregate batch or streaming trades into bars. Streams must come from ``with_watermark``.

    Every trade with a timestamp is included, so validate first if needed. NaN and infinite values
    are treated as null, and ``vwap`` is null when the volume is zero.
    """
    if trades.isStreaming:
        return merge_partials_by_window(
            to_partial_bars(trades, "stream_time"), stream_window(width_seconds)
        )
    partial_bars = pre_aggregate_trades(trades, math.gcd(width_seconds, MINUTE))
    return merge_partials_by_window(
        partial_bars, F.window("event_time", f"{width_seconds} seconds")
    )


def build_bars_by_width(trades: DataFrame, widths_seconds: Sequence[int]) -> DataFrame:
    """Build bars of several widths in a single pass over a batch of trades."""
    width = col("width_seconds")
    partial_bars = (
        pre_aggregate_trades(trades, math.gcd(*widths_seconds, MINUTE))
        .withColumn("width_seconds", explode(lit(sorted(set(widths_seconds)))))
        .withColumn("window_start", floor_time("event_time", width))
    )
    return (
        partial_bars.groupBy("window_start", "symbol", width)
        .agg(*partial_bar_merge_aggs())
        .withColumn("window_end", add_seconds("window_start", width))
        .select(width, "symbol", "window_start", "window_end", *bar_metric_columns())
    )


def merge_partials_by_window(partial_bars: DataFrame, window: Column) -> DataFrame:
    """Merge partial bars into one bar per symbol and time window."""
    merged = partial_bars.groupBy("symbol", window.alias("window")).agg(
        *partial_bar_merge_aggs()
    )
    return with_window_bounds(merged).select(
        "symbol", "window_start", "window_end", *bar_metric_columns()
    )


def partial_bar_merge_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a group of partial bars into one."""
    sum_cols = ("volume", "trade_count", "turnover", "price_sum", "price_count")
    return [
        *(F.min(name).alias(name) for name in ("first", "low")),
        *(F.max(name).alias(name) for name in ("last", "high")),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]


def bar_metric_columns() -> list[Column]:
    """Return the final metric columns, computed from a fully merged partial bar."""
    return [
        col("first.price").alias("open"),
        col("high"),
        col("low"),
        col("last.price").alias("close"),
        col("volume"),
        col("trade_count"),
        try_divide("turnover", "volume").alias("vwap"),
        try_divide("price_sum", "price_count").alias("avg_price"),
    ]


def to_partial_bars(trades: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert each trade to its own partial bar, passing through ``keep_cols``."""
    price = finite_or_null("price")
    quantity = finite_or_null("quantity")
    sort_key = struct("trade_time", "trade_id", price.alias("price"))
    return trades.select(
        "symbol",
        *keep_cols,
        sort_key.alias("first"),
        sort_key.alias("last"),
        price.alias("high"),
        price.alias("low"),
        quantity.alias("volume"),
        lit(1).alias("trade_count"),
        (price * quantity).alias("turnover"),
        price.alias("price_sum"),
        price.isNotNull().cast("int").alias("price_count"),
    )


def pre_aggregate_trades(
    trades: DataFrame, bucket_seconds: int = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate a batch of trades into partial bars per symbol, time bucket and ``by`` columns.

    ``bucket_seconds`` must divide a minute evenly, and ``event_time`` is the start of the bucket.

    Taking the minimum of a (time, id, price) struct forces a sort aggregation, which is several
    times slower than a hash aggregation. To avoid it, the high bits of id and price go into the
    grouping key, and the low bits are packed with the time into a single long sort key. A price
    that is not a whole number of ticks gets its own group. Ordering is exact for any input; unusual
    input only produces more partial bars.
    """
    if MINUTE % bucket_seconds:
        raise ValueError(f"{bucket_seconds} seconds do not divide a minute")
    price = col("price")
    quantity = col("quantity")
    ticks = col("ticks")
    high_bits = {
        "id_block": shiftright("trade_id", _ID_BITS),
        "tick_block": shiftright(ticks, _TICK_BITS),
        "odd_price": when(ticks.isNull(), price),
    }
    sort_key = (
        shiftleft(pmod("trade_time", lit(bucket_seconds * 1000)), _ID_BITS + _TICK_BITS)
        + shiftleft(_low_bits(col("trade_id"), _ID_BITS), _TICK_BITS)
        + _low_bits(ticks, _TICK_BITS)
    )
    return (
        trades.filter(is_epoch_ms("trade_time"))
        .withColumns(
            {
                "price": finite_or_null(price),
                "quantity": finite_or_null(quantity),
                "ticks": _price_to_ticks(price),
            }
        )
        .withColumns(
            {"event_time": floor_epoch_ms("trade_time", bucket_seconds), **high_bits}
        )
        .groupBy("symbol", "event_time", *by, *high_bits)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.sum(quantity).alias("volume"),
            count("*").alias("trade_count"),
            F.sum(price * quantity).alias("turnover"),
            F.sum(price).alias("price_sum"),
            count(price).alias("price_count"),
        )
        .withColumns(
            {name: _decode_trade_sort_key(col(name)) for name in ("first", "last")}
        )
        .drop(*high_bits)
    )


def to_store_items(bars: DataFrame) -> DataFrame:
    """Convert bars to key-value store items. Values that overflow their decimal type become null."""
    return round_to_store_precision(bars).withColumns(
        {name: format_iso(name) for name in ("window_start", "window_end")}
    )


def round_to_store_precision(bars: DataFrame) -> DataFrame:
    """Round bar metrics to the key-value store's precision, leaving timestamps unchanged."""
    rounded = {
        field.name: round_exact(field.name, field.dataType)
        for field in BAR_ITEM_SCHEMA
        if isinstance(field.dataType, DecimalType)
    }
    return bars.select(*BAR_SCHEMA.names).withColumns(rounded)


def _price_to_ticks(price: Column) -> Column:
    """Convert a price to integer ticks, or null if the conversion would be lossy."""
    ticks = rint(price * _TICKS_PER_UNIT)
    is_exact = (F.abs(ticks) < 2.0**53) & (ticks / _TICKS_PER_UNIT == price)
    return when(is_exact, ticks.cast("long"))


def _decode_trade_sort_key(sort_key: Column) -> Column:
    """Unpack a sort key into time, id and price, restoring the high bits from the grouping key."""
    trade_time = unix_millis("event_time") + shiftright(sort_key, _ID_BITS + _TICK_BITS)
    id_low_bits = _low_bits(shiftright(sort_key, _TICK_BITS), _ID_BITS)
    ticks = shiftleft("tick_block", _TICK_BITS) + _low_bits(sort_key, _TICK_BITS)
    return struct(
        trade_time.alias("trade_time"),
        (shiftleft("id_block", _ID_BITS) + id_low_bits).alias("trade_id"),
        coalesce("odd_price", ticks / _TICKS_PER_UNIT).alias("price"),
    )


def _low_bits(value: Column, n_bits: int) -> Column:
    return coalesce(value.cast("long").bitwiseAND(2**n_bits - 1), lit(0))
