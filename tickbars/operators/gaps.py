"""Gap detection for sequences that should be consecutive: trade ids and topic offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    pmod,
    sort_array,
    transform,
    try_subtract,
    when,
)

from tickbars.operators.ordering import filter_with_next_row
from tickbars.schemas import TOPIC_POSITION, TRADE_KEY

# Ids are grouped into blocks of this size so that the offset within a block fits in a tinyint.
_IDS_PER_BLOCK = 128


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find missing trade id ranges per symbol, with the trade times before and after each gap.

    The first pass finds gaps between consecutive id ranges, and the second looks up the boundary
    times. Trades are shuffled once, and the windows process one row per range instead of per id.
    """
    trade_id = col("trade_id")
    trade_time = col("trade_time")
    keyed_trades = trades.filter(isnotnull("symbol") & isnotnull("trade_id")).select(
        *TRADE_KEY, trade_time
    )
    gaps = _rows_before_gaps(
        _consecutive_id_ranges(keyed_trades), ["symbol"], "first_id", "last_id"
    ).select(
        "symbol",
        col("first_missing").alias("first_missing_id"),
        col("last_missing").alias("last_missing_id"),
        col("missing").alias("missing_trades"),
    )
    id_before = col("first_missing_id") - 1
    id_after = col("last_missing_id") + 1
    boundaries = gaps.withColumn("trade_id", explode(array(id_before, id_after)))
    # Gaps grow with the capture, so they are not broadcast. A hash join avoids sorting the trades.
    return (
        keyed_trades.join(boundaries.hint("shuffle_hash"), list(TRADE_KEY))
        .groupBy(*gaps.columns)
        .agg(
            F.max(when(trade_id == id_before, trade_time)).alias("before_ms"),
            F.min(when(trade_id == id_after, trade_time)).alias("after_ms"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per topic partition, with the arrival times around each gap."""
    *partition_keys, offset_col = TOPIC_POSITION
    arrivals = records.select(*TOPIC_POSITION, "arrived_at")
    return _rows_before_gaps(
        arrivals, partition_keys, offset_col, offset_col, carry=["arrived_at"]
    ).select(
        *partition_keys,
        col("first_missing").alias("first_missing_offset"),
        col("last_missing").alias("last_missing_offset"),
        col("missing").alias("missing_records"),
        col("arrived_at").alias("before_at"),
        col("next.arrived_at").alias("after_at"),
    )


def _consecutive_id_ranges(trades: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each consecutive id range per symbol.

    Ranges are also split at block boundaries, which bounds ``collect_set`` for any symbol size.
    """
    block_offset = pmod("trade_id", _IDS_PER_BLOCK)
    blocks = trades.groupBy(
        "symbol", (col("trade_id") - block_offset).alias("start")
    ).agg(sort_array(collect_set(block_offset.cast("tinyint"))).alias("places"))
    range_starts = array_except("places", transform("places", lambda n: n + 1)).alias(
        "first"
    )
    range_ends = array_except("places", transform("places", lambda n: n - 1)).alias(
        "last"
    )
    return blocks.select(
        "symbol", "start", inline(arrays_zip(range_starts, range_ends))
    ).select(
        "symbol",
        (col("start") + col("first")).alias("first_id"),
        (col("start") + col("last")).alias("last_id"),
    )


def _rows_before_gaps(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose inclusive range from ``start_col`` to ``end_col`` is followed by a gap."""
    range_end = col(end_col)
    last_missing = col("next")[start_col] - 1
    return filter_with_next_row(
        df, keys, start_col, keep=last_missing > range_end, carry=carry
    ).withColumns(
        {
            "first_missing": range_end + 1,
            "last_missing": last_missing,
            "missing": try_subtract(last_missing, range_end),
        }
    )
