"""Trade deduplication by symbol and trade id, using null-safe equality for both keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
)

from tickbars.functions import any_of
from tickbars.functions.numbers import finite_or_null
from tickbars.operators.summaries import GroupSummary
from tickbars.schemas import CAPTURED_TRADE_SCHEMA, TRADE_KEY

# Columns that should match across duplicates, and the sort order that picks the row to keep.
TRADE_VALUE_COLUMNS = ("price", "quantity", "trade_time", "buyer_maker")
_DEDUP_ORDER = ("capture_time", "trade_time", "price", "quantity", "buyer_maker")


def nullify_non_finite(trades: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and quantities with null."""
    return trades.withColumns(
        {"price": finite_or_null("price"), "quantity": finite_or_null("quantity")}
    )


def first_copies(trades: DataFrame) -> DataFrame:
    """Deduplicate trades, keeping the earliest captured row and the row count in ``copies``.

    Ties are broken by ascending time, price, quantity and side, with nulls last. Using an aggregate
    instead of a window combines any number of duplicates before the shuffle.
    """
    nulls_last = [
        sort_key for name in _DEDUP_ORDER for sort_key in (isnull(name), col(name))
    ]
    return (
        nullify_non_finite(trades)
        .groupBy("trade_id", "symbol")
        .agg(F.min(struct(*nulls_last)).alias("first"), count("*").alias("copies"))
        .withColumns({name: col("first")[name] for name in _DEDUP_ORDER})
        .select(*CAPTURED_TRADE_SCHEMA.names, "copies")
    )


def get_dropped_duplicates(trades: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct rows dropped by ``first_copies``, with their counts in ``copies``."""
    row_values = struct(*_DEDUP_ORDER)
    duplicated_trades = deduplicated.filter(col("copies") > 1).select(
        *TRADE_KEY, "copies", row_values.alias("kept")
    )
    return (
        GroupSummary.of(duplicated_trades, TRADE_KEY, weight="copies")
        .join_to(nullify_non_finite(trades))
        .groupBy(*CAPTURED_TRADE_SCHEMA.names)
        .agg(
            (count("*") - F.max((row_values == col("kept")).cast("int"))).alias(
                "copies"
            )
        )
        .filter(col("copies") > 0)
    )


def count_distinct_trade_ids(trades: DataFrame) -> DataFrame:
    """Count distinct ids per symbol: ``unique_ids`` excludes null and ``unique_keys`` includes it.

    Ids are sequential, so each task packs them into 64-bit masks and shuffles those. The count is
    exact, at a fraction of the cost of ``count_distinct``, which shuffles every id.
    """
    masks = trades.groupBy("symbol", shiftright("trade_id", 6)).agg(
        bit_or(expr("shiftleft(1L, int(trade_id & 63))")).alias("mask")
    )
    id_count = bit_count("mask")
    return masks.groupBy("symbol").agg(
        F.sum(coalesce(id_count, lit(0))).alias("unique_ids"),
        F.sum(coalesce(id_count, lit(1))).alias("unique_keys"),
    )


def duplicate_report(trades: DataFrame) -> DataFrame:
    """Count duplicate rows and trades with conflicting duplicates per symbol."""
    # NaN stands in for null prices and quantities, so only the other fields shuffle a null count.
    is_partially_null = any_of(map(_is_partially_null, ("trade_time", "buyer_maker")))
    has_conflict = is_partially_null | _has_conflicting_values(TRADE_VALUE_COLUMNS)
    per_trade = (
        nullify_non_finite(trades)
        .fillna(math.nan, ["price", "quantity"])
        .groupBy("trade_id", "symbol")
        .agg(count("*").alias("copies"), has_conflict.alias("disagree"))
    )
    record_count = F.sum("copies")
    duplicate_count = F.sum("copies") - count("*")
    return per_trade.groupBy("symbol").agg(
        record_count.alias("records"),
        count("*").alias("unique_trades"),
        duplicate_count.alias("duplicates"),
        (100 * duplicate_count / record_count).alias("duplicate_pct"),
        F.max("copies").alias("most_copies"),
        count_if(col("disagree") & isnotnull("trade_id")).alias("conflicting_trades"),
    )


def _is_partially_null(name: str) -> Column:
    return count(name).between(1, count("*") - 1)


def _has_conflicting_values(columns: Sequence[str]) -> Column:
    """Check whether any column has more than one distinct non-null value in the group.

    All minima are placed before all maxima. When duplicates match, the maxima repeat the minima as
    one contiguous run, which shuffle compression almost entirely eliminates.
    """
    return struct(*map(F.min, columns)) != struct(*map(F.max, columns))
