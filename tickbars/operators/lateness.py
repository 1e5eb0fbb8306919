"""Estimate the impact of late trades on a streaming job from a recording of the topic.

The job runs one micro-batch per minute, so a trade's event-time high-water mark (``front_ms``) is
the maximum trade time that arrived in any earlier minute. A trade is late if its bar ended at
least the lateness threshold before that mark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    unix_millis,
    when,
)

from tickbars.functions.times import MINUTE, epoch_period_index
from tickbars.operators.bars import (
    DEFAULT_LATENESS_SECONDS,
    bar_metric_columns,
    pre_aggregate_trades,
    partial_bar_merge_aggs,
)
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint

DEFAULT_LATENESS_THRESHOLDS_SECONDS = (0, 30, 60, 120, 300, 1800)


def audit_lateness_thresholds(
    trades: DataFrame,
    thresholds_seconds: Sequence[int] = DEFAULT_LATENESS_THRESHOLDS_SECONDS,
) -> DataFrame:
    """Count the late trades and affected bars for each lateness threshold."""
    late_cols = {seconds: f"late_after_{seconds}" for seconds in thresholds_seconds}
    bars = (
        _partial_bars_with_lateness(trades)
        .groupBy("symbol", "event_time")
        .agg(
            F.sum("trade_count").alias("trades"),
            *[
                _late_trade_count(seconds).alias(name)
                for seconds, name in late_cols.items()
            ],
        )
    )
    totals = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            coalesce(F.sum("trades"), lit(0)).alias("trades"),
            coalesce(F.sum(name), lit(0)).alias("late_trades"),
            count(name).alias("bars_affected"),
        )
        for seconds, name in late_cols.items()
    ]
    return bars.agg(array(*totals).alias("totals")).select(inline("totals"))


def recompute_late_bars(
    trades: DataFrame, threshold_seconds: int = DEFAULT_LATENESS_SECONDS
) -> DataFrame:
    """Recompute the one-minute bars that have late trades, using both on-time and late trades."""
    return (
        _partial_bars_with_lateness(trades)
        .groupBy("symbol", col("event_time").alias("window_start"))
        .agg(
            _late_trade_count(threshold_seconds).alias("late_trades"),
            *partial_bar_merge_aggs(),
        )
        .select("symbol", "window_start", "late_trades", *bar_metric_columns())
        .filter(isnotnull("late_trades"))
    )


def _partial_bars_with_lateness(trades: DataFrame) -> DataFrame:
    """Pre-aggregate bars by arrival minute and add how far each bar end lags the high-water mark."""
    arrivals = trades.withColumn(
        "arrival_minute", epoch_period_index("arrived_at", MINUTE)
    )
    partial_bars = checkpoint(
        pre_aggregate_trades(arrivals, MINUTE, by=["arrival_minute"])
    )
    minute_stats = partial_bars.groupBy("arrival_minute").agg(
        count("*").alias("pieces"), F.max("last.trade_time").alias("newest_ms")
    )
    # This unpartitioned window has only one row per recorded minute, regardless of trade count.
    preceding_window = Window.orderBy("arrival_minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = minute_stats.withColumn(
        "front_ms", F.max("newest_ms").over(preceding_window)
    )
    bar_end_ms = unix_millis("event_time") + MINUTE * 1000
    return (
        GroupSummary.of(high_water_marks, ["arrival_minute"], weight="pieces")
        .join_to(partial_bars)
        .withColumn("overdue_ms", col("front_ms") - bar_end_ms)
    )


def _late_trade_count(threshold_seconds: int) -> Column:
    """Count the late trades in a group of partial bars, returning null if there are none."""
    return F.sum(
        when(col("overdue_ms") >= threshold_seconds * 1000, col("trade_count"))
    )
