"""Validate, merge, roll up and gap-fill archived one-minute bars.

Archive rows with the same symbol and minute are exact duplicates from retried writes. After
deduplication a symbol has at most 1,440 bars per day, which bounds every window used here.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickbars.functions import any_of
from tickbars.functions.numbers import finite_or_null, is_finite
from tickbars.functions.times import MINUTE, floor_time, epoch_period_index, utc_date
from tickbars.schemas import BAR_KEY

PRICE_COLUMNS = ("open", "high", "low", "close")
METRIC_COLUMNS = (*PRICE_COLUMNS, "volume", "vwap", "avg_price")

# Relative tolerance for averages that fall outside the low-high range due to rounding error.
_RANGE_TOLERANCE = 1e-9


def deduplicate_bars(bars: DataFrame, condition: Column | None = None) -> DataFrame:
    """Deduplicate bars that have a symbol and match ``condition``, and add the UTC ``bar_date``."""
    with_symbol = bars.filter(isnotnull("symbol"))
    filtered = with_symbol if condition is None else with_symbol.filter(condition)
    return filtered.dropDuplicates(list(BAR_KEY)).withColumn(
        "bar_date", utc_date("window_start")
    )


def symbol_day_window() -> WindowSpec:
    """Return a window partitioned by symbol and date, for use on deduplicated bars."""
    return Window.partitionBy("symbol", "bar_date")


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated data quality rule."""
    deduplicated = bars.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        *[finite_or_null(first(name)).alias(name) for name in METRIC_COLUMNS],
    )
    low = col("low")
    high = col("high")
    volume = col("volume")
    has_missing_value = any_of(
        isnull(name) for name in METRIC_COLUMNS if name != "vwap"
    )
    bounded_cols = ("open", "close", "vwap", "avg_price")
    rules = {
        "no_symbol": isnull("symbol"),
        "repeated": col("copies") > 1,
        "missing_value": has_missing_value | (isnull("vwap") & ~volume.eqNullSafe(0)),
        "non_positive_price": low <= 0,
        "negative_volume": volume < 0,
        "outside_range": (low - least(*bounded_cols) > _RANGE_TOLERANCE * F.abs(low))
        | (greatest(*bounded_cols) - high > _RANGE_TOLERANCE * F.abs(high)),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return deduplicated.select(*BAR_KEY, explode(violations).alias("rule_name")).filter(
        isnotnull("rule_name")
    )


def classify_upserts(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return each rebuilt bar's key with an ``origin`` of ``replaced`` or ``inserted``."""
    existing_keys = (
        existing.select(*BAR_KEY).distinct().withColumn("origin", lit("replaced"))
    )
    origins = rebuilt.select(*BAR_KEY).join(existing_keys, list(BAR_KEY), "left")
    return origins.fillna({"origin": "inserted"})


def roll_up(bars: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Aggregate one-minute bars into longer intervals, ignoring null and non-finite values.

    Bars are repartitioned by a period divisible by every width, so all widths share one shuffle.
    """
    minute_bars = (
        deduplicate_bars(bars)
        .withColumns({name: finite_or_null(name) for name in METRIC_COLUMNS})
        .withColumn(
            "period",
            epoch_period_index("window_start", math.lcm(*widths_minutes) * MINUTE),
        )
        .withColumnRenamed("window_start", "minute")
        .repartition("symbol", "period")
        .withColumn("width_minutes", explode(lit(sorted(set(widths_minutes)))))
        .withColumn("window_start", floor_time("minute", col("width_minutes") * MINUTE))
    )
    weight = when(isnotnull("vwap") & (col("volume") > 0), col("volume"))
    return (
        minute_bars.groupBy("width_minutes", "symbol", "window_start", "period")
        .agg(
            min_by("open", when(isnotnull("open"), col("minute"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(isnotnull("close"), col("minute"))).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
            (F.sum(col("vwap") * weight) / F.sum(weight)).alias("vwap"),
            count("*").alias("bars"),
        )
        .drop("period")
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill missing minutes between each symbol's first and last bar of each date.

    Generated bars are flagged ``filled``, priced at the last close, with zero volume and trades.
    """
    start = unix_seconds("window_start")
    next_start = lead(start).over(symbol_day_window().orderBy("window_start"))
    minute_bars = (
        deduplicate_bars(bars, is_finite("close"))
        .withColumn("last_second", coalesce(next_start - MINUTE, start))
        .withColumn("second", explode(sequence(start, "last_second", lit(MINUTE))))
        .withColumn("filled", col("second") > start)
    )
    fill_values = {
        **dict.fromkeys(PRICE_COLUMNS, col("close")),
        "volume": 0.0,
        "trade_count": 0,
    }
    return minute_bars.select(
        "symbol",
        timestamp_seconds("second").alias("window_start"),
        *[
            when(col("filled"), value).otherwise(col(name)).alias(name)
            for name, value in fill_values.items()
        ],
        "filled",
    )
