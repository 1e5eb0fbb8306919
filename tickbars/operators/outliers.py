"""Price outliers by Tukey's rule: more than 1.5 interquartile ranges outside the quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tickbars.functions.numbers import is_finite
from tickbars.functions.times import HOUR, floor_epoch_ms
from tickbars.operators.decoding import has_symbol_and_time
from tickbars.operators.quantiles import NARROW_VALUE_BITS, QUARTILES, quantiles
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint, checkpoint_with_metrics

IQR_MULTIPLIER = 1.5

# Accuracy for percentile_approx: the relative rank error per symbol is at most 1 / accuracy.
_SKETCH_ACCURACY = 400


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return trades that have a symbol and a finite price."""
    return trades.filter(isnotnull("symbol") & is_finite("price"))


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3``."""
    iqr = col("q3") - col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_fence": col("q1") - IQR_MULTIPLIER * iqr,
            "upper_fence": col("q3") + IQR_MULTIPLIER * iqr,
        }
    )


def is_outlier() -> Column:
    """Check whether the row's price is strictly outside its Tukey fences."""
    return (col("price") < col("lower_fence")) | (col("price") > col("upper_fence"))


def price_histogram(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Count ``trades`` per group and finite price, and checkpoint the result.

    Prices move in ticks, so the histogram is far smaller than the input and avoids rescanning it.
    """
    counts = (
        filter_priced_trades(trades)
        .groupBy(*keys, "price")
        .agg(count("*").alias("trades"))
    )
    return checkpoint(counts)


def histogram_fences(
    histogram: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute each ``price_histogram`` group's ``prices`` count, exact quartiles and fences."""
    quartiles = quantiles(
        histogram, keys, "price", QUARTILES, "trades", NARROW_VALUE_BITS
    )
    return with_fences(quartiles.withColumnRenamed("n", "prices"))


def price_fences(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Build a price histogram from trades and return its ``histogram_fences``."""
    return histogram_fences(price_histogram(trades, keys), keys)


def join_fences(
    trades: DataFrame, fences: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Inner-join priced trades (batch or streaming) to their group's fences."""
    return GroupSummary.of(fences, keys, weight="prices").join_to(
        filter_priced_trades(trades)
    )


def approximate_quartiles(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's price quartiles in a single pass, with rank error well below 1%."""
    probabilities = [percent / 100 for percent in QUARTILES.values()]
    estimates = percentile_approx("price", probabilities, _SKETCH_ACCURACY)
    return (
        filter_priced_trades(trades)
        .groupBy("symbol")
        .agg(
            count("*").alias("prices"),
            *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        )
    )


def count_outliers(trades: DataFrame) -> DataFrame:
    """Return each symbol's quartiles, fences and count of price ``outliers``."""
    histogram = price_histogram(trades)
    fences = histogram_fences(histogram)
    fence_aggs = [
        first(name).alias(name) for name in fences.columns if name != "symbol"
    ]
    outlier_count = F.sum(when(is_outlier(), col("trades")).otherwise(0)).alias(
        "outliers"
    )
    return (
        join_fences(histogram, fences).groupBy("symbol").agg(*fence_aggs, outlier_count)
    )


def with_total_outliers(counts: DataFrame) -> DataFrame:
    """Add the outlier total across all symbols to each row of ``count_outliers`` output."""
    checkpointed, metrics = checkpoint_with_metrics(counts, total=F.sum("outliers"))
    return checkpointed.withColumn("total_outliers", lit(metrics["total"]).cast("long"))


def find_hourly_outliers(trades: DataFrame) -> DataFrame:
    """Return trades outside the fences for their symbol and hour, so slow drift is not flagged."""
    keys = ("symbol", "hour_start")
    hourly_trades = trades.filter(has_symbol_and_time()).withColumn(
        "hour_start", floor_epoch_ms("trade_time", HOUR)
    )
    return (
        join_fences(hourly_trades, price_fences(hourly_trades, keys), keys)
        .filter(is_outlier())
        .select(*keys, "trade_id", "trade_time", "price", "lower_fence", "upper_fence")
    )


def find_fence_breaches(trades: DataFrame, fences: DataFrame) -> DataFrame:
    """Return trades outside their symbol's fences, with the ``breach`` side and ``fence`` value."""
    is_below_fence = col("price") < col("lower_fence")
    return (
        join_fences(trades, fences)
        .filter(is_outlier())
        .select(
            *trades.columns,
            when(is_below_fence, "low").otherwise("high").alias("breach"),
            when(is_below_fence, col("lower_fence"))
            .otherwise(col("upper_fence"))
            .alias("fence"),
        )
    )
