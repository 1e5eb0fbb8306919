"""Data quality metrics for captured trades. Includes duplicates; null symbols form one group."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    try_subtract,
)

from tickbars.functions import any_of
from tickbars.functions.numbers import is_finite
from tickbars.operators.duplicates import count_distinct_trade_ids, nullify_non_finite
from tickbars.operators.outliers import count_outliers
from tickbars.operators.quantiles import interpolated_quantiles, quantiles
from tickbars.schemas import TRADE_SCHEMA
from tickbars.workspace import checkpoint

# Weights of the quality score components, summing to 100.
COMPLETENESS_POINTS = 40
UNIQUENESS_POINTS = 30
OUTLIER_FREE_POINTS = 30

LAG_PERCENTILES = {"p50_lag_ms": 50, "p95_lag_ms": 95, "p99_lag_ms": 99}
VALUE_PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p95": 95, "p99": 99}


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that have one row per key and share only the key columns.

    Null keys match, and empty ``keys`` gives a single row. Any number of inputs takes one shuffle.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    metric_aggs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*metric_aggs)


def summarise_trades(trades: DataFrame) -> DataFrame:
    """Return one row with the record count, symbol count and time range."""
    per_symbol = trades.groupBy("symbol").agg(
        count("*").alias("records"),
        F.min("trade_time").alias("earliest_ms"),
        F.max("trade_time").alias("latest_ms"),
    )
    span_ms = F.max("latest_ms").cast("double") - F.min("earliest_ms")
    return per_symbol.agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        count("*").alias("symbols"),
        F.min("earliest_ms").alias("earliest_ms"),
        F.max("latest_ms").alias("latest_ms"),
        (span_ms / 1_000).alias("span_seconds"),
        (span_ms / 60_000).alias("span_minutes"),
    )


def symbol_stat_aggs() -> list[Column]:
    """Return the streaming-compatible per-symbol aggregates. Inputs must be finite."""
    return [
        count("*").alias("records"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
        stddev_samp("price").alias("stddev_price"),
        avg("quantity").alias("avg_qty"),
    ]


def symbol_stats(trades: DataFrame, id_counts: DataFrame | None = None) -> DataFrame:
    """Return record and distinct trade id counts and finite price and quantity stats per symbol.

    Pass ``id_counts`` to reuse an existing result of ``count_distinct_trade_ids``.
    """
    stats = nullify_non_finite(trades).groupBy("symbol").agg(*symbol_stat_aggs())
    id_counts = count_distinct_trade_ids(trades) if id_counts is None else id_counts
    unique_counts = id_counts.select("symbol", col("unique_ids").alias("unique_trades"))
    symbol_col, records_col, *stat_cols = stats.columns
    return combine_summaries([symbol_col], stats, unique_counts).select(
        symbol_col, records_col, "unique_trades", *stat_cols
    )


def null_report(df: DataFrame) -> DataFrame:
    """Report each column's null count, completeness percentage and whether it is null-free."""

    def build_null_stats(name: str) -> Column:
        null_count = count("*") - count(name)
        return struct(
            lit(name).alias("column_name"),
            null_count.alias("nulls"),
            try_divide(100 * count(name), count("*")).alias("completeness_pct"),
            (null_count == 0).alias("clean"),
        )

    report = df.agg(array(*map(build_null_stats, df.columns)).alias("columns"))
    return report.select(inline("columns"))


def lag_summary(df: DataFrame, keys: Sequence[str], lag_ms: Column) -> DataFrame:
    """Return the count, mean, maximum and exact percentiles of non-null lags per group.

    Lags are low-cardinality integer milliseconds, so all metrics come from a histogram built in
    one pass. This is exact, and cheaper than merging per-task sketches.
    """
    histogram = checkpoint(
        df.groupBy(*keys, lag_ms.alias("lag_ms")).count().filter(isnotnull("lag_ms"))
    )
    totals = histogram.groupBy(*keys).agg(
        coalesce(F.sum("count"), lit(0)).alias("records"),
        (F.sum(col("lag_ms").cast("double") * col("count")) / F.sum("count")).alias(
            "avg_lag_ms"
        ),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    percentiles = quantiles(histogram, keys, "lag_ms", LAG_PERCENTILES, weight="count")
    return combine_summaries(keys, totals, percentiles).select(
        *keys, "records", "avg_lag_ms", *LAG_PERCENTILES, "max_lag_ms"
    )


def capture_lag(trades: DataFrame) -> DataFrame:
    """Summarise capture lag in one row. ``measured`` is 0 if ``capture_time`` is missing."""
    if "capture_time" not in trades.columns:
        trades = trades.limit(0).withColumn("capture_time", lit(None).cast("long"))
    summary = lag_summary(trades, [], try_subtract("capture_time", "trade_time"))
    return summary.withColumnRenamed("records", "measured").drop("max_lag_ms")


def quality_score(
    complete: Column | float, unique: Column, outlier_free: Column
) -> Column:
    """Compute a weighted score out of 100 from three rates between 0 and 1."""
    return (
        COMPLETENESS_POINTS * complete
        + UNIQUENESS_POINTS * unique
        + OUTLIER_FREE_POINTS * outlier_free
    )


def quality_scores(trades: DataFrame, by_symbol: bool = True) -> DataFrame:
    """Compute completeness, uniqueness and outlier-free rates, per symbol or for all trades.

    ``score`` assumes full completeness; ``measured_score`` uses the observed completeness rate.
    """
    is_complete = ~any_of(map(isnull, TRADE_SCHEMA.names))
    counts = [
        nullify_non_finite(trades)
        .groupBy("symbol")
        .agg(count("*").alias("records"), count_if(is_complete).alias("complete")),
        count_distinct_trade_ids(trades).select("symbol", "unique_keys"),
        count_outliers(trades).select("symbol", "outliers"),
    ]
    record_count = F.sum("records")
    rates = (
        combine_summaries(["symbol"], *counts)
        .groupBy(*(["symbol"] if by_symbol else []))
        .agg(
            coalesce(record_count, lit(0)).alias("records"),
            (F.sum("complete") / record_count).alias("complete_rate"),
            (F.sum("unique_keys") / record_count).alias("unique_rate"),
            ((record_count - coalesce(F.sum("outliers"), lit(0))) / record_count).alias(
                "outlier_free_rate"
            ),
        )
    )
    shared_rates = (col("unique_rate"), col("outlier_free_rate"))
    return rates.withColumns(
        {
            "score": quality_score(1.0, *shared_rates),
            "measured_score": quality_score(col("complete_rate"), *shared_rates),
        }
    )


def value_distribution(trades: DataFrame) -> DataFrame:
    """Return stats and exact percentiles of finite prices and quantities per non-null symbol."""
    keys = ["symbol", "field_name"]
    values = (
        trades.filter(isnotnull("symbol"))
        .unpivot("symbol", ["price", "quantity"], "field_name", "value")
        .filter(is_finite("value"))
    )
    stats = values.groupBy(*keys).agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("avg_value"),
        stddev_samp("value").alias("stddev_value"),
    )
    percentiles = interpolated_quantiles(values, keys, "value", VALUE_PERCENTILES)
    return combine_summaries(keys, stats, percentiles.drop("n"))
