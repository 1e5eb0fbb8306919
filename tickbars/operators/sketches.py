"""Mergeable trade sketches that can be persisted, so historical trades are scanned only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    timestamp_millis,
)

from tickbars.functions.numbers import is_positive
from tickbars.functions.times import HOUR, epoch_period_index, utc_date
from tickbars.operators.decoding import has_symbol_and_time

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most; its standard error is 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size takes about 20 KB at most; its rank error is about 0.4%.
_KLL_SIZE = 800

SIZE_QUANTILES = {"p50_quantity": 0.5, "p95_quantity": 0.95, "p99_quantity": 0.99}


def daily_id_sketches(trades: DataFrame) -> DataFrame:
    """Return the record count and an HLL sketch of trade ids per symbol and ``trade_date``."""
    return (
        _timestamped_trades(trades.filter(isnotnull("trade_id")))
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("trade_id", _HLL_BITS).alias("ids"),
        )
    )


def estimate_unique_trades(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades per symbol, by date and for ``all``, from ``daily_id_sketches``."""
    periods = explode(array(col("trade_date").cast("string"), lit("all")))
    return (
        sketches.withColumn("period_name", periods)
        .groupBy("symbol", "period_name")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("unique_trades"),
        )
    )


def hourly_size_sketches(trades: DataFrame) -> DataFrame:
    """Return the count and a KLL sketch of positive trade quantities per symbol and hour."""
    return (
        _timestamped_trades(trades.filter(is_positive("quantity")))
        .groupBy("symbol", epoch_period_index("event_time", HOUR).alias("epoch_hour"))
        .agg(
            count("*").alias("trades"),
            kll_sketch_agg_double("quantity", _KLL_SIZE).alias("sizes"),
        )
    )


def estimate_size_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate trade size percentiles per symbol from ``hourly_size_sketches``."""
    merged = sketches.groupBy("symbol").agg(
        F.sum("trades").alias("trades"),
        count_distinct("epoch_hour").alias("active_hours"),
        kll_merge_agg_double("sizes", _KLL_SIZE).alias("sizes"),
    )
    return merged.withColumns(
        {
            name: kll_sketch_get_quantile_double("sizes", lit(quantile))
            for name, quantile in SIZE_QUANTILES.items()
        }
    ).drop("sizes")


def _timestamped_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(has_symbol_and_time()).withColumn(
        "event_time", timestamp_millis("trade_time")
    )
