"""Order flow metrics: buy and sell volume, and execution price relative to VWAP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tickbars.functions.numbers import is_positive
from tickbars.functions.times import HOUR, MINUTE, floor_epoch_ms, floor_time
from tickbars.operators.decoding import has_symbol_and_time


def order_flow(trades: DataFrame) -> DataFrame:
    """Aggregate trade count and volume by side, per symbol and minute. Price is ignored."""
    is_sell = col("buyer_maker")
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    return (
        _trades_with_quantity(trades)
        .groupBy("symbol", "window_start")
        .agg(
            count_if(~is_sell).alias("buy_trades"),
            count_if(is_sell).alias("sell_trades"),
            _volume_where(~is_sell).alias("buy_volume"),
            _volume_where(is_sell).alias("sell_volume"),
            _volume_where(is_sell.isNull()).alias("unknown_volume"),
        )
        .withColumn("buy_share", try_divide(buy_volume, buy_volume + sell_volume))
    )


def price_to_vwap_ratio(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted mean ratio of price to minute VWAP per symbol, hour and side.

    All trades in a minute share one VWAP, so the ratio is derived from each side's turnover in
    that minute, which avoids joining trades to bars.
    """
    is_sell = col("buyer_maker")
    side = when(is_sell, "sell").when(~is_sell, "buy").otherwise("unknown")
    side_totals = (
        _trades_with_quantity(trades)
        .filter(is_positive("price"))
        .groupBy("symbol", "window_start", side.alias("side"))
        .agg(
            count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            F.sum(col("price") * col("quantity")).alias("turnover"),
        )
        .withColumn("hour_start", floor_time("window_start", HOUR))
        .repartition("symbol", "hour_start")
    )
    minute_window = Window.partitionBy("symbol", "hour_start", "window_start")
    vwap = F.sum("turnover").over(minute_window) / F.sum("volume").over(minute_window)
    return (
        side_totals.withColumn("weighted_ratio", try_divide("turnover", vwap))
        .groupBy("symbol", "hour_start", "side")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            (F.sum("weighted_ratio") / F.sum("volume")).alias("price_to_vwap"),
        )
    )


def _trades_with_quantity(trades: DataFrame) -> DataFrame:
    valid_trades = trades.filter(has_symbol_and_time() & is_positive("quantity"))
    return valid_trades.withColumn("window_start", floor_epoch_ms("trade_time", MINUTE))


def _volume_where(condition: Column) -> Column:
    return F.sum(when(condition, col("quantity")).otherwise(0.0))
