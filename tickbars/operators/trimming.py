"""Iterative removal of price outliers, since extreme outliers can mask milder ones.

Each symbol's price histogram is ranked once. The remaining prices always form a contiguous rank
range, so an iteration needs no sort: one aggregation looks up the quartiles by rank, and another
finds the ranks within the IQR fences. Each iteration processes all symbols together.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from tickbars.operators.outliers import is_outlier, price_histogram, with_fences
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint


def stable_price_ranges(trades: DataFrame) -> DataFrame:
    """Trim outliers until convergence and return each symbol's price range and iteration count."""
    ranked = _with_ranks(price_histogram(trades))
    remaining = ranked.withColumns({"below": lit(0), "kept": col("total")})
    results = []
    while True:
        ranges = _trim_once(remaining)
        converged = ranges.frame.filter(~col("trimmed")).withColumn(
            "rounds", lit(len(results))
        )
        results.append(converged)
        if not ranges.measures["unfinished"]:
            break
        in_range = col("price").between(col("min_price"), col("max_price"))
        remaining = ranges.join_to(ranked).filter(col("trimmed") & in_range)
    return reduce(DataFrame.union, results).select(
        "symbol", "rounds", "kept", "removed", "min_price", "max_price", "avg_price"
    )


def _with_ranks(histogram: DataFrame) -> DataFrame:
    """Add the cumulative trade count at each price (``rank``) and the symbol's ``total``.

    Range partitioning splits a large symbol across partitions, each summed independently.
    """
    sorted_histogram = histogram.orderBy("symbol", "price")
    partitioned = checkpoint(sorted_histogram.withColumn("slice", spark_partition_id()))
    symbol_window = Window.partitionBy("symbol")
    size = col("size")
    offsets = (
        partitioned.groupBy("symbol", "slice")
        .agg(F.sum("trades").alias("size"), count("*").alias("prices"))
        .withColumn("earlier", F.sum(size).over(symbol_window.orderBy("slice")) - size)
        .withColumn("total", F.sum(size).over(symbol_window))
    )
    local_rank = F.sum("trades").over(
        Window.partitionBy("symbol", "slice").orderBy("price")
    )
    with_offsets = GroupSummary.of(
        offsets, ["symbol", "slice"], weight="prices"
    ).join_to(partitioned)
    rank = (col("earlier") + local_rank).alias("rank")
    return checkpoint(with_offsets.select("symbol", "price", "trades", "total", rank))


def _trim_once(remaining: DataFrame) -> GroupSummary:
    """Trim outliers once from each symbol's ``kept`` trades, ranked after offset ``below``."""
    price = col("price")
    trade_count = col("trades")
    rank = col("rank")

    def quartile_agg(number: int) -> Column:
        at_or_above = 4 * (rank - col("below")) >= number * col("kept")
        return F.min(when(at_or_above, price)).alias(f"q{number}")

    quartiles = remaining.groupBy("symbol").agg(
        quartile_agg(1), quartile_agg(3), count("*").alias("n")
    )
    fences = GroupSummary.of(with_fences(quartiles), ["symbol"], weight="n")
    ranges = (
        fences.join_to(remaining)
        .filter(~is_outlier())
        .groupBy("symbol")
        .agg(
            F.min(rank - trade_count).alias("below"),
            F.sum(trade_count).alias("kept"),
            (F.max("total") - F.sum(trade_count)).alias("removed"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            (F.sum(price * trade_count) / F.sum(trade_count)).alias("avg_price"),
            (F.sum(trade_count) < F.max("kept")).alias("trimmed"),
        )
    )
    return GroupSummary.of(
        ranges, ["symbol"], weight="kept", unfinished=count_if("trimmed")
    )
