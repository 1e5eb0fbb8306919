"""Dashboard queries over keyed store items. Null metrics are served as 0."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    row_number,
    struct,
    upper,
)

from tickbars.functions.numbers import change_pct, direction
from tickbars.functions.symbols import display_label, product_symbol
from tickbars.operators.ordering import with_row_numbers, with_sort_position
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint

ChartRange = Literal["earliest", "latest"]

# Number of bars per chart, and display precision of the headline change and volume.
CHART_BARS = 60
CHANGE_DECIMALS, VOLUME_DECIMALS = 3, 4

# Watchlists are maintained by hand, so usually short. Longer ones use a join, not an IN filter.
_MAX_IN_FILTER_SIZE = 10_000
_METRIC_COLUMNS = ("open", "high", "low", "close", "volume", "vwap")
_SERVING_COLUMNS = ("window_start", *_METRIC_COLUMNS, "trade_count")


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return each distinct watchlist symbol with its first ``entry_no``."""
    return watchlist.groupBy(product_symbol("product_id").alias("symbol")).agg(
        F.min("entry_no").alias("entry_no")
    )


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose symbol is on the watchlist, using predicate pushdown for short lists."""
    symbols_df = watchlist.select(product_symbol("product_id").alias("symbol"))
    symbols = [row.symbol for row in symbols_df.take(_MAX_IN_FILTER_SIZE + 1)]
    if len(symbols) > _MAX_IN_FILTER_SIZE:
        return df.join(symbols_df, "symbol", "left_semi")
    return df.filter(col("symbol").isin(symbols))


def chart_bars(
    items: DataFrame, chart_range: ChartRange = "latest", count: int = CHART_BARS
) -> DataFrame:
    """Return each symbol's earliest or latest items, numbered by ``bar_no`` in time order.

    Spark applies the limit in each task before the shuffle, so full histories are not shuffled.
    """
    sort_order = {"earliest": asc, "latest": desc}[chart_range]("window_start")
    symbol_window = Window.partitionBy("symbol")
    return (
        items.withColumn("place", row_number().over(symbol_window.orderBy(sort_order)))
        .filter(col("place") <= count)
        .withColumn("bar_no", row_number().over(symbol_window.orderBy("window_start")))
        .withColumns({name: col(name).cast("double") for name in _METRIC_COLUMNS})
        .fillna(0, [*_METRIC_COLUMNS, "trade_count"])
        .select("symbol", "bar_no", *_SERVING_COLUMNS)
    )


def get_symbol_chart(
    items: DataFrame, symbol: str, chart_range: ChartRange = "latest"
) -> DataFrame:
    """Return the chart for ``symbol`` (case-insensitive). The filter is pushed down to the scan."""
    return chart_bars(
        items.filter(col("symbol") == symbol.upper()), chart_range
    ).orderBy("bar_no")


def get_requested_charts(
    requests: DataFrame, items: DataFrame, chart_range: ChartRange = "earliest"
) -> DataFrame:
    """Bulk ``get_symbol_chart``: one row per request and bar. Ranks only requested symbols."""
    normalised = requests.select("request_id", upper("symbol").alias("symbol"))
    request_counts = GroupSummary.of(
        normalised.groupBy("symbol").count(), ["symbol"], weight="count"
    )
    charts = (
        chart_bars(request_counts.join_to(items), chart_range)
        .groupBy("symbol")
        .agg(collect_list(struct("bar_no", *_SERVING_COLUMNS)).alias("bars"))
    )
    # Small requests fan out into large results, so partitioning by input size gives too few tasks.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        GroupSummary.of(request_counts.join_to(charts), ["symbol"], weight="count")
        .join_to(normalised.repartition(num_partitions, "request_id"))
        .select("request_id", "symbol", inline("bars"))
    )


def latest_bar_metrics(items: DataFrame) -> DataFrame:
    """Return each symbol's latest metrics, with percent change and rounded display values."""
    change = change_pct("open", "close")
    return chart_bars(items, "latest", count=1).select(
        "symbol",
        "window_start",
        "close",
        "vwap",
        change.alias("change_pct"),
        direction(lit(0), change).alias("direction"),
        "high",
        "low",
        "volume",
        "trade_count",
        F.round(change, CHANGE_DECIMALS).alias("change_shown"),
        F.round("volume", VOLUME_DECIMALS).alias("volume_shown"),
    )


def dashboard_charts(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the data points of the earliest and latest charts for each watchlist symbol."""
    watchlist_items = filter_by_watchlist(items, watchlist)
    earliest, latest = (
        chart_bars(watchlist_items, chart_range).withColumns(
            {
                "chart_range": lit(chart_range),
                "headline": col("bar_no")
                == F.max("bar_no").over(Window.partitionBy("symbol")),
            }
        )
        for chart_range in ("earliest", "latest")
    )
    return earliest.unionByName(latest).select(
        "symbol",
        "chart_range",
        display_label("symbol").alias("label"),
        "bar_no",
        "window_start",
        regexp_extract("window_start", r"T(\d\d:\d\d)", 1).alias("time_label"),
        "close",
        "vwap",
        "volume",
        direction("open", "close").alias("direction"),
        change_pct("open", "close").alias("change_pct"),
        "headline",
    )


def symbol_directory(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """List every traded or watchlist symbol with its record count, numbered in code point order."""
    trade_counts = trades.filter(isnotnull("symbol")).groupBy("symbol").count()
    all_symbols = trade_counts.join(watchlist_symbols(watchlist), "symbol", "full")
    sorted_symbols = checkpoint(
        with_sort_position(all_symbols, [], ["symbol"], "place")
    )
    return with_row_numbers(sorted_symbols, [], "place", "sort_no").select(
        "symbol",
        "sort_no",
        display_label("symbol").alias("label"),
        isnotnull("entry_no").alias("listed"),
        "entry_no",
        coalesce("count", lit(0)).alias("records"),
    )
