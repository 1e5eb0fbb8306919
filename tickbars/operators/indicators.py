"""Market indicators over archived one-minute bars.

No window spans a symbol's full bar history. Each partition holds one day, plus the bars from the
previous day that are replicated to cover the indicator's lookback period.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    cume_dist,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    lit,
    ln,
    max_by,
    min_by,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickbars.functions.numbers import change_pct, direction, is_finite, is_positive
from tickbars.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    epoch_period_index,
    utc_date,
)
from tickbars.operators.history import deduplicate_bars, symbol_day_window
from tickbars.operators.outliers import with_fences
from tickbars.operators.serving import filter_by_watchlist
from tickbars.operators.summaries import GroupSummary
from tickbars.schemas import BAR_KEY
from tickbars.workspace import checkpoint


def lookback_window(max_lag: int, min_lag: int = 0) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` minutes ago, for ``with_lookback``."""
    return (
        symbol_day_window()
        .orderBy(epoch_period_index("window_start", MINUTE))
        .rangeBetween(-max_lag, -min_lag)
    )


def with_lookback(
    bars: DataFrame, minutes: int, columns: Mapping[str, Column]
) -> DataFrame:
    """Add window columns to ``deduplicate_bars`` output, looking back ``minutes`` across dates."""
    if minutes * MINUTE > DAY:
        raise ValueError("a window can look back one day at most")
    source_date = utc_date("window_start")
    overlap_date = utc_date(add_seconds("window_start", minutes * MINUTE))
    return (
        bars.withColumn(
            "bar_date", explode(array_distinct(array(source_date, overlap_date)))
        )
        .withColumns(dict(columns))
        .filter(col("bar_date") == source_date)
    )


def minute_returns(bars: DataFrame) -> DataFrame:
    """Return bars with a positive close, with ``log_return`` if the prior minute also has one."""
    previous_close = F.max("close").over(lookback_window(1, 1))
    return with_lookback(
        deduplicate_bars(bars.select(*BAR_KEY, "close"), is_positive("close")),
        minutes=1,
        columns={"log_return": ln(col("close") / previous_close)},
    )


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative daily volume, trades and VWAP at each bar with volume."""
    running_window = symbol_day_window().orderBy("window_start")
    running_volume = F.sum("volume").over(running_window)
    return deduplicate_bars(bars, is_finite("vwap") & is_positive("volume")).select(
        *BAR_KEY,
        running_volume.alias("day_volume"),
        F.sum("trade_count").over(running_window).alias("day_trades"),
        (
            F.sum(col("vwap") * col("volume")).over(running_window) / running_volume
        ).alias("day_vwap"),
    )


def moving_averages(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute the ``span``-minute rolling mean and standard deviation of the close, and its EMA.

    The exponential moving average (EMA) uses alpha = 2 / (span + 1) and covers the full history.
    """
    rolling_window = lookback_window(span - 1)
    rolling_stats = with_lookback(
        deduplicate_bars(bars.select(*BAR_KEY, "close"), is_finite("close")),
        minutes=span - 1,
        columns={
            "bars_used": count("*").over(rolling_window),
            "mean_close": avg("close").over(rolling_window),
            "stddev_close": stddev_samp("close").over(rolling_window),
        },
    )
    return _with_exponential_mean(rolling_stats, span).select(
        *BAR_KEY, "bars_used", "mean_close", "stddev_close", "ema_close"
    )


def _with_exponential_mean(bars: DataFrame, span: int) -> DataFrame:
    """Add ``ema_close`` by solving the EMA recurrence per day, then chaining the daily results.

    After a day's first k bars, the EMA is ``fresh + fading * opening``: a weighted sum of those k
    closes, plus the decayed EMA as of midnight. Only one row per day is processed sequentially.
    """
    if span < 6:
        raise ValueError(
            "the weights of a span below 6 fade beyond a double's range within a day"
        )
    alpha = 2 / (span + 1)
    running_window = symbol_day_window().orderBy("window_start")
    decay = col("fading")
    partial_ema = checkpoint(
        bars.withColumn(
            "fading", F.pow(lit(1 - alpha), row_number().over(running_window))
        ).withColumn(
            "fresh", alpha * decay * F.sum(col("close") / decay).over(running_window)
        )
    )
    daily_stats = partial_ema.groupBy("symbol", "bar_date").agg(
        count("*").alias("bars"),
        min_by("close", "window_start").alias("first_close"),
        struct(
            max_by("fresh", "window_start").alias("fresh"),
            F.min("fading").alias("fading"),
        ).alias("day"),
    )
    seeds = _daily_ema_seeds(
        daily_stats, memory=math.ceil(math.log(sys.float_info.min, 1 - alpha))
    )
    return (
        GroupSummary.of(seeds, ["symbol", "bar_date"], weight="bars")
        .join_to(partial_ema)
        .withColumn("ema_close", col("fresh") + decay * col("opening"))
    )


def _daily_ema_seeds(daily_stats: DataFrame, memory: int) -> DataFrame:
    """Compute the EMA before each day's first bar.

    Weights underflow a double after ``memory`` bars, so older days can be skipped.
    """
    date_window = Window.partitionBy("symbol").orderBy("bar_date")
    memory_window = (
        Window.partitionBy("symbol").orderBy("bars_so_far").rangeBetween(-memory, 0)
    )
    closing_ema = aggregate(
        collect_list("day").over(memory_window),
        "first_close",
        lambda ema, day: day["fresh"] + day["fading"] * ema,
    )
    history_cols = {
        "bars_so_far": F.sum("bars").over(date_window),
        "first_close": first("first_close").over(date_window),
    }
    opening_ema = coalesce(lag("closing").over(date_window), "first_close")
    return (
        daily_stats.withColumns(history_cols)
        .withColumn("closing", closing_ema)
        .select("symbol", "bar_date", "bars", opening_ema.alias("opening"))
    )


def daily_volatility(bars: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum intraday drawdown per symbol and date."""
    peak = F.max("close").over(
        lookback_window(0).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        minute_returns(bars)
        .withColumn("drawdown_pct", (peak - col("close")) / peak * 100)
        .groupBy("symbol", "bar_date")
        .agg(
            count("*").alias("bars"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias(
                "realized_volatility"
            ),
            F.max("drawdown_pct").alias("max_drawdown_pct"),
        )
    )


def find_volume_spikes(bars: DataFrame) -> DataFrame:
    """Return bars whose volume exceeds the upper Tukey fence for their symbol and date."""
    volume = col("volume")
    day_window = symbol_day_window()
    quartiles = (
        deduplicate_bars(bars, is_finite(volume))
        .withColumn("share", cume_dist().over(day_window.orderBy(volume)))
        .withColumns(
            {
                "q1": F.min(when(col("share") >= 0.25, volume)).over(day_window),
                "q3": F.min(when(col("share") >= 0.75, volume)).over(day_window),
            }
        )
    )
    return (
        with_fences(quartiles)
        .filter(volume > col("upper_fence"))
        .select(*BAR_KEY, volume, "trade_count", "upper_fence")
    )


def top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Rank each hour's top gainers and losers.

    Duplicates do not affect the open or close, so deduplication is skipped.
    """
    hourly_changes = (
        bars.filter(isnotnull("symbol") & is_positive("open") & is_positive("close"))
        .groupBy("symbol", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            min_by("open", "window_start").alias("open"),
            max_by("close", "window_start").alias("close"),
        )
        .withColumns(
            {
                "change_pct": change_pct("open", "close"),
                "direction": direction("open", "close"),
            }
        )
    )
    rank_window = Window.partitionBy("hour_start", "direction").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        hourly_changes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "hour_start", "direction", "place", "symbol", "open", "close", "change_pct"
        )
    )


def watchlist_correlation(
    bars: DataFrame, watchlist: DataFrame, min_shared_minutes: int = 5
) -> DataFrame:
    """Compute correlation and beta of each symbol's minute returns against each watchlist symbol.

    Each return is paired with at most one return per watchlist symbol, so cost scales with archive
    size times the (small) watchlist size rather than quadratically with the number of symbols.
    """
    returns = checkpoint(
        minute_returns(bars)
        .filter(isnotnull("log_return"))
        .select(*BAR_KEY, "log_return")
    )
    benchmark_return = struct(
        col("symbol").alias("listed_symbol"), col("log_return").alias("listed")
    )
    benchmarks = (
        filter_by_watchlist(returns, watchlist)
        .groupBy("window_start")
        .agg(collect_list(benchmark_return).alias("benchmarks"))
        .join(returns.groupBy("window_start").count(), "window_start")
    )
    x, y = col("listed"), col("log_return")
    covariance = covar_pop(x, y)
    variance = var_pop(x)
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = try_divide(covariance, sqrt(variance * var_pop(y)))
    return (
        GroupSummary.of(benchmarks, ["window_start"], weight="count")
        .join_to(returns)
        .select("symbol", y, inline("benchmarks"))
        .filter(col("symbol") != col("listed_symbol"))
        .groupBy("listed_symbol", "symbol")
        .agg(
            count("*").alias("shared_minutes"),
            when(x_varies & y_varies, correlation).alias("correlation"),
            when(x_varies, try_divide(covariance, variance)).alias("beta"),
        )
        .filter(col("shared_minutes") >= min_shared_minutes)
    )
