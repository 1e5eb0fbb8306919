"""Score each trade by how anomalous its price, size and lag are for its symbol.

The model stores the median and spread of three features per symbol. Both are derived from
quartiles, which makes them robust to the outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    try_subtract,
    when,
)

from tickbars.functions import first_matching_name
from tickbars.functions.numbers import is_positive
from tickbars.functions.times import HOUR, from_epoch_ms, epoch_period_index
from tickbars.operators.decoding import has_symbol_and_time
from tickbars.operators.quantiles import QUARTILES, coarse_quantiles
from tickbars.operators.summaries import GroupSummary
from tickbars.schemas import CAPTURED_TRADE_SCHEMA

# Minimum spread per feature, so that a one-tick move in a pegged price is not flagged.
MIN_SPREADS = {"price_move": 0.001, "size": 0.25, "lag": 0.25}

# Scores are in standard deviations. Invalid values, such as a negative size, get the maximum score.
ANOMALY_THRESHOLD, TOP_SCORE = 6.0, 1000.0

_NORMAL_IQR = 1.349
# Single-pass quantile precision: about 0.01% for median prices and 0.5% for feature quartiles.
_LEVEL_BITS, _FEATURE_BITS = 14, 8


def add_anomaly_features(trades: DataFrame) -> DataFrame:
    """Add anomaly features to every captured trade; each is null if it cannot be computed.

    ``price_move`` is the log ratio to the symbol's hourly median price, which removes slow drift.
    ``size`` is the log quantity, and ``lag`` is the capture lag on a signed logarithmic scale.
    """
    keys = ["symbol", "hour"]
    trades_with_hour = trades.withColumn(
        "hour", epoch_period_index(from_epoch_ms("trade_time"), HOUR)
    )
    valid_trades = trades_with_hour.filter(has_symbol_and_time() & is_positive("price"))
    median_prices = coarse_quantiles(
        valid_trades, keys, "price", {"level": 50}, _LEVEL_BITS
    )
    return (
        GroupSummary.of(median_prices, keys, weight="n")
        .join_to(trades_with_hour, "left")
        .select(
            *CAPTURED_TRADE_SCHEMA.names,
            when(is_positive("price"), ln("price") - ln("level")).alias("price_move"),
            when(is_positive("quantity"), ln("quantity")).alias("size"),
            asinh(try_subtract("capture_time", "trade_time")).alias("lag"),
        )
    )


def fit_baseline_model(features: DataFrame) -> DataFrame:
    """Compute the median and IQR-based spread of each feature per symbol."""
    unpivoted = features.unpivot(
        "symbol", list(MIN_SPREADS), "feature", "value"
    ).dropna()
    agg_exprs = []
    for name, min_spread in MIN_SPREADS.items():
        spread = greatest((col("q3") - col("q1")) / _NORMAL_IQR, lit(min_spread))
        for stat, value in (("centre", col("median")), ("spread", spread)):
            agg_exprs.append(
                F.max(when(col("feature") == name, value)).alias(f"{name}_{stat}")
            )
    return (
        coarse_quantiles(
            unpivoted, ["symbol", "feature"], "value", QUARTILES, _FEATURE_BITS
        )
        .groupBy("symbol")
        .agg(F.max("n").alias("trades"), *agg_exprs)
    )


def score_trades(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each trade with its per-feature z-scores, anomaly ``score`` and main cause.

    The score is the largest absolute z-score, or null if the model has no baseline to compare with.
    """
    z_scores = {
        f"{name}_z": (col(name) - col(f"{name}_centre")) / col(f"{name}_spread")
        for name in MIN_SPREADS
    }
    is_invalid = ~is_positive("price") | ~is_positive("quantity")
    max_abs_z = greatest(*map(F.abs, z_scores))
    score = when(is_invalid | (max_abs_z > TOP_SCORE), TOP_SCORE).otherwise(max_abs_z)
    cause = first_matching_name(
        impossible_value=is_invalid,
        **{name: F.abs(f"{name}_z") == max_abs_z for name in MIN_SPREADS},
    )
    return (
        GroupSummary.of(model, ["symbol"], weight="trades")
        .join_to(features, "left")
        .withColumns(z_scores)
        .select(
            *CAPTURED_TRADE_SCHEMA.names,
            *z_scores,
            score.alias("score"),
            cause.alias("main_cause"),
            coalesce(score >= ANOMALY_THRESHOLD, lit(False)).alias("anomalous"),
        )
    )
