"""Grouping symbols into tiers of similar activity and price movement, by k-means."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    ln,
    stddev_pop,
    struct,
)

from tickbars.functions.numbers import is_positive
from tickbars.operators.history import deduplicate_bars
from tickbars.workspace import checkpoint, checkpoint_with_metrics

FEATURES = ("log_bars", "log_trades", "mean_range")

_SYMBOLS_PER_TASK = 100_000
# Means differ in their last bits with the order of rows. Rounded points do not.
_POINT_DECIMALS = 9
_SEEDS, _MAX_STEPS = range(10), 200


def build_symbol_features(bars: DataFrame) -> DataFrame:
    """Per symbol: the log of its bars and of its trades per bar, and its mean relative range."""
    sound = is_positive("high") & is_positive("low") & is_positive("close")
    return (
        deduplicate_bars(bars, sound & (col("trade_count") > 0))
        .groupBy("symbol")
        .agg(
            ln(count("*")).alias("log_bars"),
            ln(avg("trade_count")).alias("log_trades"),
            avg((col("high") - col("low")) / col("close")).alias("mean_range"),
        )
    )


def assign_tiers(features: DataFrame, tiers: int = 4) -> DataFrame:
    """Add ``cluster_no`` to ``symbol_features``, from 0 for the most active tier.

    K-means draws its first centres partition by partition. So the symbols are first laid out by
    name alone, and equal input gives equal tiers on any cluster.
    """
    spreads = {
        name: struct(avg(name).alias("mean"), stddev_pop(name).alias("deviation"))
        for name in FEATURES
    }
    features, measured = checkpoint_with_metrics(
        features, symbols=count("*"), **spreads
    )
    if measured["symbols"] <= 1:
        return features.withColumn("cluster_no", lit(0))
    point = array(*[_standardise(name, measured[name]) for name in FEATURES])
    points = checkpoint(
        features.withColumn("features", array_to_vector(point))
        .repartition(math.ceil(measured["symbols"] / _SYMBOLS_PER_TASK), "symbol")
        .sortWithinPartitions("symbol")
    )
    model = _fit_kmeans(points, tiers)
    activity = [bars + trades for bars, trades, _ in model.clusterCenters()]
    busiest_first = sorted(range(len(activity)), key=activity.__getitem__, reverse=True)
    tier = array_position(lit(busiest_first), col("prediction")) - 1
    return model.transform(points).select(
        *features.columns, tier.cast("int").alias("cluster_no")
    )


def _standardise(name: str, spread: Row) -> Column:
    if not spread.deviation:
        return lit(0.0)
    return F.round((col(name) - spread.mean) / spread.deviation, _POINT_DECIMALS)


def _fit_kmeans(points: DataFrame, tiers: int) -> KMeansModel:
    """Run k-means, and start again if it does not settle or leaves a tier empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=tiers, seed=seed, initSteps=3, maxIter=_MAX_STEPS, tol=1e-6
        ).fit(points)
        filled = sum(size > 0 for size in model.summary.clusterSizes)
        all_filled = (
            filled == tiers or filled == points.select("features").distinct().count()
        )
        if all_filled and model.summary.numIter < _MAX_STEPS:
            return model
    raise RuntimeError(f"k-means settled on no {tiers} tiers from {len(_SEEDS)} starts")
