"""Forecast each symbol's volume one minute ahead.

Per-minute volume is a noisy observation of a slowly changing level. The model takes the previous
minute's log volume as the *baseline* and learns how strongly it reverts to longer moving averages.
The features are log ratios, so a single linear model covers all symbols.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, ln

from tickbars.functions.numbers import is_positive
from tickbars.operators.history import deduplicate_bars
from tickbars.operators.indicators import lookback_window, with_lookback
from tickbars.schemas import BAR_KEY
from tickbars.workspace import checkpoint_with_metrics, save_table

_LOOKBACK_WINDOWS_MINUTES = (5, 20, 60)
FEATURES = ("intercept", *[f"pull_{minutes}" for minutes in _LOOKBACK_WINDOWS_MINUTES])

# With little data, the ridge penalty keeps weights near zero and the forecast near the baseline.
_REGULARIZATION_STRENGTH = 1.0
# Floating-point sums vary slightly with row order, so weights are rounded for determinism.
_WEIGHT_DECIMALS = 6


def build_volume_features(bars: DataFrame) -> DataFrame:
    """Compute the ``actual`` log volume and strictly lagged features of each positive-volume bar.

    ``baseline`` is null if the previous minute has no bar. Such bars are not forecast.
    """
    log_volumes = deduplicate_bars(
        bars.select(*BAR_KEY, "volume"), is_positive("volume")
    ).withColumn("actual", ln("volume"))
    baseline = F.max("actual").over(lookback_window(1, 1))
    reversion_features = {
        f"pull_{minutes}": avg("actual").over(lookback_window(minutes, 1)) - baseline
        for minutes in _LOOKBACK_WINDOWS_MINUTES
    }
    columns = {"baseline": baseline, "intercept": lit(1.0), **reversion_features}
    return with_lookback(
        log_volumes.drop("volume"), max(_LOOKBACK_WINDOWS_MINUTES), columns
    )


@dataclass(frozen=True)
class VolumeModel:
    """Linear model with one weight per feature in ``FEATURES``."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "VolumeModel":
        """Fit a ridge regression by solving the normal equations, aggregated in a single pass."""
        target = col("actual") - col("baseline")
        columns = [*map(col, FEATURES), target]
        product_sums = features.filter(isnotnull("baseline")).agg(
            *[coalesce(F.sum(a * b), lit(0.0)) for a in columns[:-1] for b in columns]
        )
        system = np.reshape(product_sums.first(), (len(FEATURES), len(columns)))
        weights = np.linalg.solve(
            system[:, :-1] + _REGULARIZATION_STRENGTH * np.eye(len(FEATURES)),
            system[:, -1],
        )
        return cls(
            dict(zip(FEATURES, weights.round(_WEIGHT_DECIMALS).tolist(), strict=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeModel":
        return cls(spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        weight_cols = [lit(weight).alias(name) for name, weight in self.weights.items()]
        save_table(spark.range(1, numPartitions=1).select(*weight_cols), path)

    def predict(self, features: DataFrame) -> DataFrame:
        adjustment = sum(col(name) * weight for name, weight in self.weights.items())
        return features.filter(isnotnull("baseline")).select(
            *BAR_KEY,
            "actual",
            "baseline",
            (col("baseline") + adjustment).alias("predicted"),
        )


def backtest_latest_date(bars: DataFrame, model_path: str) -> DataFrame:
    """Train on all dates but the latest, save the model, and forecast the held-out date."""
    spark = bars.sparkSession
    features, metrics = checkpoint_with_metrics(
        build_volume_features(bars), latest=F.max("bar_date")
    )
    latest_date: date | None = metrics["latest"]
    VolumeModel.fit(features.filter(col("bar_date") < latest_date)).save(
        spark, model_path
    )
    return VolumeModel.load(spark, model_path).predict(
        features.filter(col("bar_date") == latest_date)
    )
