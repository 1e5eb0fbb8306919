"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects a group's distinct values in one task's memory. Here a first
pass counts values in coarse buckets and keeps only those containing a target rank; a second pass
counts the distinct values inside them. If a selected bucket is still large, a pass over finer
buckets runs between the two. Every pass is a hash aggregation, so only counts are shuffled, and
the precision of a double bounds the size of each window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tickbars.operators.summaries import GroupSummary

QUARTILES = {"q1": 25, "median": 50, "q3": 75}

# Significant bits of the first-pass buckets. These affect only performance: wide buckets suit values
# spanning orders of magnitude, like trade sizes; narrow ones suit values within a few percent.
WIDE_VALUE_BITS, NARROW_VALUE_BITS = 9, 13

# A double has 53 significant bits, so no later pass splits a bucket into over 2^22 sub-buckets.
_FINE_BITS = 31
_MAX_SORTED_BUCKET_SIZE = 2**22
_MAX_SPLITTABLE_VALUE = 1e290


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
    coarse_bits: int = WIDE_VALUE_BITS,
) -> DataFrame:
    """Return each group's size ``n`` and, per named percentile p, the value at rank ceil(n*p/100).

    Keys must be non-null and values finite. ``weight`` is an optional frequency column. The input
    is scanned two or three times, so checkpoint it if it is expensive to compute.
    """
    return values_at_ranks(
        df, keys, value_col, _percentile_ranks(percentiles), weight, coarse_bits
    )


def coarse_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bits: int,
) -> DataFrame:
    """Approximate ``quantiles`` to ``bits`` significant bits using only the first pass."""
    weighted = _weighted_values(df, keys, value_col, None)
    ranks = _percentile_ranks(percentiles)
    buckets = _refine_buckets(
        _with_initial_bucket(weighted),
        keys,
        _round_to_bits(_clamped_value(), bits),
        ranks,
    )
    return _extract_rank_values(buckets, keys, ranks)


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Like ``quantiles``, but at rank 1 + (n-1)*p/100, interpolated between adjacent ranks."""
    ranks, quantile_cols = {}, []
    for name, percent in percentiles.items():
        ranks[f"{name}_below"] = expr(f"1 + ((n - 1) * {percent}) div 100")
        ranks[f"{name}_above"] = expr(f"1 + ((n - 1) * {percent} + 99) div 100")
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = (col("n") - 1) * percent % 100 / 100
        quantile_cols.append((lower + (upper - lower) * fraction).alias(name))
    return values_at_ranks(df, keys, value_col, ranks).select(
        *keys, "n", *quantile_cols
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    weight: str | None = None,
    coarse_bits: int = WIDE_VALUE_BITS,
    largest_sorted_cell: int = _MAX_SORTED_BUCKET_SIZE,
) -> DataFrame:
    """Return each group's size ``n`` and its values at the given 1-based ascending ranks.

    Each rank is an expression in terms of ``n``.
    """
    weighted = _weighted_values(df, keys, value_col, weight)
    candidates = _with_initial_bucket(weighted)
    fine_bucket = _round_to_bits(_clamped_value(), _FINE_BITS)
    for bucket in (_round_to_bits(fine_bucket, coarse_bits), fine_bucket):
        target_buckets = GroupSummary.of(
            _refine_buckets(candidates, keys, bucket, ranks),
            [*keys, "cell"],
            weight="size",
            largest=F.max(when(col("least") < col("greatest"), col("size"))),
        )
        if target_buckets.measures["largest"] is None:
            return _extract_rank_values(target_buckets.frame, keys, ranks)
        candidates = target_buckets.join_to(weighted.withColumn("cell", bucket))
        if target_buckets.measures["largest"] <= largest_sorted_cell:
            break
    return _extract_rank_values(
        _refine_buckets(candidates, keys, col("value"), ranks), keys, ranks
    )


def _percentile_ranks(percentiles: Mapping[str, int]) -> dict[str, Column]:
    return {
        name: expr(f"(n * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }


def _weighted_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None
) -> DataFrame:
    row_weight = col(weight) if weight else lit(1)
    return df.select(*keys, col(value_col).alias("value"), row_weight.alias("weight"))


def _with_initial_bucket(df: DataFrame) -> DataFrame:
    """Assign all rows to one bucket, with a rank offset (``below``) of 0 and a null ``n``."""
    return df.withColumns(
        {"cell": lit(0.0), "below": lit(0), "n": lit(None).cast("long")}
    )


def _refine_buckets(
    candidates: DataFrame,
    keys: Sequence[str],
    sub_bucket: Column,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Split each bucket by ``sub_bucket`` and keep the sub-buckets that contain a target rank."""
    histogram = candidates.groupBy(
        *keys, "cell", "below", "n", sub_bucket.alias("part")
    ).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    running_window = Window.partitionBy(*keys, "cell").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = histogram.select(
        *keys,
        col("part").alias("cell"),
        (col("below") + F.sum("size").over(running_window) - col("size")).alias(
            "below"
        ),
        coalesce("n", F.sum("size").over(full_window)).alias("n"),
        "size",
        "least",
        "greatest",
    )
    return buckets.filter(exists(array(*ranks.values()), _contains_rank))


def _extract_rank_values(
    buckets: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    value = col("least")
    aggs = [
        F.min(when(_contains_rank(rank), value)).alias(name)
        for name, rank in ranks.items()
    ]
    return buckets.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)


def _contains_rank(rank: Column) -> Column:
    return (rank - col("below")).between(1, col("size"))


def _clamped_value() -> Column:
    """Cast the value to double and clamp it so that ``_round_to_bits`` does not overflow."""
    value = col("value").cast("double")
    return greatest(
        least(value, lit(_MAX_SPLITTABLE_VALUE)), lit(-_MAX_SPLITTABLE_VALUE)
    )


def _round_to_bits(value: Column, bits: int) -> Column:
    """Round to ``bits`` significant bits using Veltkamp splitting, which preserves order."""
    scaled = value * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - value)
