"""Verify that skew handling, which spreads hot keys across tasks, does not change results."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tests.comparing import assert_rows_equal, to_sorted_rows
from tickbars.operators.gaps import trade_id_gaps
from tickbars.operators.ordering import (
    with_row_numbers,
    filter_with_next_row,
    with_sort_position,
)
from tickbars.operators.quantiles import (
    interpolated_quantiles,
    quantiles,
    coarse_quantiles,
    values_at_ranks,
)
from tickbars.operators.summaries import BROADCAST_BYTES_SETTING, GroupSummary
from tickbars.session import default_settings
from tickbars.workspace import checkpoint

RNG = random.Random(11)
GROUPS = {
    "wide": [RNG.choice([-1, 1]) * RNG.lognormvariate(0, 30) for _ in range(999)],
    "narrow": [1 + RNG.random() * 1e-4 for _ in range(1000)],
    "last bits": [1 + RNG.randrange(300) * 2**-52 for _ in range(501)],
    "ties": [float(RNG.randrange(3)) for _ in range(250)],
    "extreme": [-1.7e308, -1e300, -5e-324, 0.0, 5e-324, 1e295, 1e300, 1.7e308],
    "single": [4.0],
}


def make_grouped_df(spark, groups):
    keys = [key for key, values in groups.items() for _ in values]
    values = [value for values in groups.values() for value in values]
    return spark.createDataFrame(pa.table({"key": keys, "x": values})).repartition(5)


@pytest.mark.parametrize("largest_sorted_cell", [1, 600, 10**6])
def test_values_at_ranks_are_exact_for_any_number_of_passes(
    spark, either_join, largest_sorted_cell
):
    ranks = {"first": lit(1), "third": expr("(n + 2) div 3"), "last": col("n")}
    result = values_at_ranks(
        make_grouped_df(spark, GROUPS),
        ["key"],
        "x",
        ranks,
        largest_sorted_cell=largest_sorted_cell,
    )
    assert set(to_sorted_rows(result)) == {
        (
            key,
            len(values),
            min(values),
            sorted(values)[(len(values) - 1) // 3],
            max(values),
        )
        for key, values in GROUPS.items()
    }


def test_interpolated_quantiles_match_numpy(spark):
    groups = {
        "hundred": [float(n) for n in range(1, 101)],
        "wide": GROUPS["wide"],
        "one": [2.0],
    }
    result = interpolated_quantiles(
        make_grouped_df(spark, groups), ["key"], "x", {"a": 25, "b": 99}
    )
    assert_rows_equal(
        result,
        [
            (key, len(values), *np.percentile(values, [25, 99]).tolist())
            for key, values in groups.items()
        ],
    )


def test_coarse_quantiles_are_within_bit_precision_tolerance(spark):
    df = make_grouped_df(spark, {"wide": GROUPS["wide"]})
    result = coarse_quantiles(df, ["key"], "x", {"upper": 90}, bits=4).first()
    assert result.upper == pytest.approx(sorted(GROUPS["wide"])[899], rel=2**-3)


def test_quantiles_use_frequency_weights_and_preserve_long_precision(spark):
    histogram = spark.createDataFrame(
        pa.table({"x": [-3, 2**60 + 1, 2**60], "times": [50, 1, 49]})
    )
    result = quantiles(histogram, [], "x", {"a": 50, "b": 99, "c": 100}, weight="times")
    assert_rows_equal(result, [(100, -3, 2**60, 2**60 + 1)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_summary_join_matches_regular_join(spark, either_join, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 40)
    df = spark.range(600).select(key.cast("string").alias("key"), "id")
    counts = df.filter(col("key") != "5").groupBy("key").count()
    joined = GroupSummary.of(counts, ["key"], weight="count").join_to(df, how)
    assert_rows_equal(joined, to_sorted_rows(df.join(counts, "key", how)))


def test_hot_key_is_not_shuffled_when_summary_exceeds_broadcast_threshold(
    spark, capsys
):
    key = expr("if(id % 3 = 0, 'hot', if(id = 1, repeat('x', 999), hex(id)))")
    df = spark.range(3000, numPartitions=6).select(key.alias("key"))
    broadcast_settings = {
        BROADCAST_BYTES_SETTING: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, broadcast_settings):
        joined = GroupSummary.of(df.groupBy("key").count(), ["key"], "count").join_to(
            df
        )
        hot_key_df = joined.withColumn("task", spark_partition_id()).filter(
            "key = 'hot'"
        )
        assert hot_key_df.select("task").distinct().count() == 6
        joined.explain()
    assert "TakeOrderedAndProject" not in capsys.readouterr().out


def test_row_numbers_are_consecutive_across_partitions(spark, either_join):
    groups = {
        "hot": random.Random(1).sample(range(10**6), 900),
        "cold": [5, 3],
        "": [7],
    }
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_df = checkpoint(
            with_sort_position(make_grouped_df(spark, groups), ["key"], ["x"], "place")
        )
    assert (
        sorted_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )
    numbered_df = with_row_numbers(sorted_df, ["key"], "place", "number").drop("place")
    assert_rows_equal(
        numbered_df,
        [
            (key, x, n)
            for key, values in groups.items()
            for n, x in enumerate(sorted(values), 1)
        ],
    )


def test_next_row_is_found_across_block_boundaries_of_every_size(spark):
    boundaries = [-(2**63) + 2, -(2**40), 0, 2**16, 2**17, 2**40, 2**41 + 77, 2**63 - 3]
    groups = {
        "a": [
            boundary + offset for boundary in boundaries for offset in (-2, -1, 0, 2)
        ],
        None: [9, 1],
    }
    result = filter_with_next_row(
        make_grouped_df(spark, groups), ["key"], "x", keep=lit(True)
    )
    assert_rows_equal(
        result.select("key", "x", col("next.x").alias("following")),
        [
            (key, *pair)
            for key, values in groups.items()
            for pair in pairwise([*sorted(values), None])
        ],
    )


def test_trade_id_gaps_use_skew_join_for_heavily_duplicated_boundary_trade(
    spark, capsys
):
    trades = spark.range(30_000, numPartitions=6).selectExpr(
        "'A' AS symbol", "if(id % 3 = 0, -5, id div 3) AS trade_id", "id AS trade_time"
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_settings):
        gaps = trade_id_gaps(trades)
        assert gaps.collect() == [("A", -4, -1, 4, 29_997, 1)]
        gaps.explain()
    assert "ShuffledHashJoin(skew=true)" in capsys.readouterr().out
