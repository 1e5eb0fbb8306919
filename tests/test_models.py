import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.rows import (
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    epoch_ms_at,
    make_trade,
    make_trades_df,
)
from tickbars.jobs.sketch_tables import add_id_sketches, add_size_sketches
from tickbars.models import symbol_tiers, trade_anomalies
from tickbars.models.volume_forecast import backtest_latest_date
from tickbars.operators import sketches


def make_noisy_volume_bars():
    rng = random.Random(4)
    return [
        bar(
            minute,
            symbol=symbol,
            volume=base_volume * rng.lognormvariate(math.sin(minute / 200), 1),
        )
        for symbol, base_volume in (("A", 1), ("B", 1000))
        for minute in range(-500, 500)
    ]


def make_normal_trades(seed, count):
    rng = random.Random(seed)
    return [
        make_trade(
            n,
            100 * rng.lognormvariate(0, 0.003),
            rng.lognormvariate(0, 1),
            trade_id=n,
            capture_time=epoch_ms_at(n) + round(rng.lognormvariate(4.5, 0.4)),
        )
        for n in range(count)
    ]


def make_features_df(spark, points):
    columns = dict(zip(symbol_tiers.FEATURES, np.transpose(points), strict=True))
    symbols = [f"S{n}" for n in range(len(points))]
    return spark.createDataFrame(pa.table({"symbol": symbols, **columns}))


def test_forecast_outperforms_baseline_on_held_out_date(spark, tmp_path):
    forecast = backtest_latest_date(
        make_bars_df(spark, make_noisy_volume_bars()), str(tmp_path / "model")
    )
    mse_exprs = [
        avg((col(name) - col("actual")) ** 2) for name in ("predicted", "baseline")
    ]
    row_count, model_mse, baseline_mse = forecast.agg(F.count("*"), *mse_exprs).first()
    assert row_count == 2 * 490
    assert model_mse < 0.65 * baseline_mse


def test_forecast_has_no_leakage_from_current_or_future_bars(spark, tmp_path):
    def run_backtest(bars, model_name):
        result = backtest_latest_date(
            make_bars_df(spark, bars), str(tmp_path / model_name)
        )
        return to_sorted_rows(
            result.where(col("window_start") <= timestamp_at(6000)).drop("actual")
        )

    bars = make_noisy_volume_bars()
    modified_bars = [
        {**row, "volume": 5.0} if row["window_start"] >= timestamp_at(6000) else row
        for row in bars
    ]
    assert run_backtest(bars, "first") == run_backtest(modified_bars[::-1], "second")


def test_forecast_falls_back_to_baseline_without_training_data(spark, tmp_path):
    volumes = {0: 1.0, 1: math.e, 2: 1.0, 3: NAN, 4: 1.0}
    bars = make_bars_df(
        spark, [bar(minute, volume=volume) for minute, volume in volumes.items()]
    )
    assert_rows_equal(
        backtest_latest_date(bars, str(tmp_path / "model")),
        [
            ("A", timestamp_at(60), 1.0, 0.0, 0.0),
            ("A", timestamp_at(120), 0.0, 1.0, 1.0),
        ],
    )


def test_tiers_are_converged_ordered_and_independent_of_partitioning(spark):
    features = make_features_df(
        spark, np.random.default_rng(6).normal(size=(400, 3)) * [1, 50, 1e-3]
    )
    tiers = symbol_tiers.assign_tiers(features).toPandas()
    points = tiers[list(symbol_tiers.FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(tiers.cluster_no).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert len(centroids) == 4 and (nearest_cluster == tiers.cluster_no).all()
    assert (np.diff(centroids[:, :2].sum(axis=1)) < 0).all()
    repartitioned_tiers = symbol_tiers.assign_tiers(features.repartition(7))
    assert to_sorted_rows(repartitioned_tiers) == to_sorted_rows(
        pa.Table.from_pandas(tiers)
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_no_tier_is_empty_given_enough_distinct_points(spark, distinct):
    points = [(0.0, 1.0, 0.1)] * 50 + [
        (x, 1.0, 0.1) for x in (1e-4, 1.0, 1e3)[: distinct - 1]
    ]
    tiers = symbol_tiers.assign_tiers(make_features_df(spark, points))
    assert {row.cluster_no for row in tiers.collect()} == set(range(distinct))


def test_injected_anomalies_are_detected_in_held_out_trades(spark):
    train_df = trade_anomalies.add_anomaly_features(
        make_trades_df(spark, make_normal_trades(1, 500))
    )
    anomaly_cases = {
        -1: ({"price": 110.0}, "price_move"),
        -2: ({"quantity": 1e5}, "size"),
        -3: ({"capture_time": epoch_ms_at(600)}, "lag"),
        -4: ({"quantity": -1.0}, "impossible_value"),
    }
    normal = make_normal_trades(2, 500)
    anomalous = [
        {**normal[0], **overrides, "trade_id": n}
        for n, (overrides, _) in anomaly_cases.items()
    ]
    unscorable = [make_trade(0, symbol="NEW"), make_trade(None, None, None, None, None)]
    test_df = trade_anomalies.add_anomaly_features(
        make_trades_df(spark, normal + anomalous + unscorable)
    )
    scored_df = trade_anomalies.score_trades(
        test_df, trade_anomalies.fit_baseline_model(train_df)
    )
    assert (scored_df.count(), scored_df.where("score is null").count()) == (506, 2)
    assert_rows_equal(
        scored_df.where("anomalous").select("trade_id", "main_cause"),
        [(n, cause) for n, (_, cause) in anomaly_cases.items()],
    )


def test_id_sketches_merge_across_runs_without_double_counting(spark, tmp_path):
    for seconds, ids in (
        (0, range(3)),
        (0, range(20_000)),
        (600, range(10_000, 30_000)),
    ):
        rows = [make_trade(seconds, trade_id=n) for n in [*ids, None]]
        sketches_df = add_id_sketches(
            make_trades_df(spark, rows), str(tmp_path / "ids"), f"to-{ids.stop}"
        )
    estimates = {
        row.period_name: row
        for row in sketches.estimate_unique_trades(sketches_df).collect()
    }
    expected_by_date = {"2024-05-06": (20_003, 20_000), "2024-05-07": (20_000, 20_000)}
    expected = {**expected_by_date, "all": (40_003, 30_000)}
    assert estimates.keys() == expected.keys()
    for period, (record_count, distinct_count) in expected.items():
        assert estimates[period].records == record_count
        assert estimates[period].unique_trades == pytest.approx(
            distinct_count, rel=0.03
        )


def test_size_sketches_merge_across_hours(spark, tmp_path):
    for seconds, sizes in ((0, range(-5, 10_001)), (600, range(10_001, 20_001))):
        rows = [make_trade(seconds, quantity=float(size)) for size in [*sizes, NAN]]
        sketches_df = add_size_sketches(
            make_trades_df(spark, rows), str(tmp_path), f"at-{seconds}"
        )
    _, trade_count, hour_count, *percentiles = sketches.estimate_size_percentiles(
        sketches_df
    ).first()
    assert (trade_count, hour_count) == (20_000, 2)
    assert percentiles == pytest.approx([10_000, 19_000, 19_800], abs=200)
