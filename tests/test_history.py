import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_rows_equal
from tests.rows import INF, NAN, timestamp_at, bar, make_bars_df, frame
from tickbars import schemas
from tickbars.operators import history, indicators


def test_all_rule_violations_are_reported(spark):
    bars = [
        bar(0, vwap=10 + 1e-10),
        bar(1, volume=0.0, vwap=None),
        *[bar(2, symbol=None)] * 2,
        bar(3, vwap=INF),
        bar(4, low=0.0, volume=-1.0),
        bar(5, open=11.0, low=None),
    ]
    assert_rows_equal(
        history.find_rule_violations(make_bars_df(spark, bars)).drop("symbol"),
        [
            (timestamp_at(120), "no_symbol"),
            (timestamp_at(120), "repeated"),
            (timestamp_at(180), "missing_value"),
            (timestamp_at(240), "non_positive_price"),
            (timestamp_at(240), "negative_volume"),
            (timestamp_at(300), "missing_value"),
            (timestamp_at(300), "outside_range"),
        ],
    )


def test_roll_up_ignores_missing_values_and_duplicates(spark):
    bars = [
        bar(0, NAN),
        *[bar(1, 2.0)] * 2,
        bar(2, 4.0, volume=3.0),
        bar(5, 9.0, volume=-1.0),
    ]
    assert_rows_equal(
        history.roll_up(make_bars_df(spark, bars), [5, 60]).drop("symbol"),
        [
            (5, timestamp_at(0), 2.0, 4.0, 2.0, 4.0, 5.0, 3, 3.5, 3),
            (5, timestamp_at(300), 9.0, 9.0, 9.0, 9.0, -1.0, 1, None, 1),
            (60, timestamp_at(-3000), 2.0, 9.0, 2.0, 9.0, 4.0, 4, 3.5, 4),
        ],
    )


def test_gap_filling_does_not_cross_date_boundaries(spark):
    bars = [bar(5, 2.0, open=None), bar(6, NAN), bar(7, 3.0), bar(12, 4.0)]
    filled = history.fill_gaps(make_bars_df(spark, bars))
    assert_rows_equal(
        filled.select("window_start", "open", "volume", "trade_count", "filled"),
        [
            (timestamp_at(300), None, 1.0, 1, False),
            (timestamp_at(360), 2.0, 0.0, 0, True),
            (timestamp_at(420), 3.0, 1.0, 1, False),
            (timestamp_at(720), 4.0, 1.0, 1, False),
        ],
    )


def test_running_vwap_resets_at_midnight(spark):
    bars = [bar(7, 2.0), bar(8, 9.0, volume=0.0), bar(9, 4.0, volume=3.0), bar(10, 8.0)]
    assert_rows_equal(
        indicators.running_vwap(make_bars_df(spark, bars)).drop("symbol"),
        [
            (timestamp_at(420), 1.0, 1, 2.0),
            (timestamp_at(540), 4.0, 2, 3.5),
            (timestamp_at(600), 1.0, 1, 8.0),
        ],
    )


@pytest.mark.parametrize("span", [20, 6])
def test_moving_averages_match_pandas_across_dense_and_sparse_days(
    spark, either_join, span
):
    rng = random.Random(2)
    minutes = [*range(0, 4400), *sorted(rng.sample(range(4400, 12_000), 12))]
    closes = pd.Series(
        [rng.uniform(50, 150) for _ in minutes], [timestamp_at(60 * m) for m in minutes]
    )
    window = closes.rolling(f"{span}min")
    stddevs = [
        None if math.isnan(stddev) else stddev for stddev in window.apply(pd.Series.std)
    ]
    ema = closes.ewm(span=span, adjust=False).mean()
    window_starts = closes.index.to_pydatetime()
    expected = zip(
        window_starts,
        map(int, window.count()),
        window.mean(),
        stddevs,
        ema,
        strict=True,
    )
    bars = make_bars_df(
        spark, [*map(bar, minutes, closes), bar(-1, NAN), bar(0, symbol=None)]
    )
    assert_rows_equal(
        indicators.moving_averages(bars.union(bars), span).drop("symbol"),
        list(expected),
    )


def test_constant_closes_have_exactly_zero_stddev(spark):
    averages = indicators.moving_averages(
        make_bars_df(spark, [bar(n, 0.1) for n in range(30)])
    )
    assert {row.stddev_close for row in averages.collect()} == {None, 0.0}


def test_returns_span_midnight_but_drawdown_resets_daily(spark):
    bars = [bar(5, 100.0), bar(9, 80.0), bar(10, 40.0), bar(11, 0.0), bar(12, 50.0)]
    assert_rows_equal(
        indicators.daily_volatility(make_bars_df(spark, bars)).drop("symbol"),
        [
            (timestamp_at(0).date(), 2, 0, None, 20.0),
            (timestamp_at(600).date(), 2, 1, math.log(2), 0.0),
        ],
    )


def test_volume_spike_must_exceed_daily_iqr_threshold(spark):
    volumes = [1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5, NAN, None, 99.0]
    bars = make_bars_df(
        spark, [bar(n, volume=volume) for n, volume in enumerate(volumes)]
    )
    assert_rows_equal(
        indicators.find_volume_spikes(bars), [("A", timestamp_at(420), 7.5, 1, 7.0)]
    )


def test_top_movers_are_ranked_by_magnitude_then_symbol(spark):
    closes = {"a": 12.0, "B": 12.0, "C": 11.0, "D": 5.0, "E": 0.0}
    bars = [bar(0, close, symbol, open=10.0) for symbol, close in closes.items()]
    movers = indicators.top_movers(make_bars_df(spark, bars), places=2)
    assert_rows_equal(
        movers.select("direction", "place", "symbol"),
        [("up", 1, "B"), ("up", 2, "a"), ("down", 1, "D")],
    )


def test_correlation_and_beta_match_numpy_and_are_null_when_undefined(
    spark, either_join
):
    closes = {
        "LISTED": [5.0, 6.0, 4.0, 7.0, 7.0, 3.0],
        "OTHER": [2.0, 3.0, 1.0, 2.0, 5.0, 4.0],
        "FLAT": [1.0] * 6,
        "SHORT": [1.0, 2.0, 3.0, 5.0, 4.0],
    }
    bars = [
        bar(n + 7, price, symbol)
        for symbol, prices in closes.items()
        for n, price in enumerate(prices)
    ]
    watchlist = [{"product_id": product} for product in ("LIS-TED", "LISTED", "FLAT")]
    x, y = (np.diff(np.log(closes[symbol])) for symbol in ("LISTED", "OTHER"))
    assert_rows_equal(
        indicators.watchlist_correlation(
            make_bars_df(spark, bars),
            frame(spark, schemas.WATCHLIST_ENTRY_SCHEMA, watchlist),
        ),
        [
            ("LISTED", "OTHER", 5, np.corrcoef(x, y)[0, 1], np.polyfit(x, y, 1)[0]),
            ("LISTED", "FLAT", 5, None, 0.0),
            ("FLAT", "LISTED", 5, None, None),
            ("FLAT", "OTHER", 5, None, None),
        ],
    )
