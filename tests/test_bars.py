import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.rows import (
    INF,
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    epoch_ms_at,
    make_trade,
    make_trades_df,
)
from tickbars.jobs.cleaning import build_clean_bars
from tickbars.operators import flow
from tickbars.operators.bars import build_bars, build_bars_by_width, to_store_items


def make_edge_case_trades(count):
    """Generate trades with frequent timestamp and ID ties and a wide range of IDs and prices."""
    rng = random.Random(5)
    ids = [None, -(2**63), -1, 0, 1, 8191, 8192, 2**63 - 1]
    prices = [
        None,
        0.0,
        -2.5,
        0.1 + 0.2,
        0.3,
        1e-12,
        171.79869183,
        171.79869184,
        9e7,
        1e15,
    ]
    return [
        make_trade(
            rng.randrange(40) * 10 + rng.choice([0, 0.001, 9.999]),
            rng.choice(prices),
            rng.choice([None, 0.0, 1.0, 2.5]),
            rng.choice(ids),
            rng.choice([None, "A", "a"]),
        )
        for _ in range(count)
    ]


def brute_force_bars(trades, width):
    def nulls_first_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("trade_time", "trade_id", "price")
        ]

    groups = defaultdict(list)
    for row in sorted(trades, key=nulls_first_key):
        start_ms = row["trade_time"] - row["trade_time"] % (width * 1000)
        groups[row["symbol"], (start_ms - epoch_ms_at(0)) / 1000].append(
            (row["price"], row["quantity"])
        )
    for (symbol, start), rows in groups.items():
        prices = [price for price, _ in rows if price is not None]
        sizes = [size for _, size in rows if size is not None]
        notionals = [price * size for price, size in rows if None not in (price, size)]
        yield (
            *(symbol, timestamp_at(start), timestamp_at(start + width)),
            *(
                rows[0][0],
                max(prices, default=None),
                min(prices, default=None),
                rows[-1][0],
            ),
            sum(sizes) if sizes else None,
            len(rows),
            sum(notionals) / sum(sizes) if notionals and sum(sizes) else None,
            sum(prices) / len(prices) if prices else None,
        )


def test_open_and_close_use_event_time_not_arrival_order(spark):
    rows = [
        make_trade(1, 1.0),
        make_trade(0.5, 3.0),
        make_trade(59.999, 2.0, 2.0),
        make_trade(60, 9.0),
        make_trade(None),
    ]
    assert_rows_equal(
        build_bars(make_trades_df(spark, rows)),
        [
            (
                "A",
                timestamp_at(0),
                timestamp_at(60),
                3.0,
                3.0,
                1.0,
                2.0,
                4.0,
                3,
                2.0,
                2.0,
            ),
            (
                "A",
                timestamp_at(60),
                timestamp_at(120),
                9.0,
                9.0,
                9.0,
                9.0,
                1.0,
                1,
                9.0,
                9.0,
            ),
        ],
    )


@pytest.mark.parametrize(("width", "partitions"), [(60, 1), (60, 8), (7, 3), (90, 3)])
def test_bars_match_brute_force_regardless_of_partitioning(spark, width, partitions):
    rows = make_edge_case_trades(4000)
    bars = build_bars(make_trades_df(spark, rows).repartition(partitions), width)
    assert_rows_equal(bars, list(brute_force_bars(rows, width)))


def test_multiple_widths_match_brute_force(spark):
    rows = make_edge_case_trades(1000)
    widths = (10, 45, 3600)
    assert_rows_equal(
        build_bars_by_width(make_trades_df(spark, rows), widths),
        [
            (width, *bar_row)
            for width in widths
            for bar_row in brute_force_bars(rows, width)
        ],
    )


def test_zero_volume_and_non_finite_values_yield_nulls(spark):
    rows = [
        make_trade(0, 2.0, 1.0),
        make_trade(1, 4.0, -1.0),
        make_trade(0, NAN, INF, symbol="B"),
    ]
    assert_rows_equal(
        build_bars(make_trades_df(spark, rows)).select(
            "symbol", "open", "high", "volume", "vwap"
        ),
        [("A", 2.0, 4.0, 0.0, None), ("B", None, None, None, None)],
    )


def test_store_items_have_iso_timestamps_and_rounded_decimals(spark):
    items = to_store_items(
        make_bars_df(spark, [bar(9, 2.675, high=1e17, low=NAN, volume=0.1234565)])
    )
    assert_rows_equal(
        items.select("window_start", "window_end", "close", "high", "low", "volume"),
        [
            (
                "2024-05-06T23:59:00Z",
                "2024-05-07T00:00:00Z",
                *(Decimal("2.67"), None, None, Decimal("0.123456")),
            )
        ],
    )


def test_clean_bars_account_for_every_row_and_ignore_duplicates(spark, tmp_path):
    valid_rows = [
        make_trade(n, 10.0 + n % 2, trade_id=n, capture_time=5) for n in range(8)
    ]
    rejected_rows = [
        valid_rows[0],
        make_trade(1, 99.0, trade_id=1, capture_time=None),
        make_trade(9, 500.0, trade_id=9),
        make_trade(10, NAN, trade_id=10),
        make_trade(11, trade_id=None),
        make_trade(12, None, trade_id=12),
    ]
    paths = str(tmp_path / "bars"), str(tmp_path / "quarantine")
    trades = make_trades_df(spark, valid_rows + rejected_rows)
    bars = to_sorted_rows(build_clean_bars(trades, *paths))
    assert bars == [
        (
            "A",
            timestamp_at(0),
            timestamp_at(60),
            10.0,
            11.0,
            10.0,
            11.0,
            8.0,
            8,
            10.5,
            10.5,
        )
    ]
    assert_rows_equal(
        spark.read.parquet(paths[1]).groupBy("reason").sum("copies"),
        [("duplicate", 2), ("outlier", 1), ("incomplete", 3)],
    )
    assert_rows_equal(build_clean_bars(trades.union(trades), *paths), bars)


def test_order_flow_splits_volume_by_side(spark):
    rows = [
        make_trade(0, None, 3.0),
        make_trade(1, quantity=1.0, buyer_maker=True),
        make_trade(2, quantity=-5.0),
        make_trade(60, quantity=2.0, buyer_maker=None),
    ]
    assert_rows_equal(
        flow.order_flow(make_trades_df(spark, rows)),
        [
            ("A", timestamp_at(0), 1, 1, 3.0, 1.0, 0.0, 0.75),
            ("A", timestamp_at(60), 0, 0, 0.0, 0.0, 2.0, None),
        ],
    )


def test_prices_are_compared_with_same_minute_vwap(spark):
    rows = [
        make_trade(0, 12.0),
        make_trade(1, 8.0, buyer_maker=True),
        make_trade(60, 50.0, 3.0),
        make_trade(61, 0.0),
    ]
    assert_rows_equal(
        flow.price_to_vwap_ratio(make_trades_df(spark, rows)).drop(
            "symbol", "hour_start"
        ),
        [("buy", 2, 4.0, (1.2 + 3) / 4), ("sell", 1, 1.0, 0.8)],
    )
