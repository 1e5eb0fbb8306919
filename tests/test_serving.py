from tests.comparing import assert_rows_equal
from tests.rows import bar, make_bars_df, frame, make_trade, make_trades_df
from tickbars import schemas
from tickbars.operators import serving
from tickbars.operators.bars import to_store_items

SEVENTY_BARS = [bar(minute, float(minute), "AUSD") for minute in range(1, 71)]


def make_items_df(spark, bars):
    return to_store_items(make_bars_df(spark, bars))


def make_watchlist_df(spark, *product_ids):
    entries = [
        {"entry_no": n, "product_id": product_id}
        for n, product_id in enumerate(product_ids, 1)
    ]
    return frame(spark, schemas.WATCHLIST_ENTRY_SCHEMA, entries)


def test_chart_returns_earliest_or_latest_sixty_bars_in_time_order(spark):
    items_df = make_items_df(spark, SEVENTY_BARS)
    for chart_range, first_close in (("earliest", 1), ("latest", 11)):
        chart_rows = (
            serving.get_symbol_chart(items_df, "aUsd", chart_range)
            .select("bar_no", "close")
            .collect()
        )
        assert chart_rows == [(n + 1, float(first_close + n)) for n in range(60)]


def test_null_metrics_are_served_as_zero(spark):
    items_df = make_items_df(spark, [bar(0, None, volume=None, trade_count=None)])
    assert_rows_equal(
        serving.chart_bars(items_df), [("A", 1, "2024-05-06T23:50:00Z", *[0.0] * 6, 0)]
    )


def test_requested_symbols_are_uppercased_but_not_trimmed(spark, either_join):
    requested_symbols = ["éa", "ÉA", "éa ", "b", "c"]
    requests = [
        {"request_id": n, "symbol": symbol}
        for n, symbol in enumerate(requested_symbols)
    ]
    items_df = make_items_df(
        spark, [bar(0, symbol=symbol) for symbol in ("ÉA", "b", "C")]
    )
    charts_df = serving.get_requested_charts(
        frame(spark, schemas.CHART_REQUEST_SCHEMA, requests), items_df
    )
    assert_rows_equal(
        charts_df.select("request_id", "symbol"), [(0, "ÉA"), (1, "ÉA"), (4, "C")]
    )


def test_latest_bar_metrics_use_only_the_latest_item(spark):
    older_bars = [bar(0), bar(0, 5.0, "B")]
    bars = [
        *older_bars,
        bar(1, 2.0, open=3.0, volume=1.23456),
        bar(1, -1.0, "B", open=None),
    ]
    metrics_df = serving.latest_bar_metrics(make_items_df(spark, bars))
    assert_rows_equal(
        metrics_df.select(
            "symbol", "change_pct", "direction", "change_shown", "volume_shown"
        ),
        [("A", -100 / 3, "down", -33.333, 1.2346), ("B", 0.0, "up", 0.0, 1.0)],
    )


def test_each_watchlist_symbol_has_two_charts_with_one_headline_each(spark):
    items_df = make_items_df(spark, [*SEVENTY_BARS, bar(0, symbol="UNLISTED")])
    charts_df = serving.dashboard_charts(
        items_df, make_watchlist_df(spark, "A-USD", "A-USD", "B-USD")
    )
    assert charts_df.count() == 120
    assert_rows_equal(
        charts_df.filter("headline")[
            "label", "chart_range", "bar_no", "time_label", "direction"
        ],
        [("A", "earliest", 60, "00:50", "up"), ("A", "latest", 60, "01:00", "up")],
    )


def test_symbol_directory_is_sorted_by_code_point(spark):
    traded_symbols = ("a", "", "BUSD", "BUSD", None)
    trades_df = make_trades_df(
        spark, [make_trade(0, symbol=symbol) for symbol in traded_symbols]
    )
    assert_rows_equal(
        serving.symbol_directory(
            trades_df, make_watchlist_df(spark, "É-USD", "B-USD", "B-USD")
        ),
        [
            ("", 1, "", False, None, 1),
            ("BUSD", 2, "B", True, 2, 2),
            ("a", 3, "a", False, None, 1),
            ("ÉUSD", 4, "É", True, 1, 0),
        ],
    )
