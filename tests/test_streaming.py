"""Tests for the streaming queries. The corrupt payloads are synthetic test data."""

import json

import pytest

from tests.comparing import assert_rows_equal
from tests.rows import (
    FileStreamFixture,
    timestamp_at,
    epoch_ms_at,
    make_topic_record,
    make_trade,
    make_trades_df,
)
from tickbars.operators.bars import build_bars, with_watermark
from tickbars.operators.decoding import decode_valid_trades
from tickbars.operators.outliers import price_fences
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.sources.capture_files import stream_capture_lines
from tickbars.streaming import console, quality, trades
from tickbars.streaming.bar_job import archive_output
from tickbars.streaming.resends import TradeDeduplicator
from tickbars.streaming.runner import Output
from tickbars.streaming.silence import InactivityMonitor


@pytest.fixture
def archive(tmp_path):
    return BarArchive(str(tmp_path / "archive"))


def build_watermarked_bars(inbox, width_seconds=60):
    return build_bars(
        with_watermark(decode_valid_trades(inbox.stream()), 30), width_seconds
    )


def run_trade_dedup(inbox):
    deduplicator = TradeDeduplicator(f"{inbox.folder}-table")
    inbox.drain([deduplicator.output(inbox.stream())])
    return deduplicator.read(inbox.spark).select("symbol", "trade_id", "trade_time")


def upserted(inbox, stream_df, key_columns):
    table = KeyedTable(f"{inbox.folder}-table", stream_df.schema, key_columns)
    inbox.drain([Output.upserting("table", stream_df, table)])
    return table.read(inbox.spark)


def appended(inbox, stream_df):
    inbox.drain([Output.appending("table", stream_df, f"{inbox.folder}-table")])
    return inbox.spark.read.schema(stream_df.schema).parquet(f"{inbox.folder}-table")


def test_closed_windows_are_emitted_once_and_evicted_from_state(spark, inbox, archive):
    for batch in (
        [make_trade(0), make_trade(120)],
        [make_trade(2), make_trade(121)],
        [make_trade(3), make_trade(300)],
    ):
        inbox.send(*batch)
    reports = inbox.drain([archive_output(build_watermarked_bars(inbox), archive)])
    bars_df = archive.read(spark).select("window_start", "trade_count")
    assert_rows_equal(bars_df, [(timestamp_at(0), 2), (timestamp_at(120), 2)])
    assert [report.late_drops for report in reports] == [0, 0, 1, 0]
    assert sum(report.released_state_rows for report in reports) == 2


def test_watermark_drops_no_trades_in_first_batch(inbox):
    inbox.send(
        *(
            make_trade(0, trade_time=epoch_ms)
            for epoch_ms in (-(7 * 10**12), -1, 0, 10**6)
        )
    )
    bars_df = appended(inbox, build_watermarked_bars(inbox, width_seconds=7))
    window_starts_df = bars_df.selectExpr("unix_millis(window_start)")
    assert_rows_equal(window_starts_df, [(-(7 * 10**12),), (-7000,), (0,)])


def test_dedup_state_survives_restart_and_eventually_expires(inbox):
    inbox.send(
        make_trade(0),
        make_trade(0),
        make_trade(0, None, symbol="B"),
        make_trade(0, trade_id=None),
    )
    run_trade_dedup(inbox)
    inbox.send(make_trade(29), make_trade(300, trade_id=2))
    run_trade_dedup(inbox)
    inbox.send(make_trade(301))
    assert_rows_equal(
        run_trade_dedup(inbox),
        [
            ("A", 1, epoch_ms_at(0)),
            ("B", 1, epoch_ms_at(0)),
            ("A", 2, epoch_ms_at(300)),
            ("A", 1, epoch_ms_at(301)),
        ],
    )


def test_dedup_emits_first_occurrence_regardless_of_lateness(inbox):
    inbox.send(make_trade(0, trade_time=0), make_trade(9000, trade_id=2))
    inbox.send(make_trade(9001, trade_id=2))
    inbox.send(make_trade(1, trade_id=3), make_trade(1, trade_id=3))
    assert_rows_equal(
        run_trade_dedup(inbox),
        [("A", 1, 0), ("A", 2, epoch_ms_at(9000)), ("A", 3, epoch_ms_at(1))],
    )


def test_merged_routes_deduplicate_trades_while_window_is_open(
    spark, inbox, archive, tmp_path
):
    shard_source = FileStreamFixture(spark, tmp_path / "shards")

    def process_available():
        inbox.drain(
            [
                archive_output(
                    trades.merged_bars(inbox.stream(), shard_source.stream()), archive
                )
            ]
        )

    inbox.send(make_trade(1, 2.0, trade_id=None), make_trade(2, 3.0), make_trade(80))
    process_available()
    shard_source.send(
        make_trade(1, 2.0, trade_id=None),
        make_trade(2, 4.0),
        make_trade(0, 1.0),
        make_trade(90),
    )
    process_available()
    bars_df = archive.read(spark).select("window_start", "open", "close", "trade_count")
    assert_rows_equal(bars_df, [(timestamp_at(0), 1.0, 4.0, 4)])


def test_each_trade_belongs_to_five_sliding_windows(inbox):
    inbox.send(
        make_trade(0, 2.0), make_trade(240, 4.0, 3.0), make_trade(390, symbol="B")
    )
    windows_df = appended(inbox, trades.sliding_vwap(inbox.stream())).select(
        "window_start", "vwap"
    )
    earlier_windows = [(timestamp_at(-60 * minutes), 2.0) for minutes in range(1, 5)]
    assert_rows_equal(
        windows_df, [*earlier_windows, (timestamp_at(0), 3.5), (timestamp_at(60), 4.0)]
    )


def test_late_trade_does_not_overwrite_latest_price(inbox):
    inbox.send(make_trade(9000, 5.0, trade_id=2), make_trade(9000, 6.0, trade_id=None))
    upserted(inbox, trades.latest_trades(inbox.stream()), ["symbol"])
    inbox.send(make_trade(0, 7.0, trade_id=3))
    latest_df = upserted(inbox, trades.latest_trades(inbox.stream()), ["symbol"])
    assert_rows_equal(latest_df, [("A", epoch_ms_at(9000), 2, 5.0, 1.0, 3)])


def test_quality_counts_include_late_records(inbox):
    on_time_record = make_topic_record(make_trade(0), arrived=30)
    inbox.deliver(
        make_topic_record(None), on_time_record, make_topic_record({}, arrived=9000)
    )
    inbox.deliver(
        make_topic_record(make_trade(0), arrived=30.000001),
        make_topic_record(make_trade(0, "1.5")),
    )
    assert_rows_equal(
        upserted(
            inbox, quality.quality_counts(inbox.stream()), ["topic", "minute_start"]
        ),
        [
            ("t", timestamp_at(0), 4, 1, 1, 2, 1),
            ("t", timestamp_at(9000), 1, 0, 1, 0, 0),
        ],
    )


def test_outlier_alert_is_emitted_once_across_restart(spark, inbox, either_join):
    historical_trades = [
        make_trade(0, price, symbol=symbol)
        for symbol in "AB"
        for price in (2.0, 3.0, 4.0)
    ]
    fences_df = price_fences(make_trades_df(spark, historical_trades))
    inbox.send(
        make_trade(0, 7.0), make_trade(None, 7.5), make_trade(0, 99.0, symbol="C")
    )
    appended(inbox, quality.outlier_alerts(inbox.stream(), fences_df))
    inbox.send(make_trade(0, -2.0, symbol="B"))
    alerts_df = appended(inbox, quality.outlier_alerts(inbox.stream(), fences_df))
    breaches_df = alerts_df.select("price", "breach", "fence")
    assert_rows_equal(breaches_df, [(7.5, "high", 7.0), (-2.0, "low", -1.0)])


def test_inactivity_alert_is_emitted_before_trading_resumes(spark, inbox, tmp_path):
    monitor = InactivityMonitor(str(tmp_path / "silences"))
    steps = [
        ([make_trade(0), make_trade(300), make_trade(630, symbol="B")], []),
        ([make_trade(630.001, symbol="B")], [("A", epoch_ms_at(300), None)]),
        (
            [make_trade(640), make_trade(635, None)],
            [("A", epoch_ms_at(300), epoch_ms_at(635))],
        ),
    ]
    for batch, expected in steps:
        inbox.send(*batch)
        inbox.drain(monitor.outputs(inbox.stream()))
        assert_rows_equal(monitor.read(spark), expected)


def test_running_profile_reads_each_file_once(spark, inbox):
    def update_profile():
        lines_df = stream_capture_lines(spark, str(inbox.folder))
        return upserted(inbox, quality.running_symbol_stats(lines_df), ["symbol"])

    (inbox.folder / "1.jsonl").write_text(
        f"{json.dumps(make_trade(9, 1.0))}\n\n{{cut\n"
    )
    update_profile()
    (inbox.folder / "2.jsonl").write_text(
        f"{json.dumps(make_trade(5, 3.0, 2.0))}\n[]\n"
    )
    assert_rows_equal(
        update_profile(),
        [("A", 2, 1.0, 3.0, 2.0, 2**0.5, 1.5, epoch_ms_at(9)), (None, 2, *[None] * 6)],
    )


def test_bar_monitor_prints_all_updated_bars(inbox, capsys):
    inbox.send(*(make_trade(0, symbol=f"SYMBOL{n}") for n in range(25)))
    inbox.drain([console.bar_monitor(inbox.stream())])
    assert capsys.readouterr().out.count("SYMBOL") == 25


def test_bar_monitor_with_limit_prints_latest_bars_untruncated_and_omitted_count(
    inbox, capsys
):
    long_symbol = "LONG" * 20
    inbox.send(make_trade(0, symbol="OLDER"), make_trade(60, symbol=long_symbol))
    inbox.drain([console.bar_monitor(inbox.stream(), most=1)])
    stdout = capsys.readouterr().out
    assert long_symbol in stdout and "OLDER" not in stdout and "and 1 more" in stdout
