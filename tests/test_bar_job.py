"""Streaming bar job tests. The corrupt payloads are synthetic."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.rows import (
    FileStreamFixture,
    timestamp_at,
    frame,
    make_topic_record,
    make_trade,
    make_trades_df,
)
from tickbars.operators.bars import build_bars
from tickbars.schemas import TOPIC_RECORD_SCHEMA
from tickbars.session import default_settings
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.keyed_table import KeyedTable, bar_store
from tickbars.sources.streams import rate_limited_folder_stream
from tickbars.streaming.bar_job import BarJob
from tickbars.streaming.recordings import replay_by_arrival
from tickbars.streaming.runner import Output, RunSettings, run

LEDGER_COUNT_COLUMNS = (
    "records",
    "quarantined",
    "resent",
    "late_trades",
    "trades_archived",
    "trades_open",
)


@pytest.fixture
def job(tmp_path):
    sinks = BarArchive(str(tmp_path / "archive")), bar_store(str(tmp_path / "store"))
    return BarJob(str(tmp_path / "intake"), *sinks)


def drain(source, job, **overrides):
    return source.drain(replace(job, **overrides).outputs(source.stream()))


def select_trade_counts(bars):
    return bars.select("window_start", "trade_count")


def make_failing_store(fail_after_writes, store):
    """Return a store that raises OSError right after completing `fail_after_writes` upserts."""
    remaining_successes = iter(range(fail_after_writes - 1))

    class FailingStore(KeyedTable):
        def upsert(self, df):
            super().upsert(df)
            if next(remaining_successes, None) is None:
                raise OSError("the store went away")

    return FailingStore(**vars(store))


def test_job_resumes_mid_window_and_accounts_for_every_record(
    spark, inbox, job, tmp_path
):
    first_trades = [make_trade(1, 1.0), make_trade(0.5, 3.0), make_trade(90, 5.0)]
    inbox.send(*first_trades, b"{cut")
    drain(inbox, job)
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)), [(timestamp_at(0), 2)]
    )

    next_trades = [make_trade(61, 4.0), make_trade(150)]
    late_trades = [make_trade(2, 99.0), make_trade(3, 99.0)]
    inbox.send(*next_trades, *late_trades, make_trade(0, "1.5"))
    reports = drain(inbox, job)
    expected_bars = to_sorted_rows(
        build_bars(make_trades_df(spark, first_trades + next_trades))
    )
    assert_rows_equal(job.archive.read(spark).drop("bar_date"), expected_bars[:2])
    stored = job.store.read(spark).selectExpr("int(high)", "trade_count")
    assert_rows_equal(stored, [(3, 2), (5, 2), (1, 1)])
    assert_rows_equal(job.late_trades(spark).drop("run"), [(1, timestamp_at(0), 2)])
    reasons = spark.read.parquet(job.quarantine_path).select("reason")
    assert_rows_equal(reasons, [("undecodable",), ("bad_price",)])
    entries = job.ledger.read(spark).select(
        *LEDGER_COUNT_COLUMNS, "items_written", "bars_archived"
    )
    assert_rows_equal(entries, [(4, 1, 0, 0, 2, 1, 2, 1), (5, 1, 0, 2, 2, 1, 2, 1)])
    # Spark counts input rows again on every scan of the micro-batch.
    assert [report.input_rows for report in reports] == [5]

    files_before = set(tmp_path.rglob("*.parquet"))
    assert drain(inbox, job) == []
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_late_trades_are_counted_for_windows_without_a_bar(spark, inbox, job):
    inbox.send(make_trade(0), make_trade(400))
    inbox.send(make_trade(130), make_trade(131))
    drain(inbox, job, store=None)
    assert_rows_equal(job.late_trades(spark).drop("run"), [(1, timestamp_at(120), 2)])


def test_new_checkpoint_cannot_reuse_existing_archive(spark, inbox, job, tmp_path):
    drain(inbox, job)
    new_settings = RunSettings(str(tmp_path / "new-checkpoints"), trigger=None)
    with pytest.raises(ValueError, match="another checkpoint"):
        run(spark, job.outputs(inbox.stream()), new_settings)


def test_bar_is_not_finalized_a_millisecond_early_and_may_predate_epoch(
    spark, inbox, job
):
    inbox.send(
        make_trade(0),
        make_trade(89.999),
        make_trade(500, price=None),
        make_trade(0, trade_time=-1),
    )
    drain(inbox, job, store=None)
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)),
        [(datetime(1969, 12, 31, 23, 59, tzinfo=UTC), 1)],
    )


def test_batch_without_valid_trades_skips_store_write(inbox, job, tmp_path):
    inbox.send(b"plain text")
    drain(inbox, job)
    assert not (tmp_path / "store").exists()


def test_output_file_count_is_independent_of_partition_count(
    spark, inbox, job, tmp_path
):
    inbox.send(*(make_trade(0, symbol=str(n)) for n in range(200)), make_trade(90))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        drain(inbox, job)
    for table in ("archive", "store"):
        assert len(list((tmp_path / table).rglob("*.parquet"))) == 1


def test_sink_failure_stops_job_and_batch_is_retried_on_restart(spark, inbox, job):
    inbox.send(make_trade(0), make_trade(1), make_trade(90))
    failing_job = replace(job, store=make_failing_store(1, job.store))
    run_settings = RunSettings(f"{inbox.folder}-checkpoints", trigger="1 second")
    with pytest.raises(StreamingQueryException, match="the store went away"):
        run(spark, failing_job.outputs(inbox.stream()), run_settings)
    assert spark.streams.active == []
    drain(inbox, job)
    expected = [("2024-05-06T23:50:00Z", 2), ("2024-05-06T23:51:00Z", 1)]
    assert_rows_equal(select_trade_counts(job.store.read(spark)), expected)
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)), [(timestamp_at(0), 2)]
    )
    assert_rows_equal(
        job.ledger.read(spark).select(*LEDGER_COUNT_COLUMNS), [(3, 0, 0, 0, 2, 1)]
    )


def test_drop_resends_deduplicates_trades(spark, inbox, job):
    inbox.send(
        make_trade(1),
        make_trade(2),
        make_trade(3, trade_id=None),
        make_trade(4, trade_id=None),
    )
    inbox.send(
        make_trade(61),
        make_trade(4, trade_id=None),
        make_trade(5, trade_id=2),
        make_trade(90, trade_id=3),
    )
    drain(inbox, job, store=None, drop_resends=True)
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)), [(timestamp_at(0), 4)]
    )
    assert_rows_equal(
        job.ledger.read(spark).select(*LEDGER_COUNT_COLUMNS),
        [(4, 0, 1, 0, 0, 3), (4, 0, 2, 0, 4, 1)],
    )


def test_drop_resends_leaves_bars_unchanged_without_duplicates(spark, tmp_path):
    rng, archives = random.Random(5), []
    trades = [
        make_trade(4 * n + rng.uniform(-70, 70), float(n % 7), trade_id=n)
        for n in range(90)
    ]
    for drop_resends in (False, True):
        source = FileStreamFixture(spark, tmp_path / f"inbox-{drop_resends}")
        for start in range(0, 90, 30):
            source.send(*trades[start : start + 30])
        job = BarJob(f"{source.folder}-intake", BarArchive(f"{source.folder}-archive"))
        drain(source, job, drop_resends=drop_resends, width_seconds=90)
        archives.append(job.archive.read(spark))
    assert archives[0].count() > 2
    assert_rows_equal(archives[1], to_sorted_rows(archives[0]))


def test_max_lead_prevents_future_dated_trade_from_advancing_watermark(
    spark, inbox, job
):
    inbox.deliver(
        make_topic_record(make_trade(0)),
        make_topic_record(make_trade(0, trade_time=4_102_444_800_000)),
    )
    inbox.deliver(
        make_topic_record(make_trade(1)), make_topic_record(make_trade(90), arrived=80)
    )
    drain(inbox, job, store=None, max_lead_seconds=10)
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)), [(timestamp_at(0), 2)]
    )
    reasons = spark.read.parquet(job.quarantine_path).select("reason")
    assert_rows_equal(reasons, [("dated_after_arrival",)])


def test_fetch_limit_does_not_cause_late_trades_across_restarts(spark, inbox, job):
    for seconds in (600, 0, 1, 2, 3):
        inbox.send(make_trade(seconds), make_trade(seconds))
    job = replace(job, fetch_limit=5)
    checkpoint_dir = f"{inbox.folder}-checkpoints"
    backlog = rate_limited_folder_stream(
        spark, str(inbox.folder), TOPIC_RECORD_SCHEMA, job.fetch_limit
    )
    with pytest.raises(StreamingQueryException, match="the store went away"):
        replace(job, store=make_failing_store(2, job.store)).catch_up(
            backlog, checkpoint_dir
        )
    for _ in range(2):
        job.catch_up(backlog, checkpoint_dir)
    inbox.send(make_trade(4), make_trade(700))
    inbox.drain(job.outputs(backlog))
    assert_rows_equal(
        select_trade_counts(job.archive.read(spark)),
        [(timestamp_at(0), 8), (timestamp_at(600), 2)],
    )
    assert_rows_equal(
        job.ledger.read(spark).select("records", "late_trades", "trades_archived"),
        [(4, 0, 0), (4, 0, 0), (2, 0, 0), (0, 0, 8), (2, 1, 2)],
    )


def test_rejects_file_exceeding_fetch_limit(spark, inbox):
    inbox.send(make_trade(0), make_trade(1))
    with pytest.raises(ValueError, match="more than one fetch"):
        rate_limited_folder_stream(spark, str(inbox.folder), TOPIC_RECORD_SCHEMA, 1)


def test_replay_runs_one_batch_per_arrival_period_in_a_single_query(spark, tmp_path):
    records = [
        make_topic_record(None, arrived=second)
        for second in (7200, 0, 7201, 3600, 7202, 3601)
    ]
    observed_batches = []

    def record_batch(df, batch):
        observed_batches.append((spark.streams.active[0].runId, df.count()))

    replay_by_arrival(
        frame(spark, TOPIC_RECORD_SCHEMA, records),
        lambda stream_df: [Output.on_batches("note", stream_df, record_batch)],
        str(tmp_path),
        3600,
    )
    assert observed_batches == [(observed_batches[0][0], count) for count in (1, 2, 3)]


def test_latency_is_measured_from_arrival_until_batch_is_stored(spark, inbox, job):
    start = datetime.now(UTC)
    lags = [timedelta(0)] * 98 + [timedelta(hours=1), timedelta(hours=2)]
    inbox.deliver(
        *[make_topic_record(make_trade(0), arrived_at=start - lag) for lag in lags]
    )
    drain(inbox, job, measure_latency=True)
    elapsed_ms = (datetime.now(UTC) - start) / timedelta(milliseconds=1)
    summary = job.latency_summary(spark).first()
    assert (summary.trades, summary.batches) == (100, 1)
    assert 0 < summary.busy_seconds * 1000 <= summary.p50_delay_ms <= elapsed_ms
    tail_latencies = (summary.p95_delay_ms, summary.p99_delay_ms, summary.max_delay_ms)
    assert [latency - summary.p50_delay_ms for latency in tail_latencies] == [
        0,
        3_600_000,
        7_200_000,
    ]
    assert summary.trades_per_minute == pytest.approx(6000 / summary.busy_seconds)
