"""Plans that run the streaming jobs over recorded tables until all input is processed."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickbars.functions.times import HOUR, MINUTE, floor_epoch_ms
from tickbars.jobs.maintenance import backfill_archive
from tickbars.operators.outliers import price_fences
from tickbars.plans.sandbox import Sandbox
from tickbars.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    SHARD_RECORD_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.batches import read_batches
from tickbars.sinks.capture_files import restore_capture_files
from tickbars.sinks.keyed_table import KeyedTable, bar_store
from tickbars.sources.capture_files import stream_capture_lines
from tickbars.sources.streams import folder_stream, rate_limited_folder_stream
from tickbars.sources.tables import read_table, stream_table
from tickbars.streaming import console, quality, trades
from tickbars.streaming.bar_job import BarJob, archive_output
from tickbars.streaming.feed_jobs import FeedLog, feed_to_bars
from tickbars.streaming.recordings import replay_by_arrival
from tickbars.streaming.resends import TradeDeduplicator
from tickbars.streaming.silence import InactivityMonitor

# The recovery drill stops the job mid-window, during the midnight traffic peak.
RECOVERY_DRILL_STOP_TIME = datetime(2025, 3, 12, 0, 0, 30, tzinfo=UTC)
_FILES_PER_FETCH = 8


def _stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def _stream_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "shard_records")


def _build_bar_job(sandbox: Sandbox, **settings) -> BarJob:
    default_sinks = {
        "archive": BarArchive(sandbox / "archive"),
        "store": bar_store(sandbox / "store"),
    }
    return BarJob(sandbox / "intake", **(default_sinks | settings))


def _run_and_stop(job: BarJob, sandbox: Sandbox, new_records: DataFrame) -> None:
    new_records.write.parquet(sandbox / "topic", mode="append")
    topic = folder_stream(
        new_records.sparkSession, sandbox / "topic", TOPIC_RECORD_SCHEMA
    )
    sandbox.drain(job.outputs(topic))


def _replay_by_hour(
    spark: SparkSession, data_dir: str, purpose: str, **settings
) -> BarJob:
    sandbox = Sandbox(spark, purpose)
    job = _build_bar_job(sandbox, **settings)
    records = read_table(spark, data_dir, "topic_records")
    replay_by_arrival(records, job.outputs, sandbox / "checkpoints", HOUR)
    return job


def _read_archived_bars(spark: SparkSession, archive: BarArchive) -> DataFrame:
    return archive.read(spark).select(*BAR_SCHEMA.names).drop("window_end", "avg_price")


def topic_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar job end to end on the topic and return its archive of finalised bars."""
    sandbox = Sandbox(spark, "topic-bars")
    job = _build_bar_job(sandbox, show_bars=True)
    sandbox.drain(job.outputs(_stream_topic(spark, data_dir)))
    return job.archive.read(spark).select(*BAR_SCHEMA.names)


def shard_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar job end to end on the shards and return its keyed store of live bars."""
    sandbox = Sandbox(spark, "shard-bars")
    job = _build_bar_job(sandbox)
    sandbox.drain(job.outputs(_stream_shards(spark, data_dir)))
    return job.store.read(spark)


def shard_catch_up_job(
    spark: SparkSession, data_dir: str, fetches: int = 4
) -> DataFrame:
    """Process the shard backlog in rate-limited batches without marking queued trades as late.

    Returns the archived bars with the record count of the largest batch.
    """
    sandbox = Sandbox(spark, "catch-up")
    backlog = read_table(spark, data_dir, "shard_records")
    limit = max(1, math.ceil(backlog.count() / fetches))
    # The file source reads whole files, so each file must be well below the fetch limit.
    writer = backlog.write.option(
        "maxRecordsPerFile", max(1, limit // _FILES_PER_FETCH)
    )
    writer.parquet(sandbox / "shards")
    job = _build_bar_job(sandbox, fetch_limit=limit)
    records = rate_limited_folder_stream(
        spark, sandbox / "shards", SHARD_RECORD_SCHEMA, limit
    )
    job.catch_up(records, sandbox / "checkpoints")
    max_batch_size = job.ledger.read(spark).agg(F.max("records")).scalar()
    return _read_archived_bars(spark, job.archive).withColumn(
        "largest_batch", max_batch_size
    )


def live_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's live bars into a copy of the existing store and return that store."""
    sandbox = Sandbox(spark, "live-bars")
    job = _build_bar_job(sandbox, archive=None)
    job.store.load(read_table(spark, data_dir, "stored_bars"))
    sandbox.drain(job.outputs(_stream_topic(spark, data_dir)))
    return job.store.read(spark)


def topic_bars_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RECOVERY_DRILL_STOP_TIME
) -> DataFrame:
    """Test checkpoint recovery: stop the bar job mid-window, resume it and return its archive."""
    sandbox = Sandbox(spark, "restart-drill")
    job = _build_bar_job(sandbox, store=None)
    records = read_table(spark, data_dir, "topic_records")
    for arrival_filter in (col("arrived_at") < stop_at, col("arrived_at") >= stop_at):
        _run_and_stop(job, sandbox, records.filter(arrival_filter))
    if sandbox.drain(
        job.outputs(folder_stream(spark, sandbox / "topic", TOPIC_RECORD_SCHEMA))
    ):
        raise RuntimeError("the resumed job read records that it had already processed")
    return _read_archived_bars(spark, job.archive)


def archive_upkeep_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = RECOVERY_DRILL_STOP_TIME
) -> DataFrame:
    """Stop the bar job, backfill closed windows from captured trades, then resume and compact."""
    sandbox = Sandbox(spark, "archive-upkeep")
    job = _build_bar_job(sandbox, store=None)
    records = read_table(spark, data_dir, "topic_records")
    _run_and_stop(job, sandbox, records.filter(col("arrived_at") < stop_at))

    watermark_ms = job.ledger.after(spark, job.ledger.last_batch(spark)).closed_until_ms
    in_closed_window = col("trade_time") < watermark_ms - watermark_ms % (1000 * MINUTE)
    captured_trades = read_table(spark, data_dir, "captured_trades")
    backfill_archive(captured_trades.filter(in_closed_window), job.archive)

    _run_and_stop(job, sandbox, records.filter(col("arrived_at") >= stop_at))
    job.archive.compact(spark)
    return _read_archived_bars(spark, job.archive)


def bar_job_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches and return per-batch record counts by outcome."""
    entries = _replay_by_hour(spark, data_dir, "ledger").ledger.read(spark)
    return entries.select(
        floor_epoch_ms("first_arrival_ms", HOUR).alias("arrival_hour"),
        "records",
        "quarantined",
        "late_trades",
        "items_written",
        "bars_archived",
        "trades_archived",
        "trades_open",
    )


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches, dropping late trades, and return the finalised bars."""
    job = _replay_by_hour(spark, data_dir, "late-drop", store=None)
    return job.archive.read(spark).select(
        *BAR_KEY, "trade_count", "volume", "high", "low"
    )


def stream_late_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches and count dropped late trades per batch and minute."""
    job = _replay_by_hour(spark, data_dir, "late-trades", store=None, archive=None)
    return job.late_trades(spark).drop("run")


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalised bars from the shards, deduplicating resent trades."""
    sandbox = Sandbox(spark, "dedup-bars")
    job = _build_bar_job(sandbox, store=None, drop_resends=True)
    sandbox.drain(job.outputs(_stream_shards(spark, data_dir)))
    return job.archive.read(spark).select(*BAR_SCHEMA.names)


def stream_merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalised bars from the deduplicated union of topic and shard trades."""
    sandbox = Sandbox(spark, "merged-bars")
    archive = BarArchive(sandbox / "archive")
    bars = trades.merged_bars(
        _stream_topic(spark, data_dir), _stream_shards(spark, data_dir)
    )
    sandbox.drain([archive_output(bars, archive)])
    return archive.read(spark).select(*BAR_SCHEMA.names)


def stream_feed_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in one job, from raw exchange messages to live one-minute bars."""
    sandbox = Sandbox(spark, "feed-bars")
    bar_table = KeyedTable(sandbox / "bars", BAR_SCHEMA, BAR_KEY)
    messages = stream_table(spark, data_dir, "feed_messages")
    sandbox.drain(feed_to_bars(messages, bar_table, FeedLog(sandbox / "log")))
    return bar_table.read(spark)


def stream_console_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print bar updates from the topic and return all updates with their batch ID."""
    sandbox = Sandbox(spark, "monitor")
    sandbox.drain(
        [console.bar_monitor(_stream_topic(spark, data_dir), sandbox / "changes")]
    )
    return read_batches(spark, sandbox / "changes", BAR_SCHEMA).select(
        "batch_id", *BAR_SCHEMA.names
    )


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trades from the shards."""
    sandbox = Sandbox(spark, "unique-trades")
    deduplicator = TradeDeduplicator(sandbox / "trades")
    sandbox.drain([deduplicator.output(_stream_shards(spark, data_dir))])
    return deduplicator.read(spark)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol over a five-minute window that slides every minute."""
    return Sandbox(spark, "sliding-vwap").appended(
        trades.sliding_vwap(_stream_topic(spark, data_dir))
    )


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest shard trade per symbol. Late trades never overwrite newer ones."""
    latest = trades.latest_trades(_stream_shards(spark, data_dir))
    return Sandbox(spark, "last-trades").upserted(latest, ["symbol"])


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and delayed topic records per arrival minute."""
    counts = quality.quality_counts(_stream_topic(spark, data_dir))
    return Sandbox(spark, "quality-counts").upserted(counts, ["topic", "minute_start"])


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic trades priced outside the outlier bounds computed from captured trades."""
    price_bounds = price_fences(read_table(spark, data_dir, "captured_trades"))
    alerts = quality.outlier_alerts(_stream_topic(spark, data_dir), price_bounds)
    return Sandbox(spark, "outlier-alerts").appended(alerts)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-symbol inactivity periods longer than five minutes, and when trading resumed."""
    sandbox = Sandbox(spark, "silence-alerts")
    monitor = InactivityMonitor(sandbox / "silences")
    sandbox.drain(monitor.outputs(_stream_topic(spark, data_dir)))
    return monitor.read(spark)


def stream_incremental_profile(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Update per-symbol statistics incrementally as capture files arrive in micro-batches."""
    sandbox = Sandbox(spark, "incremental-profile")
    restore_capture_files(
        read_table(spark, data_dir, "capture_lines"), sandbox / "capture"
    )
    file_count = spark.read.load(
        sandbox / "capture", "binaryFile", recursiveFileLookup=True
    ).count()
    lines = stream_capture_lines(
        spark, sandbox / "capture", max(1, math.ceil(file_count / batches))
    )
    return sandbox.upserted(quality.running_symbol_stats(lines), ["symbol"])
