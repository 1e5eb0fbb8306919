"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickbars.cli import options
from tickbars.cli.options import SHOW_OPTION, option, path, trigger_options
from tickbars.functions.times import MINUTE
from tickbars.operators.bars import DEFAULT_LATENESS_SECONDS, DEFAULT_WIDTH_SECONDS
from tickbars.schemas import BAR_SCHEMA, BAR_KEY, FEED_MESSAGE_SCHEMA
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.dynamo import DynamoStore, open_table
from tickbars.sinks.keyed_table import KeyedTable, bar_store
from tickbars.sources.capture_files import stream_capture_lines
from tickbars.sources.streams import rate_limited_folder_stream
from tickbars.streaming import console, feed_jobs, quality, trades
from tickbars.streaming.bar_job import BarJob, archive_output
from tickbars.streaming.feed_jobs import FeedLog
from tickbars.streaming.resends import TradeDeduplicator
from tickbars.streaming.runner import Output, run
from tickbars.streaming.silence import InactivityMonitor

command = options.CommandRegistry()

_FEED_OPTION = path("feed", "folder of Parquet files with the exchange's messages")
_MAX_FETCH_OPTION = option(
    "--max-fetch", "most records in a batch; the rest is deferred", type=int
)
_FEED_LOG_OPTION = path("log", "folder for control messages and the quarantine")
_ARCHIVE_OPTION = path("archive", "archive of final bars")
_OUTPUT_TABLE_OPTION = path("output", "table to keep up to date")
_WIDTH_OPTION = option(
    "--width", "seconds per bar", type=int, default=DEFAULT_WIDTH_SECONDS
)
_LATENESS_OPTION = option(
    "--lateness",
    "seconds that a trade may be late",
    type=int,
    default=DEFAULT_LATENESS_SECONDS,
)


def _add_bar_job_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--store", metavar="PATH", help="keyed store of live bars")
    group.add_argument(
        "--dynamo", nargs=2, metavar=("TABLE", "REGION"), help="DynamoDB instead"
    )
    for add_options in (
        _ARCHIVE_OPTION,
        path("intake", "folder for the quarantine, the ledger and the open bars"),
        _WIDTH_OPTION,
        _LATENESS_OPTION,
        SHOW_OPTION,
        _MAX_FETCH_OPTION,
        option(
            "--max-lead",
            "quarantine trades dated so many seconds after arrival",
            type=int,
        ),
        option(
            "--drop-resends", "count each symbol and trade id once", action="store_true"
        ),
        trigger_options(),
    ):
        add_options(parser)


@command(options.topic, _add_bar_job_options)
def topic_bars(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the trade topic into an archive of final bars and a store of live bars."""
    _run_bar_job(spark, args, options.read_topic_stream(spark, args, args.max_fetch))


@command(options.shards, _add_bar_job_options)
def shard_bars(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the sharded trade stream into an archive of final bars and a store of live bars."""
    _run_bar_job(spark, args, options.read_shard_stream(spark, args, args.max_fetch))


@command(
    options.topic,
    options.shards,
    _ARCHIVE_OPTION,
    _WIDTH_OPTION,
    _LATENESS_OPTION,
    trigger_options(),
)
def merged_bars(spark: SparkSession, args: Namespace) -> None:
    """Union and deduplicate trades from the topic and shards, then archive their bars."""
    streams = options.read_topic_stream(spark, args), options.read_shard_stream(
        spark, args
    )
    bars = trades.merged_bars(*streams, args.width, args.lateness)
    _run_streams(spark, args, [archive_output(bars, BarArchive(args.archive))])


@command(
    _FEED_OPTION,
    _MAX_FETCH_OPTION,
    options.products,
    options.topic,
    _FEED_LOG_OPTION,
    trigger_options(),
)
def feed_to_topic(spark: SparkSession, args: Namespace) -> None:
    """Publish exchange feed trades for products on the watchlist, keyed by symbol."""
    watchlist = options.watchlist(spark, args)
    topic = options.build_topic_sink(args)
    messages = _read_feed_stream(spark, args, args.max_fetch)
    _run_streams(
        spark,
        args,
        feed_jobs.feed_to_topic(messages, watchlist, topic, FeedLog(args.log)),
    )


@command(
    _FEED_OPTION,
    _MAX_FETCH_OPTION,
    path("capture", "folder of JSON lines to add to"),
    _FEED_LOG_OPTION,
    trigger_options(),
)
def feed_capture(spark: SparkSession, args: Namespace) -> None:
    """Write every trade from the exchange feed to JSON-lines files."""
    messages = _read_feed_stream(spark, args, args.max_fetch)
    _run_streams(
        spark,
        args,
        feed_jobs.feed_to_capture(messages, args.capture, FeedLog(args.log)),
    )


@command(
    _FEED_OPTION,
    _OUTPUT_TABLE_OPTION,
    _FEED_LOG_OPTION,
    _LATENESS_OPTION,
    trigger_options(),
)
def feed_bars(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the exchange feed directly into a keyed table of live bars."""
    table = KeyedTable(args.output, BAR_SCHEMA, BAR_KEY)
    outputs = feed_jobs.feed_to_bars(
        _read_feed_stream(spark, args), table, FeedLog(args.log), args.lateness
    )
    _run_streams(spark, args, outputs)


@command(
    options.topic,
    SHOW_OPTION,
    option("--history", "also keep every change here", metavar="PATH"),
    trigger_options(console.MONITOR_TRIGGER),
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Print bar updates as records arrive on the topic."""
    records = options.read_topic_stream(spark, args)
    _run_streams(spark, args, [console.bar_monitor(records, args.history, args.show)])


@command(options.topic, _OUTPUT_TABLE_OPTION, _LATENESS_OPTION, trigger_options())
def quality_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the topic's valid, invalid and delayed records per minute."""
    counts = quality.quality_counts(
        options.read_topic_stream(spark, args), args.lateness
    )
    _run_upsert_stream(spark, args, counts, ["topic", "minute_start"])


@command(
    options.topic,
    path("fences", "the fences table of a profile"),
    _OUTPUT_TABLE_OPTION,
    trigger_options(),
)
def outlier_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit alerts for the topic's trades priced outside a profile's outlier fences."""
    records = options.read_topic_stream(spark, args)
    _run_append_stream(
        spark, args, quality.outlier_alerts(records, spark.read.parquet(args.fences))
    )


@command(
    options.topic,
    _OUTPUT_TABLE_OPTION,
    option("--silence", "seconds without a trade", type=int, default=5 * MINUTE),
    _LATENESS_OPTION,
    trigger_options(),
)
def silence_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert whenever a symbol stops trading."""
    inactivity_monitor = InactivityMonitor(args.output, args.silence, args.lateness)
    _run_streams(
        spark, args, inactivity_monitor.outputs(options.read_topic_stream(spark, args))
    )


@command(options.topic, _OUTPUT_TABLE_OPTION, _LATENESS_OPTION, trigger_options())
def sliding_vwap(spark: SparkSession, args: Namespace) -> None:
    """Append each symbol's VWAP over a five-minute window that slides every minute."""
    records = options.read_topic_stream(spark, args)
    _run_append_stream(
        spark, args, trades.sliding_vwap(records, lateness_seconds=args.lateness)
    )


@command(options.shards, _OUTPUT_TABLE_OPTION, _LATENESS_OPTION, trigger_options())
def unique_trades(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate trades from the sharded stream and append them to a table."""
    records = options.read_shard_stream(spark, args)
    _run_streams(
        spark, args, [TradeDeduplicator(args.output).output(records, args.lateness)]
    )


@command(options.shards, _OUTPUT_TABLE_OPTION, trigger_options())
def last_trades(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest trade for each symbol into a keyed table."""
    _run_upsert_stream(
        spark,
        args,
        trades.latest_trades(options.read_shard_stream(spark, args)),
        ["symbol"],
    )


@command(
    path("capture", "folder in which JSON-lines capture files land"),
    option("--files-per-batch", "most files to take at once", type=int),
    _OUTPUT_TABLE_OPTION,
    trigger_options(),
)
def running_profile(spark: SparkSession, args: Namespace) -> None:
    """Update per-symbol statistics as new capture files arrive."""
    lines = stream_capture_lines(spark, args.capture, args.files_per_batch)
    _run_upsert_stream(spark, args, quality.running_symbol_stats(lines), ["symbol"])


def _run_bar_job(spark: SparkSession, args: Namespace, records: DataFrame) -> None:
    if args.store:
        store = bar_store(args.store)
    else:
        store = DynamoStore(
            partial(open_table, *args.dynamo), bar_store(f"{args.intake}/keyless")
        )
    job = BarJob(
        args.intake,
        BarArchive(args.archive),
        store,
        show_bars=args.show != 0,
        most_shown=args.show,
        width_seconds=args.width,
        lateness_seconds=args.lateness,
        drop_resends=args.drop_resends,
        max_lead_seconds=args.max_lead,
        fetch_limit=args.max_fetch,
    )
    if args.max_fetch:
        job.catch_up(records, args.checkpoints)
    _run_streams(spark, args, job.outputs(records))


def _read_feed_stream(
    spark: SparkSession, args: Namespace, limit: int | None = None
) -> DataFrame:
    return rate_limited_folder_stream(spark, args.feed, FEED_MESSAGE_SCHEMA, limit)


def _run_append_stream(spark: SparkSession, args: Namespace, df: DataFrame) -> None:
    _run_streams(spark, args, [Output.appending(args.command, df, args.output)])


def _run_upsert_stream(
    spark: SparkSession, args: Namespace, df: DataFrame, keys: Sequence[str]
) -> None:
    table = KeyedTable(args.output, df.schema, keys)
    _run_streams(spark, args, [Output.upserting(args.command, df, table)])


def _run_streams(
    spark: SparkSession, args: Namespace, outputs: Sequence[Output]
) -> None:
    run(spark, outputs, options.build_run_settings(args))
