"""CLI commands for batch jobs and queries."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickbars.cli import options
from tickbars.cli.options import SHOW_OPTION, option, path
from tickbars.jobs import maintenance, republish
from tickbars.jobs.cleaning import build_clean_bars
from tickbars.jobs.profile import profile_capture
from tickbars.operators import serving
from tickbars.operators.decoding import parse_captured_trades
from tickbars.plans.catalog import all_queries
from tickbars.printing import print_rows
from tickbars.schemas import BAR_SCHEMA
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.keyed_table import bar_store
from tickbars.sinks.shards import (
    KINESIS_KEY_LENGTHS,
    KinesisClient,
    DryRunShardClient,
    ShardStream,
)
from tickbars.sources.capture_files import read_capture_lines
from tickbars.streaming.bar_job import BarJob
from tickbars.workspace import materialized, save_table

command = options.CommandRegistry()

_CAPTURE_OPTION = path("capture", "a JSON-lines capture file, or a folder of them")
_QUARANTINE_OPTION = path("quarantine", "table to overwrite with what was set aside")
_ARCHIVE_OPTION = path("archive", "archive of final bars")
_STORE_OPTION = path("store", "keyed store of live bars")
_INTAKE_OPTION = path("intake", "the bar job's intake folder")
_RESULT_OPTIONS = (
    option(
        "--output", "overwrite this Parquet table instead of printing", metavar="PATH"
    ),
    SHOW_OPTION,
)


@command(
    _CAPTURE_OPTION, path("output", "folder for the profile's tables"), SHOW_OPTION
)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile capture files: counts, duplicates, nulls, outliers, lag and a quality score."""
    profile_capture(spark, args.capture, args.output).show(args.show)


@command(
    _CAPTURE_OPTION,
    options.topic,
    _QUARANTINE_OPTION,
    option("--run-name", "repeat it to retry a run"),
)
def capture_to_topic(spark: SparkSession, args: Namespace) -> None:
    """Republish capture files to the topic, preserving per-symbol order."""
    topic = options.build_topic_sink(args)
    republish.capture_to_topic(
        spark, args.capture, topic, args.quarantine, args.run_name
    )


@command(
    _CAPTURE_OPTION,
    option("--stream", "Kinesis stream", default="trades"),
    option(
        "--region", "region of the stream; without it, only the receipts are written"
    ),
    _QUARANTINE_OPTION,
    path("receipts", "table to overwrite with the accepted records"),
)
def capture_to_shards(spark: SparkSession, args: Namespace) -> None:
    """Send capture files to the sharded stream, retrying rejected records."""
    if args.region:
        client_factory = partial(KinesisClient.connect, args.region)
        stream = ShardStream(
            args.stream, client_factory, key_lengths=KINESIS_KEY_LENGTHS
        )
    else:
        stream = ShardStream(args.stream, DryRunShardClient, pause_seconds=0)
    republish.capture_to_shards(
        spark, args.capture, stream, args.quarantine, args.receipts
    )


@command(
    _CAPTURE_OPTION, path("output", "table of bars to overwrite"), _QUARANTINE_OPTION
)
def clean_bars(spark: SparkSession, args: Namespace) -> None:
    """Build bars from capture files, excluding incomplete, duplicate and outlier trades."""
    with materialized(_read_trades(spark, args), "capture") as trades:
        build_clean_bars(trades, args.output, args.quarantine)


@command(_ARCHIVE_OPTION)
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's changed date partitions and list the folders to expire."""
    print(*BarArchive(args.archive).compact(spark), sep="\n")


@command(path("source", "a Parquet table of bars"), _ARCHIVE_OPTION)
def import_bars(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a table of bars and overwrite the matching date partitions in an archive."""
    bars = spark.read.schema(BAR_SCHEMA).parquet(args.source)
    maintenance.compact_archive(bars, BarArchive(args.archive))


@command(_CAPTURE_OPTION, _ARCHIVE_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bars from capture files and merge them into an archive."""
    maintenance.backfill_archive(_read_trades(spark, args), BarArchive(args.archive))


@command(_ARCHIVE_OPTION, _STORE_OPTION)
def repair_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert archived bars that are missing or stale in the store."""
    repaired = maintenance.repair_store(
        BarArchive(args.archive).read(spark), bar_store(args.store)
    )
    print(f"{repaired.count()} items repaired")


@command(_STORE_OPTION)
def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's upserts into one snapshot and list the folders to expire."""
    print(*bar_store(args.store).compact(spark), sep="\n")


@command(_INTAKE_OPTION, *_RESULT_OPTIONS)
def late_trades(spark: SparkSession, args: Namespace) -> None:
    """Count the trades that the bar job dropped because their bar was already final."""
    dropped = BarJob(args.intake).late_trades(spark)
    _deliver(dropped.orderBy("window_start", "run", "batch_id"), args)


@command(_INTAKE_OPTION, *_RESULT_OPTIONS)
def ledger(spark: SparkSession, args: Namespace) -> None:
    """Show what the bar job read, wrote, dropped and left open in each micro-batch."""
    _deliver(BarJob(args.intake).ledger.read(spark).orderBy("run", "batch_id"), args)


@command(_STORE_OPTION, options.products, *_RESULT_OPTIONS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build price and volume charts for the products on the watchlist."""
    items = bar_store(args.store).read(spark)
    _deliver(serving.dashboard_charts(items, options.watchlist(spark, args)), args)


@command(
    option("symbol", "the symbol, in any case"),
    _STORE_OPTION,
    option(
        "--range",
        "which end of its history",
        choices=["earliest", "latest"],
        default="latest",
    ),
    *_RESULT_OPTIONS,
)
def chart(spark: SparkSession, args: Namespace) -> None:
    """Look up one symbol's bars in the store."""
    _deliver(
        serving.get_symbol_chart(
            bar_store(args.store).read(spark), args.symbol, args.range
        ),
        args,
    )


@command(
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
    ),
    path("data", "folder of recorded tables"),
    *_RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over recorded tables."""
    _deliver(all_queries()[args.name](spark, args.data), args)


def _read_trades(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_captured_trades(read_capture_lines(spark, args.capture))


def _deliver(result: DataFrame, args: Namespace) -> None:
    if args.output:
        save_table(result, args.output)
    else:
        print_rows(result, args.show)
