"""Shared CLI option groups and helpers that build sources, sinks and settings from them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from tickbars.schemas import (
    SHARD_RECORD_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    WATCHLIST_ENTRY_SCHEMA,
)
from tickbars.sinks.topic import FolderTopic, KafkaTopic, Topic
from tickbars.sources.streams import (
    KafkaSource,
    KinesisSource,
    rate_limited_folder_stream,
)
from tickbars.streaming.runner import DEFAULT_TRIGGER, RunSettings

Options = Callable[[ArgumentParser], Any]
Action = Callable[[SparkSession, Namespace], None]


class CommandRegistry:
    """Decorator that registers functions as subcommands, using their names and docstrings."""

    def __init__(self) -> None:
        self._options: dict[Action, tuple[Options, ...]] = {}

    def __call__(self, *options: Options) -> Callable[[Action], Action]:
        def register(action: Action) -> Action:
            self._options[action] = options
            return action

        return register

    def add_all_to(self, subparsers: Any) -> None:
        for action, options in self._options.items():
            name = action.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=action.__doc__, description=action.__doc__
            )
            parser.set_defaults(run=action)
            for add_options in options:
                add_options(parser)


def option(name: str, description: str, **kwargs: Any) -> Options:
    """Define a single option; ``kwargs`` are passed to ``add_argument``."""
    help_text = (
        f"{description} (default: %(default)s)"
        if kwargs.get("default")
        else description
    )
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def path(name: str, description: str) -> Options:
    """Define a required path option."""
    return option(f"--{name}", description, required=True, metavar="PATH")


def trigger_options(default_trigger: str = DEFAULT_TRIGGER) -> Options:
    """Define the checkpoint and trigger options used by ``build_run_settings``."""

    def add_options(parser: ArgumentParser) -> None:
        path("checkpoints", "where the job keeps its progress and state")(parser)
        option("--trigger", "time between batches", default=default_trigger)(parser)
        option("--once", "process what is waiting, then end", action="store_true")(
            parser
        )

    return add_options


SHOW_OPTION = option(
    "--show", "print at most so many rows of a table (default: all)", type=int
)


def build_run_settings(args: Namespace) -> RunSettings:
    return RunSettings(args.checkpoints, None if args.once else args.trigger)


def topic(parser: ArgumentParser) -> None:
    """Add the options used by ``read_topic_stream`` and ``build_topic_sink``."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    group.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet records in Kafka's place"
    )
    option("--topic", "Kafka topic", default="trades")(parser)
    _connector_option("--kafka-option")(parser)


def read_topic_stream(
    spark: SparkSession, args: Namespace, limit: int | None = None
) -> DataFrame:
    if args.topic_folder:
        return rate_limited_folder_stream(
            spark, args.topic_folder, TOPIC_RECORD_SCHEMA, limit
        )
    extra_options = dict(args.kafka_option)
    return KafkaSource(
        args.kafka, args.topic, extra_options=extra_options, fetch_limit=limit
    ).stream(spark)


def build_topic_sink(args: Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))


def shards(parser: ArgumentParser) -> None:
    """Add the options used by ``read_shard_stream``."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--region", help="region of the Kinesis stream")
    group.add_argument(
        "--shard-folder", metavar="PATH", help="Parquet records in Kinesis's place"
    )
    option("--stream", "Kinesis stream", default="trades")(parser)
    _connector_option("--kinesis-option")(parser)


def read_shard_stream(
    spark: SparkSession, args: Namespace, limit: int | None = None
) -> DataFrame:
    if args.shard_folder:
        return rate_limited_folder_stream(
            spark, args.shard_folder, SHARD_RECORD_SCHEMA, limit
        )
    extra_options = dict(args.kinesis_option)
    source = KinesisSource(
        args.stream, args.region, extra_options=extra_options, fetch_limit=limit
    )
    return source.stream(spark)


def products(parser: ArgumentParser) -> None:
    """Add the options used by ``watchlist``."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--products", nargs="+", metavar="ID", help="product ids, like ABC-USD"
    )
    group.add_argument(
        "--watchlist", metavar="PATH", help="a Parquet table of product ids"
    )


def watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.watchlist:
        return spark.read.schema(WATCHLIST_ENTRY_SCHEMA).parquet(args.watchlist)
    return spark.range(1).select(
        posexplode(lit(args.products)).alias(*WATCHLIST_ENTRY_SCHEMA.names)
    )


def _connector_option(name: str) -> Options:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    description = "an option for the connector; may be repeated"
    return option(
        name, description, type=pair, action="append", default=[], metavar="KEY=VALUE"
    )
