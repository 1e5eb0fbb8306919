"""Exchange feed jobs: publish trades, capture them to files, or aggregate them directly to bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickbars.folders import Folder
from tickbars.operators import feed
from tickbars.operators.bars import DEFAULT_LATENESS_SECONDS, build_bars, with_watermark
from tickbars.operators.decoding import trade_to_json
from tickbars.sinks.batches import Batch, append_batch
from tickbars.sinks.capture_files import append_captured_trades
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.sinks.topic import Topic, to_keyed_records
from tickbars.streaming.runner import BatchHandler, Output
from tickbars.workspace import persisted

_RECEIPT_ORDER = ("received_at", "message_id")


@dataclass(frozen=True)
class FeedLog:
    """The folder where a feed job stores control messages and rejected messages."""

    path: str

    @property
    def control_path(self) -> str:
        return f"{self.path}/control"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    def output(
        self, name: str, normalised: DataFrame, handler: BatchHandler | None = None
    ) -> Output:
        """Log each batch of normalised messages and pass it to ``handler``, parsing it only once."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            with persisted(batch_df):
                append_batch(feed.control_messages(batch_df), self.control_path, batch)
                append_batch(
                    feed.rejected_messages(batch_df), self.quarantine_path, batch
                )
                if handler:
                    handler(batch_df, batch)

        text_to_log = when(feed.is_rejected_or_control(), col("message_text"))
        return Output.on_batches(
            name, normalised.withColumn("message_text", text_to_log), process_batch
        )


def feed_to_topic(
    messages: DataFrame, watchlist: DataFrame, topic: Topic, feed_log: FeedLog
) -> list[Output]:
    """Publish trades for watchlist products as JSON keyed by symbol, in the order received."""

    def publish(normalised: DataFrame, batch: Batch) -> None:
        trades = feed.accepted_trades(normalised, watchlist)
        topic.publish(to_keyed_records(trades, trade_to_json(), _RECEIPT_ORDER), batch)

    return [feed_log.output("publish", feed.normalise_messages(messages), publish)]


def feed_to_capture(
    messages: DataFrame, capture_path: str, feed_log: FeedLog
) -> list[Output]:
    """Append every trade and its receive time to JSON Lines files, each sorted by that time."""

    def capture(normalised: DataFrame, batch: Batch) -> None:
        trades = feed.accepted_trades(normalised).sortWithinPartitions(*_RECEIPT_ORDER)
        append_captured_trades(trades, capture_path, batch)

    # Create the folder up front so that readers can start before the first trade arrives.
    Folder(messages.sparkSession, capture_path).create()
    return [feed_log.output("capture", feed.normalise_messages(messages), capture)]


def feed_to_bars(
    messages: DataFrame,
    bar_table: KeyedTable,
    feed_log: FeedLog,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> list[Output]:
    """Upsert unrounded one-minute bars into a keyed table, without a message broker."""
    normalised = feed.normalise_messages(messages)
    trades = with_watermark(feed.accepted_trades(normalised), lateness_seconds)
    return [
        Output.upserting("bars", build_bars(trades), bar_table),
        feed_log.output("log", normalised.filter(feed.is_rejected_or_control())),
    ]
