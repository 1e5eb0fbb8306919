"""The main job: aggregate streamed records into an archive of final bars and a store of live bars.

The job is a single streaming query. Each batch is read and parsed once, pre-aggregated with a hash
aggregate, and merged with the previous batch's open bars. The merged bars are saved, and the
archive, store and ledger all derive from that table, so they handle late trades consistently.
"""

import logging
import math
import time
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from tickbars.functions.times import MINUTE, add_seconds, floor_time
from tickbars.operators.bars import (
    DEFAULT_LATENESS_SECONDS,
    DEFAULT_WIDTH_SECONDS,
    PARTIAL_BAR_SCHEMA,
    bar_metric_columns,
    pre_aggregate_trades,
    partial_bar_merge_aggs,
    to_store_items,
)
from tickbars.operators.decoding import validate_records
from tickbars.schemas import BAR_SCHEMA, TRADE_SCHEMA, nullable_schema
from tickbars.session import run_concurrently
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.batches import Batch, append_batch, read_batch, read_batches
from tickbars.sinks.dynamo import DynamoStore
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.streaming import latency
from tickbars.streaming.console import show_changed_bars
from tickbars.streaming.ledger import Ledger, LedgerEntry
from tickbars.streaming.resends import TradeDeduplicator
from tickbars.streaming.runner import Output, RunSettings, run
from tickbars.workspace import persisted

log = logging.getLogger(__name__)

# Bar state after a batch. ``added`` counts the trades contributed by that batch. A ``late`` row
# aggregates trades that arrived for a closed window and is never published.
_MERGED_BAR_SCHEMA = StructType(
    [*PARTIAL_BAR_SCHEMA, *nullable_schema(added=LongType(), late=BooleanType())]
)
# Sources round the limit down per partition, so a batch this close to it was probably rate-limited.
_FULL_FETCH_RATIO = 0.9


def archive_output(bars: DataFrame, archive: BarArchive) -> Output:
    """Archive each bar of a watermarked stream once the watermark passes its window end."""
    return Output.on_batches(
        "archive",
        bars,
        lambda final_bars, batch: archive.upsert(final_bars),
        owns=archive.path,
    )


@dataclass(frozen=True)
class BarJob:
    """A streaming bar aggregation and its sinks. Sinks that are not configured are skipped.

    Each batch closes, across all symbols, every window that ends at least ``lateness_seconds``
    before the latest trade seen. A closed window's bars are written to ``archive``, and trades that
    arrive for it in later batches are dropped and counted. While a window is open, each update is
    rounded and upserted into ``store``, and printed if ``show_bars`` is set.

    The ``intake`` folder holds the quarantine, the ledger and the open bars, so keep it with the
    checkpoint. ``drop_resends`` deduplicates on symbol and trade ID. ``max_lead_seconds``
    quarantines trades timestamped that far after their arrival, since a single one would close all
    windows up to its timestamp. ``fetch_limit`` is the source's per-batch limit, if any: a batch
    that reaches it does not advance the watermark, so deferred records do not become late.
    """

    intake: str
    archive: BarArchive | None = None
    store: KeyedTable | DynamoStore | None = None
    show_bars: bool = False
    most_shown: int | None = None
    width_seconds: int = DEFAULT_WIDTH_SECONDS
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS
    drop_resends: bool = False
    max_lead_seconds: int | None = None
    fetch_limit: int | None = None
    measure_latency: bool = False

    @property
    def quarantine_path(self) -> str:
        return f"{self.intake}/quarantine"

    @property
    def ledger(self) -> Ledger:
        return Ledger(f"{self.intake}/ledger")

    def outputs(self, records: DataFrame) -> list[Output]:
        """Build the job's outputs for a stream of topic or shard records."""
        rejected = when(isnotnull("reason"), struct(*records.columns, "reason"))
        parsed = validate_records(records, self.max_lead_seconds).select(
            *TRADE_SCHEMA.names, "arrived_at", rejected.alias("rejected")
        )
        archive_path = self.archive.path if self.archive else None
        return [Output.on_batches("bars", parsed, self._process, owns=archive_path)]

    def catch_up(self, records: DataFrame, checkpoint_dir: str) -> None:
        """Process the backlog in source-sized batches, advancing the watermark only at the end.

        If interrupted, call it again to resume.
        """
        spark = records.sparkSession
        backfill_job = replace(self, fetch_limit=0)
        run(
            spark,
            backfill_job.outputs(records),
            RunSettings(checkpoint_dir, trigger=None),
        )
        batch = self.ledger.last_batch(spark)
        prev_entry = self.ledger.after(spark, batch)
        bars = self._open_bars(spark, batch, prev_entry)
        entry = self._tally(bars, prev_entry, prev_entry.newest_trade_ms, closes=True)
        if entry.closed_until_ms > prev_entry.closed_until_ms:
            self._publish(bars, batch, entry)
            self.ledger.add_closing(spark, batch, entry)

    def late_trades(self, spark: SparkSession) -> DataFrame:
        """Count the dropped late trades per batch and window."""
        return (
            read_batches(spark, self._merged_path, _MERGED_BAR_SCHEMA)
            .filter("late")
            .groupBy("run", "batch_id", col("event_time").alias("window_start"))
            .agg(F.sum("added").alias("late_trades"))
        )

    def latency_summary(self, spark: SparkSession) -> DataFrame:
        """Return throughput and latency for the batches that ran with ``measure_latency``."""
        return latency.latency_summary(self.ledger.read(spark), self._arrivals_path)

    def merge(
        self, trades: DataFrame, open_bars: DataFrame, watermark_ms: int
    ) -> DataFrame:
        """Merge a batch of trades into the open bars. Only partial aggregates are ever sorted."""
        return (
            pre_aggregate_trades(trades, math.gcd(self.width_seconds, MINUTE))
            .withColumn("event_time", floor_time("event_time", self.width_seconds))
            .withColumn("added", col("trade_count"))
            .unionByName(open_bars.drop("late"))
            .groupBy("symbol", "event_time")
            .agg(*partial_bar_merge_aggs(), F.sum("added").alias("added"))
            .withColumn("late", self._ends_by(watermark_ms))
        )

    def _process(self, parsed: DataFrame, batch: Batch) -> None:
        spark, started_ms = parsed.sparkSession, _now_ms()
        if self.ledger.has(spark, batch):
            return
        prev_entry = self.ledger.after(spark, batch.previous)
        counts = self._take_in(parsed, batch, prev_entry)

        bars = read_batch(spark, self._merged_path, _MERGED_BAR_SCHEMA, batch)
        is_rate_limited = (
            self.fetch_limit is not None
            and counts.records >= _FULL_FETCH_RATIO * self.fetch_limit
        )
        entry = self._tally(
            bars, prev_entry, counts.newest_trade_ms, closes=not is_rate_limited
        )
        self._publish(bars, batch, entry)

        merged_count = (
            entry.late_trades
            + entry.trades_archived
            + entry.trades_open
            - prev_entry.trades_open
        )
        duplicate_count = (
            counts.records - counts.quarantined - merged_count
            if self.drop_resends
            else 0
        )
        timestamps = {"started_ms": started_ms, "stored_ms": _now_ms()}
        entry = replace(entry, resent=duplicate_count, **counts.asDict(), **timestamps)
        self.ledger.add(spark, batch, entry)
        log.log(
            logging.WARNING if entry.late_trades else logging.INFO,
            "batch %(batch_id)d: %(records)d records, %(quarantined)d quarantined, %(late_trades)d "
            "late; %(items_written)d items written, %(bars_archived)d bars archived",
            asdict(entry) | asdict(batch),
        )

    def _take_in(self, parsed: DataFrame, batch: Batch, prev_entry: LedgerEntry) -> Row:
        """Write the batch's quarantined records and merged bars, and return its input metrics."""
        spark = parsed.sparkSession
        valid = parsed.filter(isnull("rejected"))

        def write_merged_bars() -> None:
            trades = valid
            if self.drop_resends:
                # Look back one extra window to catch duplicates whose timestamp moved to the next.
                dedup_cutoff_ms = prev_entry.closed_until_ms - 2000 * self.width_seconds
                trades = TradeDeduplicator(f"{self.intake}/trades").first_copies(
                    trades, batch, dedup_cutoff_ms
                )
            open_bars = self._open_bars(spark, batch.previous, prev_entry)
            merged = self.merge(trades, open_bars, prev_entry.closed_until_ms)
            append_batch(merged, self._merged_path, batch)

        def write_quarantine_and_arrivals() -> None:
            if counts.quarantined:
                invalid = parsed.filter(isnotnull("rejected")).select("rejected.*")
                append_batch(invalid.hint("rebalance"), self.quarantine_path, batch)
            if self.measure_latency:
                latency.write_arrival_counts(valid, self._arrivals_path, batch)

        max_trade_time = F.max(when(isnull("rejected"), col("trade_time")))
        with persisted(parsed):
            counts = parsed.agg(
                count("*").alias("records"),
                count("rejected").alias("quarantined"),
                unix_millis(F.min("arrived_at")).alias("first_arrival_ms"),
                greatest(max_trade_time, lit(prev_entry.newest_trade_ms)).alias(
                    "newest_trade_ms"
                ),
            ).first()
            run_concurrently(spark, write_merged_bars, write_quarantine_and_arrivals)
        return counts

    def _tally(
        self,
        bars: DataFrame,
        prev_entry: LedgerEntry,
        latest_trade_ms: int,
        closes: bool,
    ) -> LedgerEntry:
        """Advance the watermark if ``closes`` is set and compute metrics for the merged bars."""
        watermark_ms = prev_entry.closed_until_ms
        if closes:
            watermark_ms = max(
                watermark_ms, latest_trade_ms - 1000 * self.lateness_seconds
            )
        is_late = col("late")
        is_closed = self._ends_by(watermark_ms)

        def count_trades_if(condition: Column) -> Column:
            return zeroifnull(F.sum(when(condition, col("trade_count"))))

        metrics = bars.agg(
            count_trades_if(is_late).alias("late_trades"),
            count_if(_is_changed()).alias("items_written"),
            count_if(~is_late & is_closed).alias("bars_archived"),
            count_trades_if(~is_late & is_closed).alias("trades_archived"),
            count_trades_if(~is_closed).alias("trades_open"),
        ).first()
        return LedgerEntry(
            newest_trade_ms=latest_trade_ms,
            closed_until_ms=watermark_ms,
            **metrics.asDict(),
        )

    def _publish(self, bars: DataFrame, batch: Batch, entry: LedgerEntry) -> None:
        final_bars = bars.filter(~col("late") & self._ends_by(entry.closed_until_ms))
        changed_bars = self._as_bars(bars.filter(_is_changed()))
        actions = []
        if self.archive and entry.bars_archived:
            actions.append(lambda: self.archive.upsert(self._as_bars(final_bars)))
        if self.store and entry.items_written:
            actions.append(lambda: self.store.upsert(to_store_items(changed_bars)))
        if self.show_bars and entry.items_written:
            actions.append(
                lambda: show_changed_bars(changed_bars, batch, self.most_shown)
            )
        if actions:
            run_concurrently(bars.sparkSession, *actions)

    def _open_bars(
        self, spark: SparkSession, batch: Batch, entry: LedgerEntry
    ) -> DataFrame:
        bars = read_batch(spark, self._merged_path, _MERGED_BAR_SCHEMA, batch)
        open_bars = bars.filter(~self._ends_by(entry.closed_until_ms))
        return open_bars.withColumn("added", lit(0).cast("long"))

    def _as_bars(self, merged: DataFrame) -> DataFrame:
        window_end = add_seconds("event_time", self.width_seconds)
        return merged.select(
            "symbol", "event_time", window_end, *bar_metric_columns()
        ).toDF(*BAR_SCHEMA.names)

    def _ends_by(self, watermark_ms: int) -> Column:
        return unix_millis("event_time") <= watermark_ms - 1000 * self.width_seconds

    @property
    def _merged_path(self) -> str:
        return f"{self.intake}/bars"

    @property
    def _arrivals_path(self) -> str:
        return f"{self.intake}/arrivals"


def _is_changed() -> Column:
    return ~col("late") & (col("added") > 0)


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
