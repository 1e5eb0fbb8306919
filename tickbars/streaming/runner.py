"""Run the queries of a streaming job together, stopping all of them if one fails."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickbars.folders import Folder
from tickbars.session import default_settings
from tickbars.sinks.batches import Batch
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.workspace import persisted, unique_name

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "1 minute"

BatchHandler = Callable[[DataFrame, Batch], None]

# A query copies the session config at startup, so jobs must start one at a time.
_START_LOCK = threading.Lock()
_POLL_SECONDS = 1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    # Keep state off-heap and on disk, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, every trade of a symbol would be shuffled to the task that owns its sessions.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class RunSettings:
    """Checkpoint location and trigger interval for a job.

    Without a ``trigger``, the job processes all available data and stops. A later run with the
    same checkpoints resumes from there, including in-progress aggregations.
    """

    checkpoints: str
    trigger: str | None = DEFAULT_TRIGGER


@dataclass(frozen=True)
class Output:
    """One streaming query of a job.

    ``writer`` receives the run name, which is generated when the query first starts and stays the
    same for the lifetime of its checkpoint.
    """

    name: str
    writer: Callable[[str], DataStreamWriter]

    @classmethod
    def appending(cls, name: str, stream_df: DataFrame, path: str) -> "Output":
        """Append each finalized row exactly once to a Parquet table."""

        def build_writer(run_name: str) -> DataStreamWriter:
            # Spark would treat a new checkpoint's batches as already committed and skip them.
            _claim_table(stream_df.sparkSession, path, run_name)
            return stream_df.writeStream.format("parquet").options(path=path)

        return cls(name, build_writer)

    @classmethod
    def upserting(cls, name: str, stream_df: DataFrame, table: KeyedTable) -> "Output":
        """Upsert the rows updated by each batch."""
        return cls.on_changes(
            name, stream_df, lambda updates_df, batch: table.upsert(updates_df)
        )

    @classmethod
    def on_changes(
        cls, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> "Output":
        """Call ``handler`` with the aggregate rows updated by each batch, if there are any."""

        def handle_if_nonempty(updates_df: DataFrame, batch: Batch) -> None:
            with persisted(updates_df):
                # count() evaluates every partition, which is required for each to commit its state.
                if count := updates_df.count():
                    handler(updates_df, batch)
                    log.info(
                        "%s, batch %d: %d rows changed", name, batch.batch_id, count
                    )

        return cls.on_batches(name, stream_df, handle_if_nonempty, mode="update")

    @classmethod
    def on_batches(
        cls,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        owns: str | None = None,
    ) -> "Output":
        """Call ``handler`` for each batch. It must be idempotent, as batches can be retried.

        ``owns`` is the path of a table to claim exclusively. Queries using any other checkpoint
        are rejected because they would lack the matching state.
        """

        def build_writer(run_name: str) -> DataStreamWriter:
            if owns:
                _claim_table(stream_df.sparkSession, owns, run_name)
            return stream_df.writeStream.outputMode(mode).foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, Batch(run_name, batch_id))
            )

        return cls(name, build_writer)


@dataclass(frozen=True)
class BatchReport:
    """Progress metrics for one batch of one output.

    ``late_drops`` counts the rows that stateful operators dropped as late. For an aggregation
    these are partial aggregates, so late trades in the same bar and batch count as one.
    """

    output: str
    batch_id: int
    input_rows: int
    late_drops: int
    released_state_rows: int

    @classmethod
    def of(cls, output_name: str, progress: StreamingQueryProgress) -> "BatchReport":
        return cls(
            output_name,
            progress.batchId,
            progress.numInputRows,
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
            sum(operator.numRowsRemoved for operator in progress.stateOperators),
        )


class RunningJob:
    """Tracks a job's started queries, logging each batch report and passing it to ``on_report``."""

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self.on_report: Callable[[BatchReport], None] = lambda report: None
        self._last_reported: dict[str, int] = {}

    def wait(self) -> None:
        """Block until all queries terminate, or raise as soon as one fails."""
        while True:
            active_queries = [
                query for query in self.queries.values() if query.isActive
            ]
            self._inspect()
            if not active_queries:
                return
            active_queries[0].awaitTermination(_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until every query has processed all currently available data."""
        for query in self.queries.values():
            # Call twice: the first call may return based on a source poll that started before it.
            query.processAllAvailable()
            query.processAllAvailable()
        self._inspect()

    def _inspect(self) -> None:
        for name, query in self.queries.items():
            if error := query.exception():
                raise error
            if self._is_news(name, query.lastProgress):
                for progress in query.recentProgress:
                    if self._is_news(name, progress):
                        self._report(BatchReport.of(name, progress))

    def _is_news(self, name: str, progress: StreamingQueryProgress | None) -> bool:
        """Return whether ``progress`` is for an unreported batch, ignoring idle query updates."""
        batch_executed = progress is not None and "addBatch" in progress.durationMs
        return batch_executed and progress.batchId > self._last_reported.get(name, -1)

    def _report(self, report: BatchReport) -> None:
        self._last_reported[report.output] = report.batch_id
        self.on_report(report)
        log.log(
            logging.WARNING if report.late_drops else logging.INFO,
            "%(output)s, batch %(batch_id)d: %(input_rows)d rows read, "
            "%(late_drops)d late drops, %(released_state_rows)d rows of state released",
            vars(report),
        )


@contextmanager
def running(
    spark: SparkSession, outputs: Sequence[Output], settings: RunSettings
) -> Iterator[RunningJob]:
    """Start each output with its own checkpoint, and stop them all on context exit."""
    job = RunningJob()
    trigger = (
        {"processingTime": settings.trigger}
        if settings.trigger
        else {"availableNow": True}
    )
    try:
        with _START_LOCK, default_settings(spark, _STATE_SETTINGS):
            for output in outputs:
                checkpoint_dir = f"{settings.checkpoints}/{output.name}"
                run_name = _get_or_set_owner(
                    Folder(spark, f"{checkpoint_dir}/run"), unique_name()
                )
                writer = output.writer(run_name).trigger(**trigger)
                job.queries[output.name] = writer.start(
                    checkpointLocation=checkpoint_dir
                )
        yield job
    finally:
        for query in job.queries.values():
            query.stop()


def run(
    spark: SparkSession, outputs: Sequence[Output], settings: RunSettings
) -> list[BatchReport]:
    """Run a job until it terminates or fails. Without a trigger, return all its batch reports."""
    reports: list[BatchReport] = []
    with running(spark, outputs, settings) as job:
        if settings.trigger is None:
            job.on_report = reports.append
        job.wait()
    return reports


def _claim_table(spark: SparkSession, path: str, run_name: str) -> None:
    if _get_or_set_owner(Folder(spark, f"{path}/_run"), run_name) != run_name:
        raise ValueError(
            f"{path} belongs to another checkpoint; use that or a new table"
        )


def _get_or_set_owner(folder: Folder, run_name: str) -> str:
    """Return the owner recorded in the folder, first writing a ``run_name`` marker if empty."""
    if not folder.names():
        folder.mark(run_name)
    return folder.names()[0]
