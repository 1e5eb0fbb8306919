"""Audit ledger for the bar job: one row per batch, reconciling every record the batch read."""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from tickbars.schemas import nullable_schema
from tickbars.sinks.batches import (
    Batch,
    append_batch,
    has_batch,
    last_batch,
    read_batch,
    read_batches,
)

# Sentinel earlier than any trade time, with headroom so that subtraction does not overflow.
UNSET_TIME_MS = -(2**62)


@dataclass(frozen=True)
class LedgerEntry:
    """Metrics for one batch. Times are epoch milliseconds.

    Summed over all batches so far, ``records`` minus ``quarantined``, ``resent``, ``late_trades``
    and ``trades_archived`` equals the latest entry's ``trades_open``. Every window that ends at or
    before ``closed_until_ms`` is final.
    """

    records: int = 0
    quarantined: int = 0
    resent: int = 0
    late_trades: int = 0
    items_written: int = 0
    bars_archived: int = 0
    trades_archived: int = 0
    trades_open: int = 0
    newest_trade_ms: int = UNSET_TIME_MS
    closed_until_ms: int = UNSET_TIME_MS
    first_arrival_ms: int | None = None
    started_ms: int | None = None
    stored_ms: int | None = None


_ENTRY_SCHEMA = nullable_schema(
    **{field.name: LongType() for field in fields(LedgerEntry)}
)


@dataclass(frozen=True)
class Ledger:
    """Stores batch entries and the closing entries written after the last batch of a backlog.

    A batch writes its entry last, so the entry also serves as its commit marker.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all entries with their ``run`` and ``batch_id``."""
        batches_df = read_batches(spark, self._batches_path, _ENTRY_SCHEMA)
        return batches_df.union(read_batches(spark, self._closings_path, _ENTRY_SCHEMA))

    def has(self, spark: SparkSession, batch: Batch) -> bool:
        return has_batch(spark, self._batches_path, batch)

    def last_batch(self, spark: SparkSession) -> Batch:
        """Return the last committed batch, or a sentinel with batch ID -1 if there is none."""
        return last_batch(spark, self._batches_path) or Batch("", -1)

    def after(self, spark: SparkSession, batch: Batch) -> LedgerEntry:
        """Return the job's state after the batch, using its closing entry if one exists."""
        if batch.batch_id < 0:
            return LedgerEntry()
        has_closing = has_batch(spark, self._closings_path, batch)
        table_path = self._closings_path if has_closing else self._batches_path
        return LedgerEntry(*read_batch(spark, table_path, _ENTRY_SCHEMA, batch).first())

    def add(self, spark: SparkSession, batch: Batch, entry: LedgerEntry) -> None:
        append_batch(_entry_to_dataframe(spark, entry), self._batches_path, batch)

    def add_closing(
        self, spark: SparkSession, batch: Batch, entry: LedgerEntry
    ) -> None:
        append_batch(_entry_to_dataframe(spark, entry), self._closings_path, batch)

    @property
    def _batches_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def _closings_path(self) -> str:
        return f"{self.path}/closings"


def _entry_to_dataframe(spark: SparkSession, entry: LedgerEntry) -> DataFrame:
    columns = [
        lit(value).cast("long").alias(name) for name, value in asdict(entry).items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)
