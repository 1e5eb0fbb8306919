"""Upserts on plain Parquet: each write is a numbered revision, and the latest row per key wins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickbars.folders import Folder
from tickbars.schemas import BAR_ITEM_SCHEMA, BAR_KEY
from tickbars.sinks.revisions import (
    RevisionKind,
    Revision,
    RevisionLog,
    repartition_for_write,
    read_latest_rows,
    write_to_staging,
)

# Rewrite the snapshot once later revisions reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for a single writer and concurrent readers.

    Upserts are atomic and idempotent, and their cost depends on the incoming rows rather than the
    table size. The writer compacts older revisions whenever a read would otherwise scan more than
    ``max_folders`` folders.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    max_folders: int = 32

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys, fully replacing any existing row with the same key."""
        self._add(
            repartition_for_write(rows.select(*self.schema.names), self.keys), "changes"
        )
        self.fold_if_long(rows.sparkSession)

    def fold_if_long(self, spark: SparkSession) -> None:
        """Compact if reads exceed ``max_folders``, rewriting the snapshot only if stale enough."""
        log = RevisionLog(spark, self.path)
        if len(current := log.current()) <= self.max_folders:
            return
        base_bytes, *delta_bytes = (Folder(spark, rev.path).size for rev in current)
        if (
            current[0].kind == "snapshot"
            and sum(delta_bytes) < _COMPACTION_THRESHOLD * base_bytes
        ):
            self._merge(log, current[1:], "fold")
        else:
            self._merge(log, current, "snapshot")

    def upsert_batches(self, rows: DataFrame, batch_column: str) -> None:
        """Replay logged upserts in one pass, writing one revision per batch without compacting.

        Rows with the same batch and key must be exact duplicates.
        """
        spark = rows.sparkSession
        prefix = f"{batch_column}="
        deduplicated = rows.dropDuplicates([batch_column, *self.keys])
        repartitioned = repartition_for_write(deduplicated, self.keys, batch_column)
        staging_path = write_to_staging(
            repartitioned.select(batch_column, *self.schema.names),
            self.path,
            batch_column,
        )
        log = RevisionLog(spark, self.path)
        partition_dirs = Folder(spark, staging_path).names(prefix)
        batch_ids = sorted(int(name.removeprefix(prefix)) for name in partition_dirs)
        for number, batch_id in enumerate(batch_ids, log.next_number()):
            log.commit(f"{staging_path}/{prefix}{batch_id}", "changes", number)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with the given rows, which must have unique keys."""
        self._add(
            rows.select(*self.schema.names).sortWithinPartitions(*self.keys), "snapshot"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self._resolve(spark, RevisionLog(spark, self.path).current())

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact all upserts into a snapshot sorted by key and return the superseded folders.

        The snapshot reuses the revision number of its last upsert, so writes can run concurrently.
        Superseded folders may be expired once all reads started before the compaction have ended.
        """
        log = RevisionLog(spark, self.path)
        if (current := log.current()) and current[-1].kind != "snapshot":
            self._merge(log, current, "snapshot")
        return log.superseded()

    def _add(self, rows: DataFrame, kind: RevisionKind) -> None:
        log = RevisionLog(rows.sparkSession, self.path)
        log.commit(write_to_staging(rows, self.path), kind, log.next_number())

    def _merge(
        self, log: RevisionLog, revisions: Sequence[Revision], kind: RevisionKind
    ) -> None:
        rows = self._resolve(log.spark, revisions).orderBy(*self.keys)
        log.commit(write_to_staging(rows, self.path), kind, revisions[-1].number)

    def _resolve(self, spark: SparkSession, revisions: Sequence[Revision]) -> DataFrame:
        return read_latest_rows(spark, self.path, self.schema, self.keys, [revisions])


def bar_store(path: str) -> KeyedTable:
    """Return the dashboard's table of rounded bars, keyed by symbol and window start."""
    return KeyedTable(path, BAR_ITEM_SCHEMA, BAR_KEY)
