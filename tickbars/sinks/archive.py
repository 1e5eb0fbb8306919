"""Parquet archive of finalised bars, partitioned by UTC date."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tickbars.folders import Folder
from tickbars.functions.times import utc_date
from tickbars.schemas import BAR_SCHEMA, BAR_KEY, nullable_schema
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.sinks.revisions import (
    RevisionKind,
    Revision,
    RevisionLog,
    repartition_for_write,
    read_latest_rows,
    write_to_staging,
)

DATE_COLUMN = "bar_date"

_DATED_BAR_SCHEMA = StructType([*BAR_SCHEMA, *nullable_schema(bar_date=DateType())])
_DATE_PREFIX = f"{DATE_COLUMN}="


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Select the bar columns and add the archive's date partition column."""
    return bars.select(*BAR_SCHEMA.names, utc_date("window_start").alias(DATE_COLUMN))


@dataclass(frozen=True)
class BarArchive:
    """Archive with a revision log per date partition, shared by streaming, backfill and compaction.

    Writes never modify or delete files, so an interrupted write leaves every partition readable.
    """

    path: str

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read bars with their ``bar_date``, pruning partitions to ``dates`` if given."""
        return self._resolve(spark, self._current(spark, dates))

    def upsert(self, bars: DataFrame) -> None:
        """Upsert bars idempotently. Input keys must be unique."""
        for partition in self._commit(
            repartition_for_write(with_bar_date(bars), BAR_KEY, DATE_COLUMN), "changes"
        ):
            KeyedTable(f"{self.path}/{partition}", BAR_SCHEMA, BAR_KEY).fold_if_long(
                bars.sparkSession
            )

    def replace_dates(self, bars: DataFrame) -> None:
        """Overwrite the date partitions present in ``bars``, which may derive from this archive."""
        self._commit(with_bar_date(bars).orderBy(DATE_COLUMN, *BAR_KEY), "snapshot")

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact the changed partitions and return the paths of superseded revisions.

        Safe to run while the stream is writing. Superseded revisions may be expired once all
        reads that started before compaction have finished.
        """
        logs = self._current(spark)
        changed_logs = {
            partition: log
            for partition, log in logs.items()
            if log and log[-1].kind != "snapshot"
        }
        if changed_logs:
            bars = self._resolve(spark, changed_logs).orderBy(DATE_COLUMN, *BAR_KEY)
            self._commit(
                bars,
                "snapshot",
                {partition: log[-1].number for partition, log in changed_logs.items()},
            )
        return [
            path
            for partition in logs
            for path in self._log(spark, partition).superseded()
        ]

    def _commit(
        self,
        bars: DataFrame,
        kind: RevisionKind,
        revision_numbers: dict[str, int] | None = None,
    ) -> list[str]:
        """Stage all partitions in one pass, commit each to its own log and return their names."""
        staging_path = write_to_staging(bars, self.path, DATE_COLUMN)
        partitions = Folder(bars.sparkSession, staging_path).names(_DATE_PREFIX)
        for partition in partitions:
            log = self._log(bars.sparkSession, partition)
            log.commit(
                f"{staging_path}/{partition}",
                kind,
                revision_numbers[partition] if revision_numbers else log.next_number(),
            )
        return partitions

    def _current(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> dict[str, list[Revision]]:
        if dates is None:
            partitions = Folder(spark, self.path).names(_DATE_PREFIX)
        else:
            partitions = [f"{_DATE_PREFIX}{bar_date.isoformat()}" for bar_date in dates]
        return {
            partition: self._log(spark, partition).current() for partition in partitions
        }

    def _log(self, spark: SparkSession, partition: str) -> RevisionLog:
        return RevisionLog(spark, f"{self.path}/{partition}")

    def _resolve(
        self, spark: SparkSession, logs: dict[str, list[Revision]]
    ) -> DataFrame:
        keys = [*BAR_KEY, DATE_COLUMN]
        return read_latest_rows(
            spark, self.path, _DATED_BAR_SCHEMA, keys, list(logs.values())
        )
