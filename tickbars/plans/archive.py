"""Maintenance queries for the archive of final bars. Jobs write to a copy of the source data."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs import maintenance
from tickbars.operators import history, reconciling
from tickbars.schemas import BAR_SCHEMA, BAR_KEY
from tickbars.sinks.archive import DATE_COLUMN, BarArchive
from tickbars.sinks.keyed_table import bar_store
from tickbars.sources.tables import read_table
from tickbars.workspace import new_folder_path


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_bars")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive by date, dropping duplicates from retried writes, and read it back."""
    archive = BarArchive(new_folder_path(spark, "compacted-archive"))
    maintenance.compact_archive(_read_bars(spark, data_dir), archive)
    return archive.read(spark).select(DATE_COLUMN, *BAR_SCHEMA.names)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars rebuilt from captured trades into the archive, and label each bar's origin."""
    existing = _read_bars(spark, data_dir)
    archive = BarArchive(new_folder_path(spark, "backfilled-archive"))
    archive.replace_dates(existing.dropDuplicates(list(BAR_KEY)))
    rebuilt = maintenance.backfill_archive(
        read_table(spark, data_dir, "captured_trades"), archive
    )
    return (
        archive.read(spark)
        .join(history.classify_upserts(existing, rebuilt), list(BAR_KEY), "left")
        .fillna("kept", ["origin"])
        .select(*BAR_SCHEMA.names, "origin")
    )


def archive_bar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation rule violation in the archived bars."""
    return history.find_rule_violations(_read_bars(spark, data_dir))


def archive_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that differ between the archive and the keyed store."""
    items = read_table(spark, data_dir, "stored_bars")
    return reconciling.diff_archive_and_store(_read_bars(spark, data_dir), items)


def store_repair_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the keyed store from the archive, and return the upserted items."""
    store = bar_store(new_folder_path(spark, "repaired-store"))
    store.load(read_table(spark, data_dir, "stored_bars"))
    return maintenance.repair_store(_read_bars(spark, data_dir), store)


def archive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived one-minute bars into five-minute, hourly and daily bars."""
    return history.roll_up(_read_bars(spark, data_dir), widths_minutes=(5, 60, 1440))


def archive_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing minutes in each symbol's bars by forward-filling the last price."""
    return history.fill_gaps(_read_bars(spark, data_dir))
