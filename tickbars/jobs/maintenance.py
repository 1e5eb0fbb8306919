"""Maintenance jobs for the archive and keyed store: compaction, backfill and repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, collect_set, count, struct, xxhash64

from tickbars.functions.times import utc_date
from tickbars.operators.bars import build_bars
from tickbars.operators.decoding import is_valid_trade
from tickbars.operators.reconciling import find_missing_or_stale_items
from tickbars.schemas import BAR_SCHEMA, BAR_KEY
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.keyed_table import KeyedTable
from tickbars.workspace import checkpoint, checkpoint_with_metrics


class ArchiveIntegrityError(RuntimeError):
    """Raised when a rewritten archive does not match the bars written to it."""


def compact_archive(bars: DataFrame, archive: BarArchive) -> None:
    """Deduplicate the bars and overwrite their date partitions in the archive.

    The partitions are then read back and must match the deduplicated bars' row count and checksum.
    """
    spark = bars.sparkSession
    fingerprint = struct(count("*"), bit_xor(xxhash64(*BAR_SCHEMA.names)))
    deduplicated, expected = checkpoint_with_metrics(
        bars.dropDuplicates(list(BAR_KEY)),
        dates=collect_set(utc_date("window_start")),
        fingerprint=fingerprint,
    )
    archive.replace_dates(deduplicated)
    (actual,) = archive.read(spark, expected["dates"]).agg(fingerprint).first()
    if tuple(actual) != tuple(expected["fingerprint"]):
        raise ArchiveIntegrityError(
            f"{archive.path} should hold {expected['fingerprint'][0]} bars for the dates written, "
            f"but holds {actual[0]} or has changed some"
        )


def backfill_archive(trades: DataFrame, archive: BarArchive) -> DataFrame:
    """Rebuild one-minute bars from trades, upsert them into the archive and return them.

    A rebuilt bar replaces the archived bar with the same symbol and minute. Existing archive data
    is neither read nor rewritten, and the job is idempotent.
    """
    rebuilt_bars = checkpoint(build_bars(trades.filter(is_valid_trade())))
    archive.upsert(rebuilt_bars)
    return rebuilt_bars


def repair_store(bars: DataFrame, store: KeyedTable) -> DataFrame:
    """Upsert and return the archived bars that are missing or stale in the store."""
    updates, metrics = checkpoint_with_metrics(
        find_missing_or_stale_items(bars, store.read(bars.sparkSession)),
        items=count("*"),
    )
    if metrics["items"]:
        store.upsert(updates)
    return updates
