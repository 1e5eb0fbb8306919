"""Validate and clean trades, quarantining rejects so that every record is accounted for."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tickbars.operators.bars import DEFAULT_WIDTH_SECONDS, build_bars
from tickbars.operators.decoding import is_valid_trade, validate_records
from tickbars.operators.duplicates import first_copies, get_dropped_duplicates
from tickbars.operators.outliers import is_outlier, join_fences, price_fences
from tickbars.schemas import CAPTURED_TRADE_SCHEMA, TRADE_SCHEMA
from tickbars.session import run_concurrently
from tickbars.workspace import materialized, persisted, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The saved trade and quarantine tables for a batch, with rejection counts by reason."""

    trades: DataFrame
    quarantine: DataFrame
    rejected: dict[str, int]


def validate(
    records: DataFrame, trades_path: str, quarantine_path: str
) -> ValidationResult:
    """Save valid topic or shard records as typed trades; quarantine the rest raw with a reason."""
    is_valid = isnull("reason")
    validated = (
        validate_records(records)
        .select(*records.columns, *TRADE_SCHEMA.names, "reason")
        .withColumn("payload", when(~is_valid, col("payload")))
    )
    with persisted(validated):
        trades = save_table(
            validated.filter(is_valid).drop("payload", "reason"), trades_path
        )
        quarantine = save_table(
            validated.filter(~is_valid).drop(*TRADE_SCHEMA.names), quarantine_path
        )
    rejection_counts = dict(quarantine.groupBy("reason").count().collect())
    log.info("rejected records by reason: %s", rejection_counts)
    return ValidationResult(trades, quarantine, rejection_counts)


def build_clean_bars(
    trades: DataFrame,
    bars_path: str,
    quarantine_path: str,
    width_seconds: int = DEFAULT_WIDTH_SECONDS,
) -> DataFrame:
    """Build and save bars from complete, deduplicated captured trades, excluding outliers.

    All other rows are quarantined as ``incomplete``, ``duplicate`` or ``outlier``. The quarantine's
    ``copies`` and the bars' ``trade_count`` sum to the input row count.
    """
    spark = trades.sparkSession
    is_complete = is_valid_trade() & isnotnull("trade_id")
    complete_trades = trades.filter(is_complete)
    with materialized(first_copies(complete_trades), "first-copies") as deduplicated:
        with_fences, duplicates = run_concurrently(
            spark,
            lambda: join_fences(deduplicated, price_fences(deduplicated)),
            lambda: get_dropped_duplicates(complete_trades, deduplicated),
        )
        rejected = (
            _to_quarantine_rows(
                trades.filter(~is_complete.eqNullSafe(True)), "incomplete", lit(1)
            )
            .union(_to_quarantine_rows(duplicates, "duplicate", col("copies")))
            .union(
                _to_quarantine_rows(with_fences.filter(is_outlier()), "outlier", lit(1))
            )
        )
        bars, _ = run_concurrently(
            spark,
            lambda: save_table(
                build_bars(with_fences.filter(~is_outlier()), width_seconds), bars_path
            ),
            lambda: save_table(rejected, quarantine_path),
        )
    return bars


def _to_quarantine_rows(trades: DataFrame, reason: str, copies: Column) -> DataFrame:
    quarantine_columns = copies.alias("copies"), lit(reason).alias("reason")
    return trades.select(*CAPTURED_TRADE_SCHEMA.names, *quarantine_columns)
