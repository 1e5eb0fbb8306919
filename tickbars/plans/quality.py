"""Data quality plans for captured trades: profiling, duplicates, outliers, gaps and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs.profile import profile_capture
from tickbars.jobs.sketch_tables import add_id_sketches, add_size_sketches
from tickbars.models import trade_anomalies
from tickbars.operators import (
    census,
    duplicates,
    gaps,
    outliers,
    profiling,
    sketches,
    trimming,
)
from tickbars.plans.sandbox import Sandbox
from tickbars.sinks.capture_files import restore_capture_files
from tickbars.sources.tables import read_table
from tickbars.workspace import new_folder_path, save_table


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captured_trades")


def capture_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile capture files end to end and return the one-row summary."""
    sandbox = Sandbox(spark, "capture-profile")
    restore_capture_files(
        read_table(spark, data_dir, "capture_lines"), sandbox / "capture"
    )
    return profile_capture(spark, sandbox / "capture", sandbox / "profile").summary


def capture_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types observed in the capture files."""
    return census.profile_json_fields(read_table(spark, data_dir, "capture_lines"))


def capture_field_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per field in the capture files, including fields outside the trade schema."""
    return census.count_field_nulls(read_table(spark, data_dir, "capture_lines"))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, symbol count and time range of a capture."""
    return profiling.summarise_trades(_read_trades(spark, data_dir))


def profile_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the per-symbol statistics of a capture and read them back."""
    stats = profiling.symbol_stats(_read_trades(spark, data_dir))
    return save_table(stats, new_folder_path(spark, "symbol-stats"))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate rate and conflicting duplicates per symbol."""
    return duplicates.duplicate_report(_read_trades(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and completeness for every field of a capture."""
    return profiling.null_report(_read_trades(spark, data_dir))


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades, keeping the first captured record, then save and read them back."""
    unique_trades = duplicates.first_copies(_read_trades(spark, data_dir))
    return save_table(unique_trades, new_folder_path(spark, "unique-trades"))


def price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per symbol in a single pass, with at most 1% rank error."""
    return outliers.approximate_quartiles(_read_trades(spark, data_dir))


def price_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price outlier bounds per symbol and count the trades outside them."""
    return outliers.with_total_outliers(
        outliers.count_outliers(_read_trades(spark, data_dir))
    )


def hourly_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced outside the outlier bounds for their symbol and hour."""
    return outliers.find_hourly_outliers(_read_trades(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price range after iteratively removing outliers until none remain."""
    return trimming.stable_price_ranges(_read_trades(spark, data_dir))


def capture_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and tail lag between trade time and capture time."""
    return profiling.capture_lag(_read_trades(spark, data_dir))


def quality_score_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol on completeness, uniqueness and outlier rate."""
    return profiling.quality_scores(_read_trades(spark, data_dir))


def quality_score_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall quality score with both assumed and measured completeness."""
    return profiling.quality_scores(_read_trades(spark, data_dir), by_symbol=False)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact percentiles of price and quantity per symbol."""
    return profiling.value_distribution(_read_trades(spark, data_dir))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade ID ranges missing from a capture so they can be backfilled."""
    return gaps.trade_id_gaps(_read_trades(spark, data_dir))


def unique_trades_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and all-time distinct trade counts per symbol from saved daily sketches."""
    path = new_folder_path(spark, "id-sketches")
    id_sketches = add_id_sketches(_read_trades(spark, data_dir), path, load="capture")
    return sketches.estimate_unique_trades(id_sketches)


def trade_size_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size percentiles per symbol from saved hourly sketches."""
    path = new_folder_path(spark, "size-sketches")
    size_sketches = add_size_sketches(
        _read_trades(spark, data_dir), path, load="capture"
    )
    return sketches.estimate_size_percentiles(size_sketches)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-symbol baselines for price change, size and lag, and score trades against them."""
    features = trade_anomalies.add_anomaly_features(_read_trades(spark, data_dir))
    model = save_table(
        trade_anomalies.fit_baseline_model(features),
        new_folder_path(spark, "anomaly-model"),
    )
    return trade_anomalies.score_trades(features, model)
