"""Profile the volume and data quality of captured trades."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide

from tickbars.operators import profiling
from tickbars.operators.census import count_field_nulls
from tickbars.operators.decoding import parse_captured_trades
from tickbars.operators.duplicates import count_distinct_trade_ids
from tickbars.operators.outliers import count_outliers
from tickbars.printing import print_rows
from tickbars.session import run_concurrently
from tickbars.sources.capture_files import read_capture_lines
from tickbars.workspace import checkpoint, materialized, save_table

_LAG_METRICS = ("avg_lag_ms", *profiling.LAG_PERCENTILES)


@dataclass(frozen=True)
class CaptureProfile:
    """The output tables of a profiling run."""

    summary: DataFrame
    symbol_stats: DataFrame
    fences: DataFrame
    nulls: DataFrame
    found_fields: DataFrame | None = None

    def show(self, max_rows: int | None = None) -> None:
        """Print the report with symbols by descending record count. Omit lag if not measured."""
        sections = {
            "Summary": self.summary.drop(*_LAG_METRICS),
            "Statistics by symbol": self.symbol_stats.orderBy(
                desc("records"), "symbol"
            ),
            "Price fences by symbol": self.fences.orderBy(desc("prices"), "symbol"),
            "Missing values by field": self.nulls,
            "Absent or null values by field found": self.found_fields,
            "Capture lag": self.summary.select(*_LAG_METRICS).dropna(),
        }
        for title, table in sections.items():
            if table is not None and not table.isEmpty():
                print(title)
                print_rows(table, max_rows)


def profile_capture(
    spark: SparkSession, capture_path: str, output_path: str
) -> CaptureProfile:
    """Profile JSON-lines capture files and overwrite the profile tables under ``output_path``.

    Trades are parsed once, and each metric reads only the columns it needs. A concurrent pass
    discovers all fields, including unknown ones. A corrupt line counts as an all-null record, and
    an empty capture produces a profile with zero records.
    """
    lines = read_capture_lines(spark, capture_path)

    def build_trade_profile() -> CaptureProfile:
        with materialized(parse_captured_trades(lines), "capture") as trades:
            return profile_trades(trades, output_path)

    profile, found_fields = run_concurrently(
        spark,
        build_trade_profile,
        lambda: save_table(count_field_nulls(lines), f"{output_path}/found_fields"),
    )
    return replace(profile, found_fields=found_fields)


def profile_trades(trades: DataFrame, output_path: str) -> CaptureProfile:
    """Profile captured trades that are already typed and cheap to read, such as a Parquet table."""
    spark = trades.sparkSession

    def save_stats() -> tuple[DataFrame, DataFrame]:
        id_counts = checkpoint(count_distinct_trade_ids(trades))
        return id_counts, save_table(
            profiling.symbol_stats(trades, id_counts), f"{output_path}/symbol_stats"
        )

    (id_counts, stats), fences, null_counts, lag = run_concurrently(
        spark,
        save_stats,
        lambda: save_table(count_outliers(trades), f"{output_path}/fences"),
        lambda: save_table(profiling.null_report(trades), f"{output_path}/nulls"),
        lambda: checkpoint(profiling.capture_lag(trades)),
    )
    metrics = profiling.combine_summaries(
        [],
        profiling.summarise_trades(trades),
        lag,
        id_counts.agg(_sum_or_zero("unique_keys")),
        fences.agg(_sum_or_zero("outliers")),
        null_counts.agg(_sum_or_zero("nulls")),
    )
    record_count = col("records")
    unique_count = col("unique_keys")
    score = profiling.quality_score(
        complete=1.0,
        unique=try_divide(unique_count, record_count),
        outlier_free=try_divide(record_count - col("outliers"), record_count),
    )
    summary = metrics.select(
        record_count,
        "symbols",
        "span_seconds",
        (record_count - unique_count).alias("duplicates"),
        col("nulls").alias("null_fields"),
        "outliers",
        *_LAG_METRICS,
        score.alias("score"),
    )
    return CaptureProfile(
        save_table(summary, f"{output_path}/summary"), stats, fences, null_counts
    )


def _sum_or_zero(column_name: str) -> Column:
    return coalesce(F.sum(column_name), lit(0)).alias(column_name)
