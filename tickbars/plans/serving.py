"""Dashboard queries against the keyed store."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import serving
from tickbars.sinks.keyed_table import KeyedTable, bar_store
from tickbars.sources.tables import read_table
from tickbars.workspace import new_folder_path


def _read_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_bars")


def _build_live_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Build a copy of a running job's store: a snapshot plus uncompacted upserts."""
    store = bar_store(new_folder_path(spark, "live-store"))
    store.load(_read_store_items(spark, data_dir))
    store.upsert_batches(read_table(spark, data_dir, "store_upserts"), "batch_no")
    return store


def serve_requested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 60 stored bars per chart request, matching symbols case-insensitively."""
    requests = read_table(spark, data_dir, "chart_requests")
    return serving.get_requested_charts(
        requests, _read_store_items(spark, data_dir), "earliest"
    )


def serve_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve chart requests from a store with uncompacted upserts."""
    requests = read_table(spark, data_dir, "chart_requests")
    return serving.get_requested_charts(
        requests, _build_live_store(spark, data_dir).read(spark), "earliest"
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store's upserts into a single snapshot and read it back."""
    store = _build_live_store(spark, data_dir)
    store.compact(spark)
    return store.read(spark)


def serve_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 stored bars per symbol, formatted for serving."""
    return serving.chart_bars(_read_store_items(spark, data_dir), "latest")


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each symbol's latest bar."""
    return serving.latest_bar_metrics(_read_store_items(spark, data_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and volume chart data for every watchlist symbol."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return serving.dashboard_charts(_read_store_items(spark, data_dir), watchlist)


def symbol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all traded and watchlist symbols in order, flagging watchlist symbols with no data."""
    trades = read_table(spark, data_dir, "captured_trades")
    return serving.symbol_directory(trades, read_table(spark, data_dir, "watchlist"))
