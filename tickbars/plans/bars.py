"""Batch queries that compute bars and order flow from captured trades."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs.cleaning import build_clean_bars
from tickbars.operators import flow
from tickbars.operators.bars import build_bars, build_bars_by_width
from tickbars.operators.decoding import is_valid_trade
from tickbars.plans.sandbox import Sandbox
from tickbars.sources.tables import read_table

CHART_WIDTHS_SECONDS = (10, 300, 3600)


def trade_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from all captured trades that have a timestamp, without validation."""
    return build_bars(read_table(spark, data_dir, "captured_trades"))


def trade_bars_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-second, five-minute and hourly bars from valid trades in a single pass."""
    trades = read_table(spark, data_dir, "captured_trades").filter(is_valid_trade())
    return build_bars_by_width(trades, CHART_WIDTHS_SECONDS)


def clean_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars after quarantining incomplete, duplicate and outlier trades."""
    sandbox = Sandbox(spark, "clean-bars")
    trades = read_table(spark, data_dir, "captured_trades")
    return build_clean_bars(trades, sandbox / "bars", sandbox / "quarantine")


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute trade counts and volume by side, to show buying and selling pressure."""
    return flow.order_flow(read_table(spark, data_dir, "captured_trades"))


def trade_price_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy and sell prices with their one-minute VWAP, per symbol and hour."""
    return flow.price_to_vwap_ratio(read_table(spark, data_dir, "captured_trades"))
