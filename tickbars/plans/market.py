"""Market analytics over the archived bars."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.models import symbol_tiers
from tickbars.models.volume_forecast import backtest_latest_date
from tickbars.operators import indicators
from tickbars.sources.tables import read_table
from tickbars.workspace import new_folder_path


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_bars")


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative VWAP since midnight per symbol and minute."""
    return indicators.running_vwap(_read_bars(spark, data_dir))


def close_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-minute rolling mean and dispersion, and the EMA, of each symbol's closes."""
    return indicators.moving_averages(_read_bars(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised volatility and maximum drawdown per symbol."""
    return indicators.daily_volatility(_read_bars(spark, data_dir))


def volume_spike_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with abnormal volume for their symbol and date."""
    return indicators.find_volume_spikes(_read_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per hour."""
    return indicators.top_movers(_read_bars(spark, data_dir))


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every symbol's one-minute returns with those of each watchlist symbol."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return indicators.watchlist_correlation(_read_bars(spark, data_dir), watchlist)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute volume for the latest date with a model trained on earlier dates."""
    return backtest_latest_date(
        _read_bars(spark, data_dir), new_folder_path(spark, "volume-model")
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four tiers by trading activity and price movement."""
    return symbol_tiers.assign_tiers(
        symbol_tiers.build_symbol_features(_read_bars(spark, data_dir))
    )
