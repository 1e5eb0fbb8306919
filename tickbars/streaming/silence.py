"""Alerts for symbols that stop trading, which is the usual sign of a stalled feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, session_window
from pyspark.sql.types import LongType, StringType

from tickbars.functions.times import MINUTE, epoch_period_index
from tickbars.operators.bars import (
    DEFAULT_LATENESS_SECONDS,
    with_event_time,
    with_watermark,
)
from tickbars.operators.decoding import decode_records
from tickbars.operators.ordering import filter_with_next_row
from tickbars.schemas import nullable_schema
from tickbars.sinks.batches import Batch, append_batch, read_batches
from tickbars.streaming.runner import Output

_ALERT_SCHEMA = nullable_schema(symbol=StringType(), last_trade_ms=LongType())
_ACTIVITY_SCHEMA = nullable_schema(symbol=StringType(), trade_time=LongType())


@dataclass(frozen=True)
class InactivityMonitor:
    """Emits an alert whenever a symbol has no trades for more than ``silence_seconds``.

    Trades are grouped into session windows. Trades from all symbols advance the watermark that
    closes a session, so an alert does not wait for the inactive symbol. To determine when trading
    resumed, a second output records each symbol's first trade in every ``silence_seconds`` period.
    """

    path: str
    silence_seconds: int = 5 * MINUTE
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS

    def outputs(self, records: DataFrame) -> list[Output]:
        trades = (
            decode_records(records, _ACTIVITY_SCHEMA.names)
            .select(*_ACTIVITY_SCHEMA.names)
            .dropna()
        )
        # Add half a millisecond so that a gap exactly at the threshold does not trigger an alert.
        session_gap = f"{self.silence_seconds} seconds 500 microseconds"
        alerts = (
            with_watermark(trades, self.lateness_seconds)
            .groupBy("symbol", session_window("stream_time", session_gap))
            .agg(F.max("trade_time").alias("last_trade_ms"))
            .select(*_ALERT_SCHEMA.names)
        )
        return [
            Output.appending("alerts", alerts, f"{self.path}/alerts"),
            Output.on_batches("sightings", trades, self._note_sightings),
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all alerts with ``resumed_ms``, the time of the symbol's next trade, if any."""
        alerts = (
            spark.read.schema(_ALERT_SCHEMA)
            .parquet(f"{self.path}/alerts")
            .toDF(*_ACTIVITY_SCHEMA.names)
        )
        activity = read_batches(spark, f"{self.path}/sightings", _ACTIVITY_SCHEMA)
        events = (
            alerts.withColumn("alert", lit(True))
            .unionByName(
                activity.select(*_ACTIVITY_SCHEMA.names, lit(False).alias("alert"))
            )
            .groupBy(*_ACTIVITY_SCHEMA.names)
            .agg(bool_or("alert").alias("alert"))
        )
        return filter_with_next_row(
            events, ["symbol"], "trade_time", keep=col("alert")
        ).select(
            "symbol",
            col("trade_time").alias("last_trade_ms"),
            col("next.trade_time").alias("resumed_ms"),
        )

    def _note_sightings(self, trades: DataFrame, batch: Batch) -> None:
        first_trades = (
            with_event_time(trades)
            .groupBy("symbol", epoch_period_index("event_time", self.silence_seconds))
            .agg(F.min("trade_time").alias("trade_time"))
        )
        append_batch(
            first_trades.select(*_ACTIVITY_SCHEMA.names),
            f"{self.path}/sightings",
            batch,
        )
