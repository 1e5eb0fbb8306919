"""Bar job metrics: throughput, and latency from a trade's arrival until its bar is stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_millis, zeroifnull
from pyspark.sql.types import LongType

from tickbars.operators.profiling import combine_summaries
from tickbars.operators.quantiles import quantiles
from tickbars.schemas import nullable_schema
from tickbars.sinks.batches import Batch, append_batch, read_batches

DELAY_PERCENTILES = {
    "p50_delay_ms": 50,
    "p95_delay_ms": 95,
    "p99_delay_ms": 99,
    "max_delay_ms": 100,
}

_ARRIVALS_SCHEMA = nullable_schema(arrived_ms=LongType(), trades=LongType())


def write_arrival_counts(trades: DataFrame, path: str, batch: Batch) -> None:
    """Write a batch's trade counts per millisecond of arrival time."""
    arrival_counts = (
        trades.groupBy(unix_millis("arrived_at")).count().toDF(*_ARRIVALS_SCHEMA.names)
    )
    append_batch(arrival_counts.dropna(), path, batch)


def latency_summary(ledger: DataFrame, arrivals_path: str) -> DataFrame:
    """Return one row of throughput and exact latency percentiles from the ledger and arrivals.

    A trade counts as stored once its batch has written all outputs. ``trades_per_minute`` covers
    only batch processing time, so it measures sustainable throughput rather than the input rate.
    """
    arrivals = read_batches(ledger.sparkSession, arrivals_path, _ARRIVALS_SCHEMA)
    stored_arrivals = arrivals.join(
        ledger.dropna(subset="stored_ms"), ["run", "batch_id"]
    )
    delays = stored_arrivals.select(
        (col("stored_ms") - col("arrived_ms")).alias("delay"), "trades"
    )
    batches = stored_arrivals.groupBy("run", "batch_id", "started_ms", "stored_ms").agg(
        F.sum("trades").alias("trades")
    )
    total_trades = zeroifnull(F.sum("trades"))
    busy_seconds = F.sum(col("stored_ms") - col("started_ms")) / 1000
    throughput = batches.agg(
        total_trades.alias("trades"),
        count("*").alias("batches"),
        busy_seconds.alias("busy_seconds"),
        try_divide(60 * total_trades, busy_seconds).alias("trades_per_minute"),
    )
    percentiles = quantiles(delays, [], "delay", DELAY_PERCENTILES, weight="trades")
    return combine_summaries([], throughput, percentiles.select(*DELAY_PERCENTILES))
