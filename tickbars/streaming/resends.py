"""Deduplicate trades across micro-batches, emitting the first occurrence however late it is.

``dropDuplicatesWithinWatermark`` drops all rows older than the watermark, including first
occurrences. Here only state retention is bounded: a duplicate of a trade evicted from state is
emitted again, but no trade is lost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StructType

from tickbars.operators.bars import DEFAULT_LATENESS_SECONDS
from tickbars.operators.decoding import decode_records
from tickbars.schemas import TRADE_SCHEMA, TRADE_KEY, nullable_schema
from tickbars.sinks.batches import Batch, append_batch, read_batch, read_batches
from tickbars.streaming.runner import Output

_SEEN_TRADE_SCHEMA = StructType([*TRADE_SCHEMA, *nullable_schema(is_new=BooleanType())])


@dataclass(frozen=True)
class TradeDeduplicator:
    """Maintains a table of deduplicated trades. Trades without an ID are compared by content.

    A hidden subdirectory stores each batch's state: the trades that are new or still retained.
    """

    path: str

    def first_copies(
        self, trades: DataFrame, batch: Batch, cutoff_ms: int
    ) -> DataFrame:
        """Deduplicate trades within the batch and against state from ``cutoff_ms`` onward.

        The cutoff applies to trade time. Using an aggregation merges duplicates before the shuffle.
        """
        spark = trades.sparkSession
        previous_state = read_batch(
            spark, self._seen_path, _SEEN_TRADE_SCHEMA, batch.previous
        )
        retained_state = previous_state.filter(col("trade_time") >= cutoff_ms)
        fallback_key = when(
            isnull("trade_id"), struct("trade_time", "price", "quantity")
        )
        trade_struct = struct(
            "is_new", "trade_time", "price", "quantity", "buyer_maker"
        )
        updated_state = (
            trades.select(*TRADE_SCHEMA.names, lit(True).alias("is_new"))
            .union(retained_state.withColumn("is_new", lit(False)))
            .groupBy(*TRADE_KEY, fallback_key)
            .agg(F.min(trade_struct).alias("first"))
        )
        append_batch(
            updated_state.select(*TRADE_KEY, "first.*"), self._seen_path, batch
        )
        return (
            read_batch(spark, self._seen_path, _SEEN_TRADE_SCHEMA, batch)
            .filter("is_new")
            .drop("is_new")
        )

    def output(
        self, records: DataFrame, retention_seconds: int = DEFAULT_LATENESS_SECONDS
    ) -> Output:
        """Build an output that deduplicates trades, dropping those without a symbol, ID or time.

        A trade is evicted from state once the latest trade is more than twice ``retention_seconds``
        ahead, so even one that arrives ``retention_seconds`` late is retained for that long.
        """

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            previous_state = read_batch(
                batch_df.sparkSession,
                self._seen_path,
                _SEEN_TRADE_SCHEMA,
                batch.previous,
            )
            cutoff = try_subtract(F.max("trade_time"), lit(2000 * retention_seconds))
            keyed_trades = decode_records(batch_df).dropna(
                subset=[*TRADE_KEY, "trade_time"]
            )
            (cutoff_ms,) = previous_state.agg(zeroifnull(cutoff)).first()
            append_batch(
                self.first_copies(keyed_trades, batch, cutoff_ms), self.path, batch
            )

        return Output.on_batches("unique-trades", records, process_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all trades emitted so far."""
        return read_batches(spark, self.path, TRADE_SCHEMA).select(*TRADE_SCHEMA.names)

    @property
    def _seen_path(self) -> str:
        return f"{self.path}/_seen"
