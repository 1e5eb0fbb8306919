"""Publish trades keyed by symbol to a Kafka topic or a file-based substitute."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.types import BinaryType, LongType

from tickbars.folders import Folder
from tickbars.operators.ordering import with_row_numbers, with_sort_position
from tickbars.schemas import nullable_schema
from tickbars.sinks.batches import Batch, append_batch, read_batches
from tickbars.workspace import checkpoint, scratch_folder

KEYED_RECORD_SCHEMA = nullable_schema(
    record_key=BinaryType(), payload=BinaryType(), record_offset=LongType()
)


def to_keyed_records(
    trades: DataFrame, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Build records keyed by symbol, with ``record_offset`` increasing in ``order_by`` order."""
    records = trades.select(
        col("symbol").cast("binary").alias("record_key"),
        value.cast("binary").alias("payload"),
        *order_by,
    )
    return with_sort_position(
        records, ["record_key"], order_by, "record_offset"
    ).select(*KEYED_RECORD_SCHEMA.names)


class Topic(Protocol):
    """A sink for the output of ``to_keyed_records``."""

    def publish(self, records: DataFrame, batch: Batch) -> None: ...


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that stores each batch exactly once. The bar job can stream it."""

    path: str

    def publish(self, records: DataFrame, batch: Batch) -> None:
        append_batch(
            records.withColumn("arrived_at", current_timestamp()), self.path, batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, each tagged with the batch that published it."""
        return read_batches(spark, self.path, KEYED_RECORD_SCHEMA)

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all records and add ``send_order``, the 1-based row number within each key."""
        return _with_send_order(self.read(spark), parts=["run", "batch_id"])


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Delivery is at least once: a retried task resends its records.

    Kafka preserves per-key order only if one producer writes the key at a time. Records are
    therefore sent in sequential chunks (waves), with at most ``records_per_wave`` per key in a task.
    """

    servers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_wave: int = 5_000_000
    connector: str = "kafka"

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.extra_options,
        }

    def publish(self, records: DataFrame, batch: Batch) -> None:
        spark = records.sparkSession
        checkpointed = checkpoint(records)
        wave_col = expr(f"(send_order - 1) div {self.records_per_wave}")
        with scratch_folder(spark, "waves") as path:
            _with_send_order(checkpointed).withColumn("wave", wave_col).write.parquet(
                path, partitionBy="wave"
            )
            for wave_id in range(len(Folder(spark, path).names("wave="))):
                self._send_wave(
                    spark.read.schema(KEYED_RECORD_SCHEMA).parquet(
                        f"{path}/wave={wave_id}"
                    )
                )

    def send(self, messages: DataFrame) -> None:
        """Write rows of ``key`` and ``value``, preserving order within each partition."""
        messages.write.save(format=self.connector, mode="append", **self.options())

    def _send_wave(self, records: DataFrame) -> None:
        self.send(
            records.repartition("record_key")
            .sortWithinPartitions("record_offset")
            .select(col("record_key").alias("key"), col("payload").alias("value"))
        )


def _with_send_order(records: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    return with_row_numbers(
        records, ["record_key"], "record_offset", "send_order", parts
    )
