"""Streaming sources: Kafka, Kinesis, or a folder of Parquet files as a substitute.

Each returns the library's own record schema, so jobs are independent of the source.
Kafka and Kinesis require their Spark connectors on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickbars.folders import Folder


def folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, recursively."""
    return file_stream(spark, path, "parquet", schema, files_per_batch)


def rate_limited_folder_stream(
    spark: SparkSession, path: str, schema: StructType, fetch_limit: int | None
) -> DataFrame:
    """Return a ``folder_stream`` limited to ``fetch_limit`` records per batch, deferring the rest.

    Files are never split across batches, so the file limit is based on the largest existing file.
    """
    if fetch_limit is None:
        return folder_stream(spark, path, schema)
    records = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    max_file_rows = (
        records.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    )
    if (max_file_rows or 0) > fetch_limit:
        raise ValueError(
            f"{path} has a file of {max_file_rows} records, more than one fetch may take"
        )
    return folder_stream(
        spark, path, schema, fetch_limit // max_file_rows if max_file_rows else 1
    )


def file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream each file once, oldest first. ``path`` may also be a single file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file:
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path, format=file_format)


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka source. ``starting_offsets`` applies only when starting without a checkpoint.

    If set, ``fetch_limit`` caps the records per batch, and the rest are deferred to later batches.
    """

    servers: str
    topic: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = True
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    fetch_limit: int | None = None

    def options(self) -> dict[str, str]:
        return {
            **(
                {"maxOffsetsPerTrigger": str(self.fetch_limit)}
                if self.fetch_limit
                else {}
            ),
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, splitting offset ranges so a hot partition is read by multiple tasks."""
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.as_records(reader.load(format=self.connector, **self.options()))

    @staticmethod
    def as_records(raw_df: DataFrame) -> DataFrame:
        """Map the connector's columns to the topic record schema."""
        return raw_df.select(
            col("key").alias("record_key"),
            col("value").alias("payload"),
            "topic",
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("arrived_at"),
        )


@dataclass(frozen=True)
class KinesisSource:
    """A Kinesis source. Credentials come from the cluster, or from ``extra_options``.

    The connector applies ``fetch_limit`` per shard.
    """

    stream_name: str
    region: str
    starting_position: str = "LATEST"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kinesis"
    fetch_limit: int | None = None

    def options(self) -> dict[str, str]:
        limit_option = {
            "kinesis.executor.maxFetchRecordsPerShard": str(self.fetch_limit)
        }
        return {
            **(limit_option if self.fetch_limit else {}),
            "streamName": self.stream_name,
            "endpointUrl": f"https://kinesis.{self.region}.amazonaws.com",
            "kinesisRegion": self.region,
            "startingPosition": self.starting_position,
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, repartitioned so that a hot shard is not decoded by a single task."""
        records = self.as_records(
            spark.readStream.load(format=self.connector, **self.options())
        )
        return records.repartition("sequence_number")

    @staticmethod
    def as_records(raw_df: DataFrame) -> DataFrame:
        """Map the connector's columns to the shard record schema."""
        return raw_df.select(
            col("partitionKey").alias("partition_key"),
            col("data").alias("payload"),
            col("approximateArrivalTimestamp").alias("arrived_at"),
            col("sequenceNumber").alias("sequence_number"),
            col("shardId").alias("shard_id"),
            col("streamName").alias("stream_name"),
        )
