"""Append-only tables with one directory per batch, which makes retries idempotent.

Spark's built-in file sink gives the same guarantee, but only for one table per query and for the
lifetime of its checkpoint. Several of these tables can be written from one pass over a batch, and
a job that starts from a new checkpoint appends to the output of earlier runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from tickbars.folders import Folder
from tickbars.schemas import nullable_schema
from tickbars.workspace import empty_dataframe, unique_name

_BATCH_COLUMNS = nullable_schema(run=StringType(), batch_id=LongType())


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. ``run`` names the checkpoint that ``batch_id`` is scoped to."""

    run: str
    batch_id: int

    @property
    def previous(self) -> "Batch":
        return Batch(self.run, self.batch_id - 1)

    def folder(self, path: str) -> str:
        """Return this batch's directory in a table. Directory names sort in write order."""
        return f"{path}/run={self.run}/batch_id={self.batch_id:012d}"


def append_batch(
    df: DataFrame, path: str, batch: Batch, file_format: str = "parquet"
) -> None:
    """Append a batch to a table unless it is already committed.

    Files are written to a staging directory that batch and streaming readers ignore, then renamed
    into place together, so readers never see uncommitted output that a retry would duplicate.
    """
    spark = df.sparkSession
    staging_path = batch.folder(f"{path}/_staged")
    if has_batch(spark, path, batch):
        return
    if not Folder(spark, batch.folder(path)).exists():
        attempt_path = f"{staging_path}/{unique_name()}"
        df.write.save(f"{attempt_path}/files", format=file_format)
        Folder(spark, attempt_path).mark("written")
    last_attempt = Folder(spark, staging_path).names()[-1]
    Folder(spark, f"{staging_path}/{last_attempt}/files").commit_to(batch.folder(path))


def has_batch(spark: SparkSession, path: str, batch: Batch) -> bool:
    return Folder(spark, batch.folder(path)).is_committed


def last_batch(spark: SparkSession, path: str) -> Batch | None:
    """Return the latest committed batch, or ``None`` if there is none."""
    for run_dir in reversed(Folder(spark, path).names("run=")):
        for batch_dir in reversed(
            Folder(spark, f"{path}/{run_dir}").names("batch_id=")
        ):
            batch = Batch(
                run_dir.removeprefix("run="), int(batch_dir.removeprefix("batch_id="))
            )
            if has_batch(spark, path, batch):
                return batch
    return None


def read_batch(
    spark: SparkSession, path: str, schema: StructType, batch: Batch
) -> DataFrame:
    """Read one batch. A negative batch ID (before a run's first batch) returns no rows."""
    if batch.batch_id < 0:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(batch.folder(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches of a Parquet table, with the ``run`` and ``batch_id`` partition columns."""
    full_schema = StructType([*schema, *_BATCH_COLUMNS])
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, full_schema)
    return spark.read.schema(full_schema).parquet(path)
