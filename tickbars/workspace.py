"""Store intermediate results in the cluster's shared directory so they survive executor loss.

The directory is set by ``spark.checkpoint.dir``. Configure a retention policy for it: checkpoints
backing a lazily evaluated result remain there after the function that created them returns.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickbars.folders import Folder
from tickbars.session import default_settings


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickbars-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tickbars/{purpose}-{unique_name()}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared directory, and delete it on context exit."""
    with Folder(spark, f"{shared_folder(spark)}/tickbars").temporary_child(
        purpose
    ) as temp_dir:
        yield f"{temp_dir}/data"


@contextmanager
def materialized(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as temporary Parquet, so repeated scans can prune columns."""
    with scratch_folder(frame.sparkSession, purpose) as path:
        yield save_table(frame, path)


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads from it.

    Spark would delete everything at a mistyped path, so paths with non-Spark files are rejected.
    """
    file_names = Folder(frame.sparkSession, path).names()
    if unexpected_files := [
        name for name in file_names if not name.startswith(("part-", "_", "."))
    ]:
        raise ValueError(
            f"{path} is no table to overwrite: it holds {unexpected_files[0]}"
        )
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Blocks lost with an executor are recomputed."""
    # The cache is read only a few times, so compressing it would cost more than the reads do.
    uncompressed_conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with default_settings(frame.sparkSession, uncompressed_conf):
        try:
            yield frame.persist()
        finally:
            frame.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, e.g. for a table not yet written."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols)
