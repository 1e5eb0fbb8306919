"""An isolated directory for the outputs and checkpoints of a job's trial run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.sinks.keyed_table import KeyedTable
from tickbars.streaming.runner import BatchReport, Output, RunSettings, run
from tickbars.workspace import new_folder_path


class Sandbox:
    """A new directory in the shared workspace. ``sandbox / "name"`` returns a path inside it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = new_folder_path(spark, purpose)

    def __truediv__(self, name: str) -> str:
        return f"{self._root}/{name}"

    def drain(self, outputs: Sequence[Output]) -> list[BatchReport]:
        """Run a streaming job on all available input, resuming from this sandbox's checkpoints."""
        return run(
            self._spark, outputs, RunSettings(self / "checkpoints", trigger=None)
        )

    def appended(self, stream_df: DataFrame) -> DataFrame:
        """Append all available stream input to a Parquet table and return that table."""
        self.drain([Output.appending("table", stream_df, self / "table")])
        return self._spark.read.schema(stream_df.schema).parquet(self / "table")

    def upserted(self, stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert all available stream input into a keyed table and return that table."""
        table = KeyedTable(self / "table", stream_df.schema, keys)
        self.drain([Output.upserting("table", stream_df, table)])
        return table.read(self._spark)
