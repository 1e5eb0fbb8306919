"""Replay a recording through a streaming job, in micro-batches based on original arrival time."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, timestamp_micros

from tickbars.folders import Folder
from tickbars.functions.times import epoch_period_index
from tickbars.sources.streams import folder_stream
from tickbars.streaming.runner import Output, RunSettings, running
from tickbars.workspace import scratch_folder

IMMEDIATE_TRIGGER = "0 seconds"
# Each batch reads only one period, so use small row groups to split its files across all cores.
_ROW_GROUP_BYTES = 4 * 2**20


def replay_by_arrival(
    records: DataFrame,
    build_outputs: Callable[[DataFrame], Sequence[Output]],
    checkpoint_dir: str,
    period_seconds: int,
) -> None:
    """Replay records in order, as one micro-batch per non-empty ``arrived_at`` period.

    Processing a recording as a single backlog yields no late trades, whereas this reproduces the
    ones seen live. Records are partitioned by period in one pass, with as many files per partition
    as needed. The job starts once, and each partition is moved into its source directory after
    the previous one has been processed.
    """
    spark = records.sparkSession
    records_with_period = records.withColumn(
        "period", epoch_period_index("arrived_at", period_seconds)
    )
    with scratch_folder(spark, "arrivals") as path:
        writer = records_with_period.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(f"{path}/waiting", partitionBy="period")
        partition_dirs = Folder(spark, f"{path}/waiting").names("period=")
        Folder(spark, f"{path}/source").create()
        outputs = build_outputs(folder_stream(spark, f"{path}/source", records.schema))
        with running(
            spark, outputs, RunSettings(checkpoint_dir, IMMEDIATE_TRIGGER)
        ) as job:
            for name in sorted(
                partition_dirs,
                key=lambda dir_name: int(dir_name.removeprefix("period=")),
            ):
                release_path = f"{path}/source/released-{time.time_ns() // 1000}"
                Folder(spark, f"{path}/waiting/{name}").commit_to(release_path)
                job.catch_up()


def released_at() -> Column:
    """Return the time a record in a ``replay_by_arrival`` stream became visible to the job."""
    micros = regexp_extract("_metadata.file_path", r"/released-(\d+)/[^/]*$", 1)
    return timestamp_micros(micros.cast("long"))
