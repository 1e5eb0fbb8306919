import os

import pytest

from tests.rows import FileStreamFixture
from tickbars.operators.summaries import BROADCAST_BYTES_SETTING
from tickbars.session import build_session, default_settings

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tickbars-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # The next three settings only speed up the test suite's many small jobs.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.streaming.checkpointFileManagerClass": LOCAL_CHECKPOINT_MANAGER,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the recorded tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["broadcast", "partly broadcast"])
def either_join(request, spark):
    """Run a test twice: with summaries below and above the broadcast size limit."""
    settings = {} if request.param == "broadcast" else {BROADCAST_BYTES_SETTING: "200"}
    with default_settings(spark, settings):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path / "inbox")
