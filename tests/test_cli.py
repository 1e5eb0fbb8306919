import pytest

from tests.comparing import assert_rows_equal
from tests.rows import (
    FileStreamFixture,
    timestamp_at,
    make_match_event,
    make_feed_message,
)
from tickbars import schemas
from tickbars.cli import build_parser, main, options
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.topic import KafkaTopic

BAR_OUTPUT_ARGS = "--archive ~/archive --store ~/store --intake ~/intake"


@pytest.fixture
def tickbars(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    feed = FileStreamFixture(spark, tmp_path / "feed", schemas.FEED_MESSAGE_SCHEMA)
    feed.deliver(
        *[
            make_feed_message(
                make_match_event(50 * n, trade_id=n), n, received=50 * n + 1
            )
            for n in range(3)
        ]
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_archived_counts(spark, archive_path):
    return (
        BarArchive(str(archive_path)).read(spark).select("window_start", "trade_count")
    )


def test_feed_to_topic_to_dashboard_pipeline(spark, tickbars, tmp_path, capsys):
    topic_args = "--topic-folder ~/topic --once"
    tickbars(
        f"feed-to-topic --feed ~/feed --products A-USD {topic_args} --log ~/log --checkpoints ~/a"
    )
    tickbars(f"topic-bars {topic_args} {BAR_OUTPUT_ARGS} --checkpoints ~/b")
    assert_rows_equal(
        read_archived_counts(spark, tmp_path / "archive"), [(timestamp_at(0), 2)]
    )
    assert "AUSD" in capsys.readouterr().out

    tickbars("compact-store --store ~/store")
    tickbars("dashboard --store ~/store --products A-USD --output ~/charts")
    assert spark.read.parquet(str(tmp_path / "charts")).count() == 4
    tickbars("chart ausd --store ~/store")
    assert "2024-05-06T23:51:00Z" in capsys.readouterr().out


def test_capture_to_shards_to_store_repair_pipeline(spark, tickbars, tmp_path, capsys):
    tickbars(
        "feed-capture --feed ~/feed --capture ~/capture --log ~/log --checkpoints ~/a --once"
    )
    tickbars(
        "capture-to-shards --capture ~/capture --quarantine ~/unsent --receipts ~/shards"
    )
    shard_args = "--shard-folder ~/shards --max-fetch 3"
    tickbars(f"shard-bars {shard_args} {BAR_OUTPUT_ARGS} --checkpoints ~/b --once")
    assert_rows_equal(
        read_archived_counts(spark, tmp_path / "archive"), [(timestamp_at(0), 2)]
    )

    tickbars("backfill --capture ~/capture --archive ~/archive")
    tickbars("compact-archive --archive ~/archive")
    assert_rows_equal(
        read_archived_counts(spark, tmp_path / "archive"),
        [(timestamp_at(0), 2), (timestamp_at(60), 1)],
    )
    tickbars("ledger --intake ~/intake")
    assert "trades_open" in capsys.readouterr().out
    tickbars("repair-store --archive ~/archive --store ~/new-store")
    assert "2 items repaired" in capsys.readouterr().out


def test_query_command_prints_catalog_query_result(tickbars, data_root, capsys):
    tickbars(f"query profile_nulls --data {data_root}/sf0.001")
    assert "completeness_pct" in capsys.readouterr().out


def test_default_trigger_is_1_minute_for_bar_job_and_30_seconds_for_monitor():
    common_args = "--kafka broker.test:9092 --checkpoints c"
    job_args = build_parser().parse_args(
        f"topic-bars {common_args} {BAR_OUTPUT_ARGS}".split()
    )
    monitor_args = build_parser().parse_args(
        f"monitor {common_args} --kafka-option a=b=c".split()
    )
    assert options.build_run_settings(job_args).trigger == "1 minute"
    assert options.build_run_settings(monitor_args).trigger == "30 seconds"
    assert options.build_topic_sink(monitor_args) == KafkaTopic(
        "broker.test:9092", "trades", {"a": "b=c"}
    )


@pytest.mark.parametrize(
    "line",
    [
        "feed-bars --feed DATA/feed_messages.parquet --log ~/log --output ~/out",
        "last-trades --shard-folder DATA/shard_records.parquet --output ~/out",
        "merged-bars --topic-folder DATA/topic_records.parquet "
        "--shard-folder DATA/shard_records.parquet --archive ~/out",
        "monitor --topic-folder DATA/topic_records.parquet --history ~/out",
        "quality-counts --topic-folder DATA/topic_records.parquet --output ~/out",
        "silence-alerts --topic-folder DATA/topic_records.parquet --output ~/out",
        "sliding-vwap --topic-folder DATA/topic_records.parquet --output ~/out",
        "unique-trades --shard-folder DATA/shard_records.parquet --output ~/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_streaming_command_writes_output_table(
    spark, tickbars, data_root, tmp_path, line
):
    tickbars(
        line.replace("DATA", f"{data_root}/sf0.001")
        + " --checkpoints ~/checkpoints --once"
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"), recursiveFileLookup=True).count() > 0
    )
