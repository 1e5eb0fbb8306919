import pickle
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.rows import (
    NAN,
    FileStreamFixture,
    timestamp_at,
    bar,
    make_bars_df,
    frame,
    make_trade,
    make_trades_df,
)
from tickbars import schemas, workspace
from tickbars.folders import Folder
from tickbars.jobs import maintenance, sketch_tables
from tickbars.operators import reconciling, sketches
from tickbars.operators.bars import to_store_items
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.batches import Batch, append_batch, read_batches
from tickbars.sinks.dynamo import DynamoStore
from tickbars.sinks.keyed_table import KeyedTable, bar_store
from tickbars.streaming.runner import Output

KEY_VALUE_SCHEMA = schemas.nullable_schema(key=StringType(), value=LongType())


def make_key_value_df(spark, *rows):
    return frame(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    )


def get_data_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


@contextmanager
def stopping_before_commit(after=0):
    """Simulate a crash once the job has written its files and committed ``after`` directories."""
    remaining_commits = iter(range(after))
    original_commit = Folder.commit_to

    def commit_or_fail(folder, path):
        if next(remaining_commits, None) is None:
            raise InterruptedError
        original_commit(folder, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "commit_to", commit_or_fail)
        yield


@pytest.fixture
def table(tmp_path):
    return KeyedTable(str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def archive(tmp_path):
    return BarArchive(str(tmp_path / "archive"))


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table):
    assert_rows_equal(table.read(spark), [])
    table.load(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_key_value_df(spark, ("a", 2), ("c", 2)))
    for _ in range(2):
        table.upsert(make_key_value_df(spark, ("a", None), (None, 3)))
        assert_rows_equal(
            table.read(spark), [("a", None), ("b", 1), ("c", 2), (None, 3)]
        )


def test_uncommitted_upsert_is_not_visible(spark, table):
    table.upsert(make_key_value_df(spark, ("a", 1)))
    with stopping_before_commit():
        table.upsert(make_key_value_df(spark, ("a", 2)))
    table.upsert(make_key_value_df(spark, ("b", 3)))
    assert_rows_equal(table.read(spark), [("a", 1), ("b", 3)])


def test_read_after_compaction_scans_only_the_snapshot(spark, table):
    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1)))
    table.upsert(make_key_value_df(spark, ("a", 2)))
    with stopping_before_commit():
        table.compact(spark)
    assert_rows_equal(table.read(spark), [("a", 2), ("b", 1)])
    superseded = table.compact(spark)
    assert table.compact(spark) == superseded
    assert len(superseded) == 2
    assert not [file for file in table.read(spark).inputFiles() if "changes" in file]
    assert_rows_equal(table.read(spark), [("a", 2), ("b", 1)])


def test_upsert_during_compaction_is_not_lost(spark, table):
    class ConcurrentUpsertTable(KeyedTable):
        def _resolve(self, spark, current):
            table.upsert(make_key_value_df(spark, ("a", 2)))
            return super()._resolve(spark, current)

    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1)))
    assert len(ConcurrentUpsertTable(**vars(table)).compact(spark)) == 1
    assert_rows_equal(table.read(spark), [("a", 2), ("b", 1)])


@pytest.mark.parametrize("snapshot_rows", [1, 50_000])
def test_read_amplification_is_bounded_after_many_upserts(spark, table, snapshot_rows):
    table = replace(table, max_folders=4)
    table.load(
        spark.range(snapshot_rows).selectExpr("md5(string(id)) AS key", "-1L AS value")
    )
    changelog_df = spark.range(200).selectExpr(
        "id AS batch", "string(id % 7) AS key", "id AS value"
    )
    table.upsert_batches(changelog_df.union(changelog_df), "batch")
    for value in range(200, 205):
        table.upsert(make_key_value_df(spark, (str(value % 7), value)))
        assert len({Path(file).parent for file in table.read(spark).inputFiles()}) <= 4
    assert_rows_equal(
        table.read(spark).filter("value >= 0"),
        [(str(n % 7), n) for n in range(198, 205)],
    )
    assert table.read(spark).count() == snapshot_rows + 7
    assert any("=fold" in file for file in table.read(spark).inputFiles()) == (
        snapshot_rows > 1
    )


def test_dynamo_items_use_decimals_and_omit_null_metrics(spark, tmp_path):
    class FakeDynamoTable:
        """Fake boto3 table that writes each item to a file named after its partition key."""

        def batch_writer(self):
            return nullcontext(self)

        def put_item(self, **request):
            (tmp_path / request["Item"]["symbol"]).write_bytes(
                pickle.dumps(request["Item"])
            )

    invalid_key_bars = [bar(0, symbol=symbol) for symbol in ("", "X" * 2049)]
    bars_df = make_bars_df(
        spark, [bar(0, 2.675), bar(0, symbol="B", vwap=None), *invalid_key_bars]
    )
    quarantine = bar_store(str(tmp_path / "keyless"))
    DynamoStore(FakeDynamoTable, quarantine).upsert(
        to_store_items(bars_df).repartition(3)
    )
    assert quarantine.read(spark).count() == 2
    item_a, item_b = (pickle.loads((tmp_path / symbol).read_bytes()) for symbol in "AB")
    assert (item_a["window_start"], item_a["vwap"]) == (
        "2024-05-06T23:50:00Z",
        Decimal("2.67"),
    )
    assert item_a.keys() - item_b.keys() == {"vwap"}


def test_append_batch_is_idempotent_per_run(spark, tmp_path):
    path = str(tmp_path / "log")
    assert_rows_equal(read_batches(spark, path, KEY_VALUE_SCHEMA), [])
    with stopping_before_commit():
        append_batch(make_key_value_df(spark, ("partial", 0)), path, Batch("first", 0))
    assert_rows_equal(read_batches(spark, path, KEY_VALUE_SCHEMA), [])
    for batch in (Batch("first", 0), Batch("first", 0), Batch("second", 0)):
        append_batch(make_key_value_df(spark, ("a", 1)), path, batch)
    assert_rows_equal(
        read_batches(spark, path, KEY_VALUE_SCHEMA),
        [("a", 1, "first", 0), ("a", 1, "second", 0)],
    )


def test_streaming_reader_receives_retried_batch_exactly_once(spark, tmp_path):
    log = FileStreamFixture(spark, tmp_path / "log", KEY_VALUE_SCHEMA)
    received_rows = []
    reader = Output.on_batches(
        "reader",
        log.stream(),
        lambda batch_df, _: received_rows.extend(to_sorted_rows(batch_df)),
    )
    with stopping_before_commit():
        append_batch(
            make_key_value_df(spark, ("a", 1)), str(log.folder), Batch("run", 0)
        )
    log.drain([reader])
    assert received_rows == []
    for _ in range(2):
        append_batch(
            make_key_value_df(spark, ("a", 1)), str(log.folder), Batch("run", 0)
        )
        log.drain([reader])
    assert received_rows == [("a", 1)]


def test_retry_completes_partial_object_store_rename(spark, tmp_path):
    path = str(tmp_path / "log")
    batch = Batch("run", 0)
    batch_df = make_key_value_df(spark, ("a", 1), ("b", 2)).repartitionByRange(2, "key")
    with stopping_before_commit():
        append_batch(batch_df, path, batch)
    staged_file, _ = get_data_file_mtimes(tmp_path)
    Path(batch.folder(path)).mkdir(parents=True)
    staged_file.rename(Path(batch.folder(path), staged_file.name))
    append_batch(batch_df, path, batch)
    assert_rows_equal(
        read_batches(spark, path, KEY_VALUE_SCHEMA).select(*KEY_VALUE_SCHEMA.names),
        [("a", 1), ("b", 2)],
    )


def test_sketches_merge_across_loads_with_late_trades(spark, tmp_path):
    first_rows = [
        *(make_trade(0, trade_id=n) for n in range(100)),
        make_trade(0, symbol="B"),
    ]
    second_rows = [
        *(make_trade(7200, trade_id=n) for n in range(100, 110)),
        make_trade(1, trade_id=110),
    ]
    for load_id, rows in (
        ("first", first_rows),
        ("second", second_rows),
        ("second", second_rows),
    ):
        trades_df = make_trades_df(spark, rows)
        id_sketches_df = sketch_tables.add_id_sketches(
            trades_df, str(tmp_path / "ids"), load_id
        )
        size_sketches_df = sketch_tables.add_size_sketches(
            trades_df, str(tmp_path / "sizes"), load_id
        )
    unique_counts_df = sketches.estimate_unique_trades(id_sketches_df).filter(
        "period_name = 'all'"
    )
    assert_rows_equal(unique_counts_df, [("A", "all", 111, 111), ("B", "all", 1, 1)])
    trade_counts_df = sketches.estimate_size_percentiles(size_sketches_df).select(
        "symbol", "trades", "active_hours"
    )
    assert_rows_equal(trade_counts_df, [("A", 111, 2), ("B", 1, 1)])


def test_compaction_drops_only_duplicates_and_can_run_in_place(
    spark, archive, tmp_path
):
    distinct_df = make_bars_df(spark, [bar(0, NAN), bar(0, symbol=None), bar(10, -1.0)])
    maintenance.compact_archive(distinct_df.union(distinct_df), archive)
    maintenance.compact_archive(archive.read(spark), archive)
    assert_rows_equal(archive.read(spark).drop("bar_date"), to_sorted_rows(distinct_df))
    assert len(archive.read(spark).inputFiles()) == 2


def test_compaction_raises_on_data_loss(spark, archive):
    class LossyArchive(BarArchive):
        def replace_dates(self, bars_df):
            super().replace_dates(bars_df.filter("symbol = 'A'"))

    bars_df = make_bars_df(spark, [bar(0), bar(0, symbol="B")])
    with pytest.raises(maintenance.ArchiveIntegrityError):
        maintenance.compact_archive(bars_df, LossyArchive(archive.path))


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(
    spark, archive, tmp_path
):
    archive.replace_dates(
        make_bars_df(spark, [bar(0), bar(10), bar(11), bar(11, symbol=None)])
    )
    unaffected_mtimes = get_data_file_mtimes(
        tmp_path / "archive" / "bar_date=2024-05-06"
    )
    for _ in range(2):
        trades_df = make_trades_df(spark, [make_trade(660, 2.0), make_trade(720, 3.0)])
        maintenance.backfill_archive(trades_df, archive)
        assert_rows_equal(
            archive.read(spark).select("symbol", "window_start", "close"),
            [
                *[
                    ("A", timestamp_at(0), 10.0),
                    ("A", timestamp_at(600), 10.0),
                    (None, timestamp_at(660), 10.0),
                ],
                *[("A", timestamp_at(660), 2.0), ("A", timestamp_at(720), 3.0)],
            ],
        )
    assert (
        unaffected_mtimes
        == get_data_file_mtimes(tmp_path / "archive" / "bar_date=2024-05-06")
        != {}
    )


def test_crash_between_partition_commits_loses_no_bars(spark, archive):
    def read_closes():
        return archive.read(spark).select("window_start", "close")

    archive.replace_dates(make_bars_df(spark, [bar(0), bar(1), bar(10)]))
    trades_df = make_trades_df(spark, [make_trade(60, 2.0), make_trade(660, 3.0)])
    with stopping_before_commit(after=1):
        maintenance.backfill_archive(trades_df, archive)
    maintenance.backfill_archive(trades_df, archive)
    with stopping_before_commit(after=1):
        archive.compact(spark)
    assert_rows_equal(
        read_closes(),
        [
            (timestamp_at(0), 10.0),
            (timestamp_at(60), 2.0),
            (timestamp_at(600), 10.0),
            (timestamp_at(660), 3.0),
        ],
    )


def test_archive_accepts_appends_after_backfill_and_compaction(spark, archive):
    archive.upsert(make_bars_df(spark, [bar(0), bar(1)]))
    maintenance.backfill_archive(make_trades_df(spark, [make_trade(0, 2.0)]), archive)
    superseded = archive.compact(spark)
    assert len(superseded) == 2 and archive.compact(spark) == superseded
    assert len(archive.read(spark).inputFiles()) == 1
    archive.upsert(make_bars_df(spark, [bar(2)]))
    closes_df = archive.read(spark).select("window_start", "close")
    assert_rows_equal(
        closes_df,
        [(timestamp_at(0), 2.0), (timestamp_at(60), 10.0), (timestamp_at(120), 10.0)],
    )


def test_reconciliation_reports_differences_and_repairs_only_missing_or_stale_items(
    spark, tmp_path
):
    final_bars = [bar(minute, 2.675, trade_count=5) for minute in range(6)]
    archived_df = make_bars_df(spark, [*final_bars, bar(0, symbol=None)])
    counts_and_closes = [
        (5, 2.67),
        (4, 1.0),
        (None, 1.0),
        (6, 1.0),
        (5, None),
        (1, 1.0),
    ]
    stored_bars = [
        bar(minute, close, trade_count=count)
        for minute, (count, close) in enumerate(counts_and_closes, start=1)
    ]
    store = bar_store(str(tmp_path / "store"))
    store.load(to_store_items(make_bars_df(spark, stored_bars)))
    assert_rows_equal(
        reconciling.diff_archive_and_store(archived_df, store.read(spark)).drop(
            "symbol"
        ),
        [
            (timestamp_at(0), "only_archive", 5, None),
            (timestamp_at(120), "count_differs", 5, 4),
            (timestamp_at(180), "count_differs", 5, None),
            (timestamp_at(240), "count_differs", 5, 6),
            (timestamp_at(300), "value_differs", 5, 5),
            (timestamp_at(360), "only_store", None, 1),
        ],
    )
    assert maintenance.repair_store(archived_df, store).count() == 3
    assert maintenance.repair_store(archived_df, store).isEmpty()
    closes = [row.close for row in store.read(spark).orderBy("window_start").collect()]
    assert closes == [Decimal("2.67")] * 4 + [1, None, 1]


def test_materialized_writes_to_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    workspace.save_table(
        make_key_value_df(spark, ("a", 1)), workspace.new_folder_path(spark, "test")
    )
    mtimes_before = get_data_file_mtimes(checkpoint_dir)
    with workspace.materialized(make_key_value_df(spark, ("b", 2)), "test") as saved_df:
        assert_rows_equal(saved_df, [("b", 2)])
        assert get_data_file_mtimes(checkpoint_dir).keys() > mtimes_before.keys()
    assert get_data_file_mtimes(checkpoint_dir) == mtimes_before


def test_save_table_overwrites_tables_but_rejects_other_directories(spark, tmp_path):
    for value in (1, 2):
        saved_df = workspace.save_table(
            make_key_value_df(spark, ("a", value)), str(tmp_path / "table")
        )
    with pytest.raises(ValueError, match="no table to overwrite"):
        workspace.save_table(make_key_value_df(spark, ("a", 3)), str(tmp_path))
    assert_rows_equal(saved_df, [("a", 2)])


def test_workspace_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_folder_path(spark, "test")
