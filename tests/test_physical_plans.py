"""Check physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from tests.rows import bar, make_bars_df, make_trade, make_trades_df
from tickbars.operators import serving
from tickbars.operators.bars import PARTIAL_BAR_SCHEMA, to_store_items
from tickbars.plans.catalog import all_queries
from tickbars.sinks.archive import BarArchive
from tickbars.sinks.keyed_table import bar_store
from tickbars.streaming.bar_job import BarJob
from tickbars.workspace import empty_dataframe


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that gets the formatted plan of a DataFrame or named catalog query."""

    def explain(query):
        is_query_name = isinstance(query, str)
        df = (
            all_queries()[query](spark, f"{data_root}/sf0.001")
            if is_query_name
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operators(plan):
    """Return the plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_shuffle_columns(plan):
    """Return the input column names of each shuffle, from the scan upwards."""
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "name", ["trade_bars_1m", "trade_bars_by_width", "order_flow_bars"]
)
def test_trades_are_hash_aggregated_without_sort_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    first_stage = get_operators(plan)[: get_operators(plan).index("Exchange")]
    assert first_stage[-1] == "HashAggregate" and "Sort" not in first_stage
    assert re.search(r"PushedFilters: .*IsNotNull\(trade_time\)", plan)
    assert "capture_time" not in plan


@pytest.mark.parametrize(
    "name", ["decode_topic_trades", "feed_trades", "capture_schema_census"]
)
def test_json_fields_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"from_json\(ArrayType\((?!StructType\(\))", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", " ".join(get_operators(plan)))


@pytest.mark.parametrize("name", ["serve_latest_bars", "headline_stats"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    operators = get_operators(plan_of(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "archive_rollup",
        "daily_volatility",
        "feed_connection_health",
        "hourly_outlier_trades",
        "top_movers",
        "topic_offset_gaps",
        "trade_id_gaps",
        "watchlist_correlation",
    ],
)
def test_plan_avoids_single_partition_cartesian_product_and_nested_loop_join(
    plan_of, name
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["archive_rollup", "daily_volatility", "volume_spike_bars"]
)
def test_bars_are_shuffled_once_to_deduplicate_and_once_by_day(plan_of, name):
    assert get_operators(plan_of(name)).count("Exchange") == 2


def test_offset_gaps_query_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("topic_offset_gaps")


def test_trade_id_gaps_query_shuffles_timestamps_once_without_broadcast(plan_of):
    plan = plan_of("trade_id_gaps")
    timestamp_shuffles = [
        columns
        for columns in get_shuffle_columns(plan)
        if re.search("_time|_ms", " ".join(columns))
    ]
    assert [set(columns) for columns in timestamp_shuffles] == [
        {"symbol", "trade_id", "trade_time"}
    ]
    assert "ShuffledHashJoin" in get_operators(plan) and "Broadcast" not in plan


def test_duplicates_are_hash_aggregated_to_narrow_rows_before_shuffle(plan_of):
    plan = plan_of("profile_duplicates")
    assert get_shuffle_columns(plan)[0][2:] == ["count"] * 3 + ["min"] * 4 + ["max"] * 4
    assert "Sort" not in plan and get_operators(plan).count("Scan") == 1


def test_symbol_filter_is_pushed_down_to_every_store_scan(spark, plan_of, tmp_path):
    store = bar_store(str(tmp_path / "store"))
    for minute in range(3):
        store.upsert(to_store_items(make_bars_df(spark, [bar(minute)])))
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(serving.get_symbol_chart(store.read(spark), "a"))
    )
    assert pushed_filters and all(
        "EqualTo(symbol,A)" in filters for filters in pushed_filters
    )


def test_store_read_scans_change_files_once(spark, plan_of, tmp_path):
    store = bar_store(str(tmp_path / "store"))
    for minute in range(3):
        store.upsert(to_store_items(make_bars_df(spark, [bar(minute)])))
    items = store.read(spark)
    assert len(items.collect()) == 3
    assert plan_of(items).split("Initial Plan")[0].count("Scan parquet") == 2


def test_archive_read_prunes_date_partitions(spark, tmp_path):
    archive = BarArchive(str(tmp_path / "archive"))
    archive.replace_dates(make_bars_df(spark, [bar(0), bar(10)]))
    single_date_df = archive.read(spark, dates=[bar(10)["window_start"].date()])
    assert single_date_df.count() == 1
    assert ["bar_date=2024-05-07" in file for file in single_date_df.inputFiles()] == [
        True
    ]


def test_dashboard_pushes_down_symbol_filter(plan_of):
    pushed_filters = re.findall("PushedFilters: .*", plan_of("dashboard_refresh_job"))
    assert pushed_filters and all(
        "In(symbol, " in filters for filters in pushed_filters
    )


def test_bar_job_does_not_sort_raw_trades(spark, plan_of):
    empty_bars = empty_dataframe(spark, PARTIAL_BAR_SCHEMA).selectExpr(
        "*", "0L AS added"
    )
    operators = get_operators(
        plan_of(BarJob("").merge(make_trades_df(spark, [make_trade(0)]), empty_bars, 0))
    )
    first_stage = operators[: operators.index("Exchange")]
    assert first_stage[-1] == "HashAggregate" and "Sort" not in first_stage
