"""Validate the built-in queries against reference SQL on recorded tables."""

import bisect
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, connect, to_sorted_rows
from tests.rows import make_arrow_table
from tickbars.plans import ingest, market, quality, streams
from tickbars.plans.catalog import all_queries
from tickbars.plans.equivalent_sql import equivalent_sql, queries_with_sql
from tickbars.sources.tables import TABLE_SCHEMAS

# Summary queries that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "capture_lag_approx": 1,
    "capture_profile_job": 1,
    "late_trade_audit": 6,
    "profile_nulls": 7,
    "profile_overview": 1,
    "quality_score_overall": 1,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def database(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(spark, queries_with_sql(), data_dir)


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        (tables_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(schema, []),
            tables_dir / f"{name}.parquet" / "part.parquet",
        )
    return run_queries_concurrently(spark, all_queries(), str(tables_dir))


def run_queries_concurrently(spark, query_names, data_dir):
    """Run the queries in a thread pool and return their completed futures, keyed by name.

    The queries share one Spark session to save time, which must not affect their results.
    """

    def run_query(name):
        return all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def fetch_sorted_values(database, column, condition):
    relation = database.sql(
        f"SELECT symbol, list({column} ORDER BY {column}) FROM captured_trades "
        f"WHERE symbol IS NOT NULL AND isfinite({column}) AND {condition} GROUP BY symbol"
    )
    return dict(relation.fetchall())


def assert_items_match_rounded_bars(items, bars):
    """Assert that store items match the bars within rounding tolerance.

    Floating-point sums may differ in their last bits, so a mean at a tie may round either way.
    """
    assert len(items) == len(bars)
    tolerances = [0.005] * 4 + [0.0000005, 0, 0.005, 0.005]
    for item, (symbol, start, end, *metrics) in zip(items, bars, strict=True):
        assert item[:3] == (
            symbol,
            f"{start:%Y-%m-%dT%H:%M:%SZ}",
            f"{end:%Y-%m-%dT%H:%M:%SZ}",
        )
        assert [f"{price:.2f}" for price in item[3:7]] == [
            f"{price:.2f}" for price in metrics[:4]
        ]
        for stored, exact, tolerance in zip(item[3:], metrics, tolerances, strict=True):
            assert (stored is None) == (exact is None)
            assert exact is None or abs(
                float(stored) - exact
            ) <= tolerance + 1e-9 * abs(exact)


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_shard_bars_job_stores_all_bars_rounded(spark, data_dir, database):
    expected_bars = to_sorted_rows(
        database.sql(equivalent_sql("parts/shard_bars")).to_arrow_table()
    )
    assert_items_match_rounded_bars(
        to_sorted_rows(streams.shard_bars_job(spark, data_dir)), expected_bars
    )


def test_stream_dedup_emits_one_source_row_per_trade(spark, data_dir, database):
    source_rows = database.sql(
        "SELECT symbol, price, quantity, trade_time, buyer_maker, trade_id "
        f"FROM ({equivalent_sql('parts/decoded_shards')}) "
        "WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time IS NOT NULL"
    ).fetchall()
    deduplicated_rows = to_sorted_rows(streams.stream_dedup_trades(spark, data_dir))
    assert set(deduplicated_rows) <= set(source_rows)
    assert sorted((row[0], row[-1]) for row in deduplicated_rows) == sorted(
        {(src[0], src[-1]) for src in source_rows}
    )


def test_deduplicated_bars_count_each_trade_once(spark, data_dir, database):
    trade_counts = {
        row[:2]: row[8]
        for row in to_sorted_rows(streams.stream_dedup_bars(spark, data_dir))
    }
    trades = database.sql(
        "SELECT symbol, list(DISTINCT date_trunc('minute', to_timestamp(trade_time // 1000))) "
        f"FROM ({equivalent_sql('parts/decoded_shards')}) "
        f"WHERE {equivalent_sql('parts/is_usable')} "
        "GROUP BY symbol, trade_id, if(trade_id IS NULL, (trade_time, price, quantity), NULL)"
    ).fetchall()
    min_counts = defaultdict(int)
    max_counts = defaultdict(int)
    for symbol, minutes in trades:
        for minute in minutes:
            min_counts[symbol, minute] += len(minutes) == 1
            max_counts[symbol, minute] += 1
    last_closed_minute = max(minute for _, minute in trade_counts)
    for key in max_counts.keys() | trade_counts.keys():
        assert (
            key[1] > last_closed_minute
            or min_counts[key] <= trade_counts.get(key, 0) <= max_counts[key]
        )


def test_all_valid_capture_lines_are_published_to_shards(spark, data_dir, database):
    accepted_df = ingest.capture_to_shards_job(spark, data_dir)
    expected = database.sql(
        "SELECT symbol, count(*), count(DISTINCT trade_id), min(trade_time), max(trade_time) "
        f"FROM ({equivalent_sql('parts/decoded_lines')}) "
        "WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY symbol"
    ).fetchall()
    assert_rows_equal(
        accepted_df.where("largest_call between 1 and 500").drop("largest_call"),
        expected,
    )


def test_approx_price_quartiles_are_within_one_percent_rank_error(
    spark, data_dir, database
):
    prices = fetch_sorted_values(database, "price", "true")
    estimates = quality.price_quartiles_approx(spark, data_dir).collect()
    assert {row.symbol: row.prices for row in estimates} == {
        s: len(p) for s, p in prices.items()
    }
    for symbol, n, *quartiles in estimates:
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect.bisect_left(prices[symbol], price) + 1
            max_rank = bisect.bisect_right(prices[symbol], price)
            assert (
                min_rank <= max_rank
                and min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + 0.01 * n + 1
            )


def test_approx_size_percentiles_are_within_two_percent_rank_error(
    spark, data_dir, database
):
    sizes = fetch_sorted_values(
        database, "quantity", "quantity > 0 AND trade_time IS NOT NULL"
    )
    estimates = quality.trade_size_percentiles_approx(spark, data_dir).collect()
    assert {row.symbol: row.trades for row in estimates} == {
        s: len(q) for s, q in sizes.items()
    }
    for symbol, n, _, *percentiles in estimates:
        for quantile, size in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(1, math.floor((quantile - 0.02) * n))
            max_rank = min(n, math.ceil((quantile + 0.02) * n + 1))
            assert sizes[symbol][min_rank - 1] <= size <= sizes[symbol][max_rank - 1]


def test_approx_unique_trade_counts_are_within_five_percent(spark, data_dir, database):
    exact_counts = database.sql(
        "SELECT symbol, period, count(*), count(DISTINCT trade_id) FROM ("
        "SELECT *, unnest([epoch_ms(trade_time)::DATE::VARCHAR, 'all']) AS period "
        "FROM captured_trades WHERE symbol IS NOT NULL AND trade_id + trade_time IS NOT NULL"
        ") GROUP BY ALL"
    ).to_arrow_table()
    estimates = to_sorted_rows(quality.unique_trades_approx(spark, data_dir))
    for estimate, expected in zip(estimates, to_sorted_rows(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=3)


def test_volume_forecast_outperforms_previous_minute_baseline(spark, data_dir):
    forecast_pdf = (
        market.volume_forecast(spark, data_dir).drop("window_start").toPandas()
    )
    mse = (
        forecast_pdf[["predicted", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .pow(2)
        .mean()
    )
    assert len(forecast_pdf) > 500 and mse.predicted < mse.baseline


def test_each_archived_symbol_is_assigned_to_one_of_four_clusters(
    spark, data_dir, database
):
    clusters_df = market.symbol_clusters(spark, data_dir)
    expected_features = database.sql(
        "SELECT symbol, ln(count(*)), ln(avg(trade_count)), avg((high - low) / close) "
        f"FROM ({equivalent_sql('parts/finite_bars')}) WHERE symbol IS NOT NULL "
        "AND high > 0 AND low > 0 AND close > 0 AND trade_count > 0 GROUP BY symbol"
    ).fetchall()
    assert_rows_equal(clusters_df.drop("cluster_no"), expected_features)
    assert {row.cluster_no for row in clusters_df.collect()} == {0, 1, 2, 3}


def test_all_trades_are_scored_and_anomaly_rate_is_low(spark, data_dir, database):
    scored_pdf = quality.trade_anomaly_scores(spark, data_dir).toPandas()
    assert [(len(scored_pdf),)] == database.sql(
        "SELECT count(*) FROM captured_trades"
    ).fetchall()
    assert 0 < scored_pdf.anomalous.mean() < 0.05
