import json
import math
import random
import statistics
from itertools import pairwise, product

from tests.comparing import assert_rows_equal
from tests.rows import INF, NAN, timestamp_at, epoch_ms_at, make_trade, make_trades_df
from tickbars.jobs.profile import profile_capture
from tickbars.operators import duplicates, gaps, outliers, profiling
from tickbars.operators.trimming import stable_price_ranges
from tickbars.session import default_settings


def brute_force_trim(prices):
    remaining, iterations = sorted(prices), 0
    while True:
        q1, q3 = (
            remaining[math.ceil(len(remaining) / 4) - 1],
            remaining[math.ceil(3 * len(remaining) / 4) - 1],
        )
        inliers = [
            p for p in remaining if q1 - 1.5 * (q3 - q1) <= p <= q3 + 1.5 * (q3 - q1)
        ]
        if inliers == remaining:
            removed_count = len(prices) - len(remaining)
            return (
                iterations,
                len(remaining),
                removed_count,
                remaining[0],
                remaining[-1],
                statistics.fmean(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def test_overview_counts_null_as_a_symbol(spark):
    rows = [
        make_trade(0),
        make_trade(90, symbol="a"),
        make_trade(None, symbol=None),
        make_trade(1, symbol=None),
    ]
    assert_rows_equal(
        profiling.summarise_trades(make_trades_df(spark, rows)),
        [(4, 3, epoch_ms_at(0), epoch_ms_at(90), 90.0, 1.5)],
    )


def test_distinct_id_count_is_exact_across_int64_range(spark):
    ids = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 64, 2**63 - 1]
    rows = [make_trade(0, trade_id=n) for n in ids] + [
        make_trade(0, trade_id=None, symbol=None)
    ]
    counts_df = duplicates.count_distinct_trade_ids(make_trades_df(spark, rows))
    assert_rows_equal(counts_df, [("A", 8, 9), (None, 0, 1)])


def test_symbol_stats_ignore_non_finite_values(spark):
    null_trade = make_trade(0, None, None, None, None)
    rows = [
        make_trade(0, 1.0),
        make_trade(0, 3.0, INF),
        make_trade(0, NAN, 2.0, 2),
        null_trade,
    ]
    assert_rows_equal(
        profiling.symbol_stats(make_trades_df(spark, rows)),
        [("A", 3, 2, 1.0, 3.0, 2.0, math.sqrt(2), 1.5), (None, 1, 0, *[None] * 5)],
    )


def test_null_report_does_not_count_nan_or_empty_strings(spark):
    trades_df = make_trades_df(
        spark, [make_trade(0, NAN, symbol=""), make_trade(0, None)]
    )
    assert_rows_equal(
        profiling.null_report(trades_df.select("symbol", "price")),
        [("symbol", 0, 100.0, True), ("price", 1, 50.0, False)],
    )


def test_dedup_keeps_earliest_captured_record_with_nulls_last(spark):
    rows = [
        make_trade(0, 1.0, capture_time=None),
        make_trade(0, NAN, capture_time=7),
        make_trade(0, 3.0, capture_time=7),
        make_trade(0, 2.0, capture_time=8),
        make_trade(None, None, None, None, None),
        make_trade(5, None, None, None, None),
    ]
    deduplicated_df = duplicates.first_copies(make_trades_df(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("symbol", "price", "trade_time", "copies"),
        [("A", 3.0, epoch_ms_at(0), 4), (None, None, epoch_ms_at(5), 2)],
    )


def test_duplicates_conflict_only_when_content_differs(spark):
    equivalent = [
        make_trade(0, None, capture_time=1),
        make_trade(0, NAN, capture_time=2),
    ]
    conflicting = [
        make_trade(0, 1.0, trade_id=2),
        make_trade(0, None, trade_id=2),
        make_trade(0, trade_id=2),
    ]
    without_id = [make_trade(0, 1.0, trade_id=None), make_trade(0, 2.0, trade_id=None)]
    report_df = duplicates.duplicate_report(
        make_trades_df(spark, equivalent + conflicting + without_id)
    )
    assert_rows_equal(report_df, [("A", 7, 3, 4, 400 / 7, 3, 1)])


def test_edge_case_values_conflict_unless_equivalent(spark):
    float_groups = [
        [None, NAN, INF, -INF],
        [0.0, -0.0],
        [5e-324],
        [-1.7e308],
        [1.7e308],
    ]
    equivalence_groups = {
        "price": float_groups,
        "quantity": float_groups,
        "trade_time": [[None], [0], [-(2**63)], [2**63 - 2], [2**63 - 1]],
        "buyer_maker": [[None], [False], [True]],
    }
    complete_trade = make_trade(0)
    null_trade = make_trade(None, None, None, buyer_maker=None)
    rows, expected = [], []
    for base_trade, (column, groups) in product(
        [complete_trade, null_trade], equivalence_groups.items()
    ):
        values = [
            (group_id, value)
            for group_id, group in enumerate(groups)
            for value in group
        ]
        for (group_id, value), (other_group_id, other_value) in product(
            values, repeat=2
        ):
            symbol = f"{len(expected)}: {column} {value}, {other_value}"
            rows += [
                {**base_trade, "symbol": symbol, column: x}
                for x in (value, other_value)
            ]
            expected.append((symbol, 2, 1, 1, 50.0, 2, int(group_id != other_group_id)))
    assert_rows_equal(
        duplicates.duplicate_report(make_trades_df(spark, rows).repartition(3)),
        expected,
    )


def test_duplicate_report_groups_null_keys_and_handles_empty_input(spark):
    null_trade = make_trade(None, None, None, None, None, buyer_maker=None)
    rows = [null_trade] * 3 + [
        make_trade(0, symbol=None),
        make_trade(1, symbol=None),
        make_trade(0, symbol=""),
    ]
    assert_rows_equal(
        duplicates.duplicate_report(make_trades_df(spark, rows)),
        [(None, 5, 2, 3, 60.0, 3, 1), ("", 1, 1, 0, 0.0, 1, 0)],
    )
    assert_rows_equal(duplicates.duplicate_report(make_trades_df(spark, [])), [])


def test_price_equal_to_iqr_fence_is_not_an_outlier(spark, either_join):
    dispersed_rows = [
        make_trade(0, price) for price in (-1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5, NAN)
    ]
    zero_iqr_rows = [
        make_trade(0, price, symbol="B") for price in (1.0, 1.0, 1.0, 1.01)
    ]
    counts_df = outliers.count_outliers(
        make_trades_df(
            spark, [*dispersed_rows, *zero_iqr_rows, make_trade(0, symbol=None)]
        )
    )
    assert_rows_equal(
        outliers.with_total_outliers(counts_df),
        [
            ("A", 8, 2.0, 3.0, 4.0, 2.0, -1.0, 7.0, 1, 2),
            ("B", 4, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1, 2),
        ],
    )


def test_hourly_outliers_use_per_hour_fences(spark):
    rows = (
        [make_trade(0, 1.0)] * 8
        + [make_trade(1, 9.0)] * 2
        + [make_trade(600, 9.0), make_trade(None, 99.0)]
    )
    assert_rows_equal(
        outliers.find_hourly_outliers(make_trades_df(spark, rows)),
        [("A", timestamp_at(-3000), 1, epoch_ms_at(1), 9.0, 1.0, 1.0)] * 2,
    )


def test_trimming_matches_brute_force_when_symbol_spans_partitions(spark):
    rng = random.Random(3)
    prices_by_symbol = {
        "many": [round(rng.lognormvariate(0, 0.7), 1) for _ in range(300)],
        "few": [1.0, 1.0, 1.0, 2.0, 50.0],
        "one": [3.0],
    }
    rows = [
        make_trade(0, price, symbol=symbol)
        for symbol, prices in prices_by_symbol.items()
        for price in [*prices, NAN]
    ]
    expected = [
        (symbol, *brute_force_trim(prices))
        for symbol, prices in prices_by_symbol.items()
    ]
    assert expected[0][1] > 1
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(stable_price_ranges(make_trades_df(spark, rows)), expected)


def test_lag_percentiles_are_not_interpolated(spark):
    rows = [
        make_trade(0, capture_time=epoch_ms_at(0) + lag) for lag in range(-9, 91)
    ] + [make_trade(0), make_trade(None)]
    assert_rows_equal(
        profiling.capture_lag(make_trades_df(spark, rows)), [(100, 40.5, 40, 85, 89)]
    )


def test_lag_stats_are_null_without_capture_time_column(spark):
    trades_df = make_trades_df(spark, [make_trade(0)]).drop("capture_time")
    assert_rows_equal(profiling.capture_lag(trades_df), [(0, None, None, None, None)])


def test_quality_score_weights_duplicates_outliers_and_missing_values(spark):
    rows = [make_trade(0, 99.0 if n < 2 else 1.0, trade_id=n) for n in range(99)]
    scores_df = profiling.quality_scores(
        make_trades_df(spark, [*rows, make_trade(0, quantity=NAN)])
    )
    assert_rows_equal(scores_df, [("A", 100, 0.99, 0.99, 0.98, 99.1, 98.7)])


def test_id_gaps_include_adjacent_trade_times(spark):
    rows = [make_trade(n, trade_id=n // 2) for n in (2, 4, 5, 12, 13)] + [
        make_trade(None, trade_id=2**50)
    ]
    assert_rows_equal(
        gaps.trade_id_gaps(
            make_trades_df(spark, [*rows, make_trade(0, trade_id=4, symbol="B")])
        ),
        [
            ("A", 3, 5, 3, epoch_ms_at(5), epoch_ms_at(12)),
            ("A", 7, 2**50 - 1, 2**50 - 7, epoch_ms_at(13), None),
        ],
    )


def test_id_gaps_match_brute_force_with_duplicates_across_partitions(spark):
    rng = random.Random(5)
    contiguous_ids = range(-640, -256)
    isolated_ids = [-128, 127, 129, 256]
    candidate_ids = range(300, 1500)
    ids = [*contiguous_ids, *isolated_ids, *sorted(rng.sample(candidate_ids, 1000))]
    times_by_id = {n: rng.choices(range(100), k=rng.randint(1, 3)) for n in ids}
    rows = [make_trade(seconds, trade_id=n) for n in ids for seconds in times_by_id[n]]
    assert_rows_equal(
        gaps.trade_id_gaps(make_trades_df(spark, rows).repartition(5)),
        [
            (
                "A",
                prev_id + 1,
                next_id - 1,
                next_id - prev_id - 1,
                epoch_ms_at(max(times_by_id[prev_id])),
                epoch_ms_at(min(times_by_id[next_id])),
            )
            for prev_id, next_id in pairwise(ids)
            if next_id - prev_id > 1
        ],
    )


def test_id_gaps_ignore_nulls_and_handle_int64_extremes(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    null_key_rows = [
        make_trade(0, trade_id=None),
        make_trade(0, symbol=None),
        make_trade(0, trade_id=9, symbol=None),
    ]
    null_time_rows = [
        make_trade(None),
        make_trade(1),
        make_trade(None, trade_id=3),
        make_trade(None, trade_id=3),
    ]
    extreme_id_rows = [
        make_trade(2, trade_id=n, symbol="")
        for n in (min_id, min_id + 2, max_id - 1, max_id)
    ]
    assert_rows_equal(
        gaps.trade_id_gaps(
            make_trades_df(spark, null_key_rows + null_time_rows + extreme_id_rows)
        ),
        [
            ("A", 2, 2, 1, epoch_ms_at(1), None),
            ("", min_id + 1, min_id + 1, 1, epoch_ms_at(2), epoch_ms_at(2)),
            ("", min_id + 3, max_id - 2, None, epoch_ms_at(2), epoch_ms_at(2)),
        ],
    )
    assert_rows_equal(gaps.trade_id_gaps(make_trades_df(spark, [])), [])


def test_profile_handles_corrupt_lines_and_omits_missing_lag(spark, tmp_path, capsys):
    (tmp_path / "capture").mkdir()
    (tmp_path / "capture" / "empty.jsonl").touch()
    # The truncated line is synthetic test data.
    lines = [
        json.dumps(make_trade(0)),
        "",
        json.dumps(make_trade(30)),
        '{"symbol": "A", "pri',
    ]
    (tmp_path / "capture" / "old.jsonl").write_text("\n".join(lines))
    profile = profile_capture(
        spark, str(tmp_path / "capture"), str(tmp_path / "profile")
    )
    assert_rows_equal(
        profile.summary, [(3, 2, 30.0, 1, 9, 0, None, None, None, None, 90.0)]
    )
    saved_df = spark.read.parquet(str(tmp_path / "profile" / "symbol_stats"))
    assert_rows_equal(
        saved_df.select("symbol", "records", "unique_trades"),
        [("A", 2, 1), (None, 1, 0)],
    )
    profile.show()
    report = capsys.readouterr().out
    assert "Price fences by symbol" in report and "Capture lag" not in report


def test_report_shows_all_symbols_and_discovered_fields(spark, tmp_path, capsys):
    lines = [
        json.dumps(make_trade(0, symbol=f"SYMBOL{n}", venue=None)) for n in range(60)
    ]
    (tmp_path / "capture.jsonl").write_text("\n".join(lines))
    profile_capture(
        spark, str(tmp_path / "capture.jsonl"), str(tmp_path / "profile")
    ).show()
    report = capsys.readouterr().out
    assert (
        report.count("SYMBOL") == 2 * 60 and "venue | 60 | 60 | 0.0 | false" in report
    )
