from tests.comparing import assert_rows_equal
from tests.rows import (
    timestamp_at,
    frame,
    make_match_event,
    make_feed_message,
    make_topic_df,
    make_topic_record,
    make_trade,
)
from tickbars import schemas
from tickbars.operators import gaps, lateness, reconciling, transport
from tickbars.operators.decoding import decode_valid_trades


def make_records_df(spark, records):
    return frame(spark, schemas.TOPIC_RECORD_SCHEMA, records)


def test_diff_routes_compares_versions_and_ignores_duplicates(spark):
    matching_trade = make_trade(0, None, 2, trade_id=1)
    changed_trade = make_trade(0, trade_id=2)
    topic_trades = [
        matching_trade,
        matching_trade,
        changed_trade,
        make_trade(0, trade_id=3),
        make_trade(0, trade_id=None),
    ]
    shard_trades = [
        {**matching_trade, "quantity": 2.0},
        changed_trade,
        {**changed_trade, "price": None},
        make_trade(0, trade_id=4),
    ]
    assert_rows_equal(
        reconciling.diff_routes(
            make_topic_df(spark, topic_trades), make_topic_df(spark, shard_trades)
        ),
        [
            ("A", 2, "differs", 1, 2),
            ("A", 3, "only_topic", 1, 0),
            ("A", 4, "only_shard", 0, 1),
        ],
    )


def test_route_lag_keeps_negative_lags_and_truncates_microseconds(spark):
    topic_records = [
        make_topic_record(make_trade(1), arrived=seconds)
        for seconds in (0.9, 1.0209, 1.5)
    ]
    lags_df = transport.route_lag(
        make_records_df(spark, topic_records), make_topic_df(spark, [make_trade(None)])
    )
    assert_rows_equal(
        lags_df, [("topic", timestamp_at(-3000), 3, 140.0, 20, 500, 500, 500)]
    )


def test_lateness_depends_only_on_earlier_arrival_minutes(spark, either_join):
    records = [
        make_topic_record(make_trade(90, symbol="B"), arrived=91),
        make_topic_record(make_trade(5, 1.0), arrived=119),
        make_topic_record(make_trade(2, 7.0), arrived=120),
        make_topic_record(make_trade(61), arrived=121),
    ]
    trades_df = decode_valid_trades(make_records_df(spark, records))
    assert_rows_equal(
        lateness.audit_lateness_thresholds(trades_df, [30, 31]),
        [(30, 4, 1, 1), (31, 4, 0, 0)],
    )
    assert_rows_equal(
        lateness.recompute_late_bars(trades_df),
        [("A", timestamp_at(0), 1, 7.0, 7.0, 1.0, 1.0, 2.0, 2, 4.0, 4.0)],
    )


def test_offset_gaps_are_detected_per_partition(spark):
    offsets = (65535, 65536, 70000)
    records = [
        make_topic_record(None, offset, arrived=n) for n, offset in enumerate(offsets)
    ]
    assert_rows_equal(
        gaps.find_offset_gaps(
            make_records_df(
                spark, [*records, make_topic_record(None, 5, partition_no=1)]
            )
        ),
        [("t", 0, 65537, 69999, 4463, timestamp_at(1), timestamp_at(2))],
    )


def test_throughput_includes_malformed_records(spark):
    records = [
        make_topic_record(b"abc", arrived=0.1, record_key=b"\xff"),
        make_topic_record(None, arrived=0.9, record_key=b"\xfe"),
        make_topic_record(b"d", arrived=1, record_key=b"\xff"),
        make_topic_record(None, arrived=60),
    ]
    assert_rows_equal(
        transport.topic_throughput(make_records_df(spark, records)),
        [(timestamp_at(0), 3, 4, 2, 2), (timestamp_at(60), 1, 0, 0, 1)],
    )


def test_shard_load_breaks_top_key_ties_by_code_point(spark):
    arrivals = [("1", "a", 0), ("1", "B", 0.5), ("1", "c", 1), ("2", "a", 0)]
    records = [
        make_topic_record(
            b"xy", arrived=seconds, stream_name="s", shard_id=shard, partition_key=key
        )
        for shard, key, seconds in arrivals
    ]
    assert_rows_equal(
        transport.shard_load(frame(spark, schemas.SHARD_RECORD_SCHEMA, records)),
        [("s", "1", 3, 6, 0.75, 2, "B", 1), ("s", "2", 1, 2, 0.25, 1, "a", 1)],
    )


def test_connection_health_finds_longest_gap_within_and_across_seconds_and_days(spark):
    arrivals_by_connection = {
        1: [0.1, 0.35, 0.4],
        2: [0, 1.5, 2],
        3: [0, 599, 90_000.5],
        4: [3, 3],
        5: [8],
    }
    payloads = (make_match_event(price=None), {"type": "error"}, "{")
    messages = [
        make_feed_message(payload, received=seconds, connection_id=connection_id)
        for connection_id, arrival_times in arrivals_by_connection.items()
        for seconds, payload in zip(arrival_times, payloads, strict=False)
    ]
    assert_rows_equal(
        transport.connection_health(
            frame(spark, schemas.FEED_MESSAGE_SCHEMA, messages)
        ),
        [
            (1, 3, 1, 1, 1, timestamp_at(0.1), timestamp_at(0.4), 0.25),
            (2, 3, 1, 1, 1, timestamp_at(0), timestamp_at(2), 1.5),
            (3, 3, 1, 1, 1, timestamp_at(0), timestamp_at(90_000.5), 89_401.5),
            (4, 2, 0, 1, 1, timestamp_at(3), timestamp_at(3), 0.0),
            (5, 1, 0, 1, 0, timestamp_at(8), timestamp_at(8), None),
        ],
    )
