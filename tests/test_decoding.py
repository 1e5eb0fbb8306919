"""Decoding tests. All malformed payloads and frames are synthetic."""

import json

from tests.comparing import assert_rows_equal
from tests.rows import (
    timestamp_at,
    frame,
    make_match_event,
    make_feed_message,
    epoch_ms_at,
    make_topic_df,
    make_trade,
    make_trades_df,
)
from tickbars import schemas
from tickbars.jobs.cleaning import validate
from tickbars.operators import decoding, feed
from tickbars.operators.census import profile_json_fields, count_field_nulls

VALID_PAYLOAD = json.dumps(make_trade(0)).encode()
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"12",
    b"plain text",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:12],
    VALID_PAYLOAD + b" x",
    VALID_PAYLOAD + b"}",
    VALID_PAYLOAD + b"]",
    VALID_PAYLOAD + b",null] junk",
    VALID_PAYLOAD + b",{}]",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + b"," + VALID_PAYLOAD,
    VALID_PAYLOAD + b"," + VALID_PAYLOAD + b"]",
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b'"A"', b'"\xff"'),
]


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def make_lines_df(spark, *texts, file_name="f"):
    rows = [{"file_name": file_name, "line_text": text} for text in texts]
    return frame(spark, schemas.CAPTURE_LINE_SCHEMA, rows)


def normalise_contents(spark, *contents):
    rows = [
        make_feed_message(content, n, received=1.0019)
        for n, content in enumerate(contents)
    ]
    return feed.normalise_messages(frame(spark, schemas.FEED_MESSAGE_SCHEMA, rows))


def test_malformed_payloads_decode_to_nulls(spark):
    decoded = decoding.decode_records(make_topic_df(spark, MALFORMED_PAYLOADS))
    assert_rows_equal(
        decoded.select("decodable", *schemas.TRADE_SCHEMA.names),
        [(False, *[None] * 6)] * len(MALFORMED_PAYLOADS),
    )


def test_decodability_of_mutated_json_matches_python_parser(spark):
    valid_json = r'{"symbol": "\u00c9", "price": 1.5, "trade_id": ["7", {"a": 1}], "other": {"b": [2]}}'
    mutations = [
        valid_json[:position] + inserted + valid_json[position + num_removed :]
        for position in range(len(valid_json))
        for num_removed in (0, 1, 5, len(valid_json))
        for inserted in ("", *'"\\,:{}[]x0\t')
    ]
    valid_objects = [text for text in mutations if is_json_object(text)]
    lines = make_lines_df(spark, *mutations)
    decoded = decoding.decode_lines(lines).filter("decodable")
    assert_rows_equal(decoded.select("line_text"), [(text,) for text in valid_objects])
    field_count = sum(len(json.loads(text)) for text in valid_objects)
    assert_rows_equal(
        profile_json_fields(lines).groupBy().sum("records"), [(field_count,)]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = {
        "symbol": [12, -1.5, True, {"a": 1}, ["A"], float("nan")],
        "price": ["1.5", "NaN", "", True, {"price": 2}, float("inf")],
        "trade_time": [12.0, "12", 10**20],
        "buyer_maker": ["true", 1],
    }
    cases = [
        (name, value) for name, values in invalid_values.items() for value in values
    ]
    records = make_topic_df(
        spark, [{**make_trade(0), name: value} for name, value in cases]
    )
    assert_rows_equal(
        decoding.decode_records(records).select(*schemas.TRADE_SCHEMA.names),
        [tuple({**make_trade(0), name: None}.values()) for name, _ in cases],
    )


def test_symbol_accepts_strings_resembling_other_json_types(spark):
    texts = ["12", "true", "{}", "", " é ", '"', "1INCH", "NaN"]
    records = make_topic_df(spark, [make_trade(0, symbol=text) for text in texts])
    assert_rows_equal(
        decoding.decode_records(records).select("symbol"), [(text,) for text in texts]
    )


def test_decoding_ignores_field_order_whitespace_and_unknown_fields(spark):
    payload = b' {"extra": {"price": 9}, "PRICE": 8, "quantity": 2,\n"symbol": "A"} '
    decoded = decoding.decode_records(make_topic_df(spark, [payload]))
    assert_rows_equal(decoded.select("symbol", "price", "quantity"), [("A", None, 2.0)])


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        make_trade(0, 0.1 + 0.2, 1e-9, 2**63 - 1, 'é"\\\n📉'),
        make_trade(None, None, None, None, None),
    ]
    payload = decoding.trade_to_json().cast("binary").alias("payload")
    encoded = make_trades_df(spark, rows).select(payload)
    decoded = decoding.decode_records(encoded).select(*schemas.TRADE_SCHEMA.names)
    assert [row.asDict() for row in decoded.collect()] == rows


def test_parsing_skips_blank_lines_and_keeps_corrupt_records(spark):
    trades = decoding.parse_captured_trades(
        make_lines_df(spark, "", " \t", "{cut", VALID_PAYLOAD.decode())
    )
    assert_rows_equal(trades.select("symbol"), [(None,), ("A",)])


def test_validation_splits_records_into_valid_and_quarantined(spark, tmp_path):
    valid_trade = make_trade(0, -1.0, 0.0, None, "")
    invalid_payloads = [
        b"\xff",
        {},
        make_trade(None, "1"),
        make_trade(0, 1.0, None),
        make_trade(0, trade_time=2**62),
    ]
    records = make_topic_df(spark, [*invalid_payloads, valid_trade])
    result = validate(records, str(tmp_path / "trades"), str(tmp_path / "quarantine"))
    reasons = [
        "undecodable",
        "bad_symbol",
        "bad_price",
        "bad_quantity",
        "bad_trade_time",
    ]
    assert_rows_equal(
        result.quarantine.select("record_offset", "reason"), list(enumerate(reasons))
    )
    assert result.quarantine.drop("reason").exceptAll(records).isEmpty()
    assert_rows_equal(
        result.trades.select(*schemas.TRADE_SCHEMA.names), [tuple(valid_trade.values())]
    )
    assert result.rejected == dict.fromkeys(reasons, 1)


def test_match_events_are_normalised_to_captured_trades(spark):
    messages = normalise_contents(
        spark,
        make_match_event(0.1239, product_id="A-PERP-USD", side="sell"),
        make_match_event(0, price=-3, size=1e-3, side="SELL"),
        make_match_event(type="Match"),
        {"type": "heartbeat"},
    )
    assert_rows_equal(
        feed.accepted_trades(messages).select(*schemas.CAPTURED_TRADE_SCHEMA.names),
        [
            ("APERPUSD", 1.5, 2.0, epoch_ms_at(0.123), True, 1, epoch_ms_at(1.001)),
            ("AUSD", -3.0, 0.001, epoch_ms_at(0), False, 1, epoch_ms_at(1.001)),
        ],
    )
    assert feed.rejected_messages(messages).isEmpty()


def test_rejection_reason_is_first_failed_check(spark):
    cases = {
        "undecodable": '{"type": "match"',
        "bad_product": make_match_event(product_id=7, price=None),
        "bad_price": make_match_event(price="1,5", size=None),
        "bad_size": make_match_event(size="NaN", time=None),
        "bad_time": make_match_event(time="2024-02-30T00:00:00Z", side=None),
        "bad_side": make_match_event(side=None, trade_id=None),
        "bad_trade_id": make_match_event(trade_id="1"),
    }
    messages = normalise_contents(spark, *cases.values())
    rejected = feed.rejected_messages(messages)
    assert_rows_equal(rejected.select("message_id", "reason"), list(enumerate(cases)))
    assert feed.accepted_trades(messages).isEmpty()


def test_control_messages_are_truncated_by_code_points(spark):
    text = '{"type": "error", "message": "' + "📉" * 300 + '"}'
    messages = normalise_contents(
        spark, text, {"inner": {"type": "error"}}, {"type": "Error"}
    )
    assert_rows_equal(
        feed.control_messages(messages),
        [(0, 1, timestamp_at(1.0019), "error", text[:200])],
    )


def test_field_profile_infers_types_from_json_literals(spark):
    expected_types = {
        '"1.5"': "string",
        '"\\"\\\\"': "string",
        "12.0": "float",
        "1e3": "float",
        "1e999": "float",
        "-0": "integer",
        "9" * 50: "integer",
        "false": "boolean",
        "null": "null",
        '["x"]': "array",
        '{"a": 1, "a": 2}': "object",
    }
    line = (
        "{"
        + ", ".join(f'"f{n}": {literal}' for n, literal in enumerate(expected_types))
        + "}"
    )
    assert_rows_equal(
        profile_json_fields(make_lines_df(spark, line, line[:-1], f"[{line}]")),
        [
            (f"f{n}", json_type, 1, 1, "f")
            for n, json_type in enumerate(expected_types.values())
        ],
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    lines = make_lines_df(
        spark, '{"": 1, "a": 1, "a": "x"}', '{"a": ""}', file_name="b"
    )
    assert_rows_equal(
        profile_json_fields(
            lines.union(make_lines_df(spark, '{"\\u0061": "y"}', "{}", file_name="B"))
        ),
        [("", "integer", 1, 1, "b"), ("a", "string", 3, 2, "B")],
    )


def test_payload_cannot_escape_json_array_wrapper(spark):
    payload = json.dumps(make_match_event()) + ",null] junk"
    assert_rows_equal(
        normalise_contents(spark, payload).select("reason"), [("undecodable",)]
    )
    assert_rows_equal(
        decoding.decode_lines(make_lines_df(spark, payload)).select("decodable"),
        [(False,)],
    )
    assert_rows_equal(profile_json_fields(make_lines_df(spark, payload)), [])


def test_nulls_are_counted_for_every_observed_field(spark):
    lines = [
        '{"a": 0, "b": null}',
        '{"a": 1, "\\u0061": null, "A": ""}',
        "{cut",
        '{"a": {}}',
    ]
    assert_rows_equal(
        count_field_nulls(make_lines_df(spark, *lines, " \t")),
        [("a", 4, 2, 50.0, False), ("b", 4, 4, 0.0, False), ("A", 4, 3, 25.0, False)],
    )
