"""Builders for small test inputs. All test symbols, trades and corrupt payloads are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickbars import schemas
from tickbars.sources.streams import folder_stream
from tickbars.streaming.runner import RunSettings, run

# Test times are offsets in seconds from this timestamp, which is ten minutes before midnight.
START = datetime(2024, 5, 6, 23, 50, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float | None) -> int | None:
    return None if seconds is None else round(timestamp_at(seconds).timestamp() * 1000)


def make_trade(
    seconds, price=1.0, quantity=1.0, trade_id=1, symbol="A", **other
) -> dict:
    return {
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "trade_time": epoch_ms_at(seconds),
        "buyer_maker": False,
        "trade_id": trade_id,
        **other,
    }


def bar(minute, close=10.0, symbol="A", **other) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close", "vwap", "avg_price"), close)
    window = {
        "window_start": timestamp_at(60 * minute),
        "window_end": timestamp_at(60 * minute + 60),
    }
    return {
        "symbol": symbol,
        **window,
        **prices,
        "volume": 1.0,
        "trade_count": 1,
        **other,
    }


def make_match_event(seconds=0, **other) -> dict:
    return {
        "type": "match",
        "product_id": "A-USD",
        "price": "1.5",
        "size": "2",
        "side": "buy",
        "trade_id": 1,
        "time": timestamp_at(seconds).isoformat(),
        **other,
    }


def encode_payload(payload) -> bytes | None:
    return json.dumps(payload).encode() if isinstance(payload, dict) else payload


def make_topic_record(payload, offset=0, arrived=0, **other) -> dict:
    position = {"topic": "t", "partition_no": 0, "record_offset": offset}
    return {
        "payload": encode_payload(payload),
        **position,
        "arrived_at": timestamp_at(arrived),
        **other,
    }


def make_feed_message(payload, message_id=0, received=0, connection_id=1) -> dict:
    return {
        "message_id": message_id,
        "connection_id": connection_id,
        "received_at": timestamp_at(received),
        "message_text": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_trades_df(spark, rows):
    return frame(spark, schemas.CAPTURED_TRADE_SCHEMA, rows)


def make_bars_df(spark, rows):
    return frame(spark, schemas.BAR_SCHEMA, rows)


def make_topic_df(spark, payloads):
    records = [
        make_topic_record(payload, offset) for offset, payload in enumerate(payloads)
    ]
    return frame(spark, schemas.TOPIC_RECORD_SCHEMA, records)


class FileStreamFixture:
    """File stream source for tests. Each `deliver` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder: Path, schema=schemas.TOPIC_RECORD_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.delivered = 0
        folder.mkdir()

    def deliver(self, *rows: dict) -> None:
        self.delivered += 1
        file = self.folder / f"{self.delivered}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), file)
        os.utime(file, (file.stat().st_mtime + self.delivered,) * 2)

    def send(self, *payloads) -> None:
        self.deliver(
            *[
                make_topic_record(payload, offset)
                for offset, payload in enumerate(payloads)
            ]
        )

    def stream(self):
        return folder_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )

    def drain(self, outputs):
        return run(
            self.spark, outputs, RunSettings(f"{self.folder}-checkpoints", trigger=None)
        )
