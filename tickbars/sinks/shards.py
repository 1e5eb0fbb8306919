"""Write records to a sharded stream such as Kinesis, in parallel from the executors."""

import time
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructType

from tickbars.schemas import SHARD_RECORD_SCHEMA, nullable_schema
from tickbars.workspace import save_table

# Service limits for a single request.
MAX_CALL_RECORDS, MAX_CALL_BYTES = 500, 5 * 2**20
# Min and max partition key length in characters. One invalid key fails the whole Kinesis request.
KINESIS_KEY_LENGTHS = (1, 256)

# An accepted record, with the record count of its initial request and its number of retries.
RECEIPT_SCHEMA = StructType(
    [
        *SHARD_RECORD_SCHEMA,
        *nullable_schema(call_size=IntegerType(), refusals=IntegerType()),
    ]
)

Record = tuple[str, bytes]
Placement = tuple[str, str]


class ShardClient(Protocol):
    """A connection to a sharded stream."""

    def put(self, stream_name: str, records: list[Record]) -> list[Placement | None]:
        """Send (key, payload) pairs. Return (shard, sequence number) for each, or None if rejected."""


class KinesisClient:
    """A ``ShardClient`` backed by a boto3 Kinesis client."""

    def __init__(self, service: Any):
        self._service = service

    @classmethod
    def connect(cls, region: str) -> "KinesisClient":
        try:
            import boto3
        except ImportError as exc:
            raise RuntimeError(
                "sending to Kinesis needs boto3 on every executor"
            ) from exc
        return cls(boto3.client("kinesis", region_name=region))

    def put(self, stream_name: str, records: list[Record]) -> list[Placement | None]:
        entries = [{"PartitionKey": key, "Data": payload} for key, payload in records]
        results = self._service.put_records(StreamName=stream_name, Records=entries)[
            "Records"
        ]
        return [
            (
                None
                if "ErrorCode" in result
                else (result["ShardId"], result["SequenceNumber"])
            )
            for result in results
        ]


@dataclass(frozen=True)
class DryRunShardClient:
    """A ``ShardClient`` that sends nothing, so the receipts can be used in place of the stream.

    Simulates throttling by rejecting part of every large request.
    """

    shards: int = 4
    refuse_every: int = 10

    def put(self, stream_name: str, records: list[Record]) -> list[Placement | None]:
        request_time_ns = time.time_ns()
        return [
            (
                (
                    f"shard-{zlib.crc32(key.encode()) % self.shards:04d}",
                    f"{request_time_ns}{position:03d}",
                )
                if position % self.refuse_every
                else None
            )
            for position, (key, _) in enumerate(records, start=1)
        ]


@dataclass(frozen=True)
class ShardStream:
    """A sharded stream sink. Each task calls ``connect`` once to get its own client.

    Only rejected records are retried. The backoff doubles after each retry in which no record is
    accepted, and the task fails after ``patience`` such retries in a row. If ``key_lengths`` is
    set, jobs quarantine records whose key length is outside that range.
    """

    name: str
    connect: Callable[[], ShardClient]
    pause_seconds: float = 0.1
    patience: int = 10
    key_lengths: tuple[int, int] | None = None

    def send(self, records: DataFrame, receipts_path: str) -> DataFrame:
        """Send rows of ``partition_key`` and ``payload`` and return the saved receipts.

        There is one receipt per record, but delivery is at least once: a retried task resends.
        """
        receipts = records.select("partition_key", "payload").mapInArrow(
            self._send_all, RECEIPT_SCHEMA
        )
        return save_table(receipts, receipts_path)

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.connect()
        records = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for request in split_into_requests(records):
            results, retry_counts = self._deliver(client, request)
            keys, payloads = zip(*request)
            shard_ids, sequence_numbers = zip(*results)
            yield pa.record_batch(
                {
                    "partition_key": pa.array(keys, pa.string()),
                    "payload": pa.array(payloads, pa.binary()),
                    "arrived_at": pa.repeat(datetime.now(UTC), len(request)),
                    "sequence_number": pa.array(sequence_numbers, pa.string()),
                    "shard_id": pa.array(shard_ids, pa.string()),
                    "stream_name": pa.repeat(self.name, len(request)),
                    "call_size": pa.repeat(
                        pa.scalar(len(request), pa.int32()), len(request)
                    ),
                    "refusals": pa.array(retry_counts, pa.int32()),
                }
            )

    def _deliver(
        self, client: ShardClient, request: list[Record]
    ) -> tuple[list, list[int]]:
        results = client.put(self.name, request)
        retry_counts = [0] * len(request)
        consecutive_failures = 0
        while failed_indices := [
            index for index, result in enumerate(results) if result is None
        ]:
            if consecutive_failures == self.patience:
                raise RuntimeError(
                    f"{self.name} keeps refusing {len(failed_indices)} records"
                )
            time.sleep(self.pause_seconds * 2**consecutive_failures)
            retry_results = client.put(
                self.name, [request[index] for index in failed_indices]
            )
            consecutive_failures = 0 if any(retry_results) else consecutive_failures + 1
            for index, retry_result in zip(failed_indices, retry_results, strict=True):
                results[index] = retry_result
                retry_counts[index] += 1
        return results, retry_counts


def split_into_requests(records: Iterable[Record]) -> Iterator[list[Record]]:
    """Split records into requests within the record count and byte limits, preserving order."""
    request, request_bytes = [], 0
    for key, payload in records:
        size = len(key.encode()) + len(payload)
        if request and (
            len(request) == MAX_CALL_RECORDS or request_bytes + size > MAX_CALL_BYTES
        ):
            yield request
            request, request_bytes = [], 0
        request.append((key, payload))
        request_bytes += size
    if request:
        yield request
