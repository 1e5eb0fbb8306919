"""DynamoDB sink for live bars, for dashboards that need millisecond-latency lookups."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tickbars.sinks.keyed_table import KeyedTable

# Min and max partition key size in bytes. One out-of-range key fails the whole DynamoDB request.
_KEY_BYTES = (1, 2048)


def open_table(name: str, region: str) -> Any:
    """Return a boto3 Table resource that uses the calling host's credentials."""
    try:
        import boto3
    except ImportError as exc:
        raise RuntimeError("writing to DynamoDB needs boto3 on every executor") from exc
    return boto3.resource("dynamodb", region_name=region).Table(name)


@dataclass(frozen=True)
class DynamoStore:
    """A DynamoDB table keyed by ``symbol`` and ``window_start``.

    Each task calls ``connect`` and writes its own partition. A put replaces the whole item, so
    retries are idempotent. Items whose symbol is not a valid partition key go to ``quarantine``.
    """

    connect: Callable[[], Any]
    quarantine: KeyedTable

    def upsert(self, df: DataFrame) -> None:
        """Upsert each row as an item, omitting null attributes."""
        has_valid_key = octet_length("symbol").between(*_KEY_BYTES)
        if not (invalid_df := df.filter(~has_valid_key)).isEmpty():
            self.quarantine.upsert(invalid_df)
        write_df = df.filter(has_valid_key).mapInArrow(self._put_all, df.schema)
        write_df.write.save(format="noop", mode="append")

    def _put_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self.connect().batch_writer() as writer:
            for row in (row for batch in batches for row in batch.to_pylist()):
                item = {name: value for name, value in row.items() if value is not None}
                writer.put_item(Item=item)
        yield from ()
