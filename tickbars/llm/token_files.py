"""Read and write a tokenized corpus as chunks of zstandard-compressed byte planes.

The token ids of all documents form one stream ordered by ``doc_id``. Each write task owns a
contiguous shard of the stream and splits it into fixed-size chunks; only the last may be shorter.
Each chunk is transposed into four byte planes: the lowest byte of every id, then the second, and
so on. The high planes are nearly constant, so 32-bit ids compress to the size the vocabulary needs.

A token directory contains two Parquet tables, which Spark can commit on any file system:

``chunks``
    The compressed planes, the checksum of the ids, and the document parts in each chunk.
``index``
    Each chunk's stream position, document id range, size and file. The index is written last, so
    its presence marks the directory as complete.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tickbars.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    sizes_to_offsets,
    slice_by_bytes,
)
from tickbars.llm.documents import doc_id, unicode_text
from tickbars.llm.token_ids import broadcast_encoder

# ``offset`` is the token offset of a chunk or document within its shard. ``held`` is the number of
# the document's tokens stored in this chunk.
_CHUNK_SCHEMA = (
    "shard int, offset long, n_ids int, ids_crc32 long, first_doc_id long, last_doc_id long, "
    "n_bytes long, parts array<struct<doc_id long, offset long, n_tokens long, held long>>, "
    "planes array<binary>"
)
_INDEX_SCHEMA = (
    "shard int, offset long, start long, n_ids int, first_doc_id long, last_doc_id long, "
    "n_bytes long, file string"
)
_PART_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "offset", "n_tokens", "held")]
)
_DECODED_SCHEMA = (
    "doc_id long, offset long, n_tokens long, shard int, chunk long, ids binary"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, chunk_ids: int = 2**16
) -> None:
    """Tokenize each text, append ``end_id``, and write a new token directory at ``path``.

    Null or empty text encodes to just ``end_id``, and long texts span as many chunks as needed.
    Every row is written: rows with the same id are adjacent, ordered by text hash, and rows with a
    null id come last. Empty input produces a directory with no chunks.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, offsets = get_encoder()(batch["text"][rows])
                yield from zip(
                    batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
                )

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_chunks(
            encode_docs(batches), TaskContext.get().partitionId(), chunk_ids
        )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = docs.select(doc_id(), unicode_text().alias("text"))
    chunks = texts_df.orderBy(*sort_keys).mapInArrow(build_chunks, _CHUNK_SCHEMA)
    chunks.write.parquet(f"{path}/chunks", compression="none")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, one row per chunk. ``start`` is the chunk's global token offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and binary ``ids``.

    ``start`` is relative to the whole stream. If ``id_range`` (inclusive) is given, only the chunks
    indexed for those documents are decoded. A chunk checksum mismatch fails the read.
    """
    index = read_chunk_index(spark, path)
    chunks = _read_chunks(spark, path)
    if id_range is not None:
        min_id, max_id = id_range
        in_range = index.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        chunk_key = struct("shard", "offset")
        first, last = in_range.agg(F.min(chunk_key), F.max(chunk_key)).first()
        chunks = (
            chunks.limit(0)
            if first is None
            else _filter_chunk_range(chunks, first, last)
        )

    # Only documents that cross a chunk boundary are split, so only their parts are shuffled.
    unsplit_df = chunks.mapInArrow(partial(_decode_parts, split=False), _DECODED_SCHEMA)
    sorted_parts = sort_array(collect_list(struct("chunk", "ids")))["ids"]
    reassembled_df = (
        chunks.mapInArrow(partial(_decode_parts, split=True), _DECODED_SCHEMA)
        .groupBy("doc_id", "offset", "n_tokens", "shard")
        .agg(
            aggregate(sorted_parts, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            )
        )
    )
    # Safe to broadcast: there is one shard per write task, regardless of corpus size.
    shard_starts = broadcast(index.filter(col("offset") == 0).select("shard", "start"))
    documents = (
        unsplit_df.drop("chunk")
        .unionByName(reassembled_df)
        .join(shard_starts, "shard")
        .select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )
    )
    return (
        documents
        if id_range is None
        else documents.filter(col("doc_id").between(*id_range))
    )


def compress_planes(ids: np.ndarray) -> list[bytes]:
    """Transpose ids into byte planes, least significant first, and compress each separately."""
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    return [zstandard.compress(plane.tobytes(), level=1) for plane in planes]


def decompress_planes(planes: Iterable[bytes]) -> np.ndarray:
    """Restore token ids from the output of ``compress_planes``."""
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.column_stack(columns).view(ID_TYPE).ravel()


def _split_into_chunks(
    documents: Iterable[tuple[int | None, np.ndarray]], shard: int, chunk_ids: int
) -> Iterator[pa.RecordBatch]:
    parts, buffer, offset = [], [], 0
    for document_id, ids in documents:
        doc_metadata = (document_id, offset, len(ids))
        while len(ids):
            part_size = min(len(ids), chunk_ids - offset % chunk_ids)
            parts.append((*doc_metadata, part_size))
            buffer.append(ids[:part_size])
            ids, offset = ids[part_size:], offset + part_size
            if offset % chunk_ids == 0:
                yield _build_chunk_row(shard, offset, parts, np.concatenate(buffer))
                parts, buffer = [], []
    if parts:
        yield _build_chunk_row(shard, offset, parts, np.concatenate(buffer))


def _build_chunk_row(
    shard: int, end: int, parts: list[tuple], ids: np.ndarray
) -> pa.RecordBatch:
    planes = compress_planes(ids)
    document_ids = [part[0] for part in parts if part[0] is not None]
    row = {
        "shard": (shard, pa.int32()),
        "offset": (end - len(ids), pa.int64()),
        "n_ids": (len(ids), pa.int32()),
        "ids_crc32": (zlib.crc32(ids), pa.int64()),
        "first_doc_id": (min(document_ids, default=None), pa.int64()),
        "last_doc_id": (max(document_ids, default=None), pa.int64()),
        "n_bytes": (sum(map(len, planes)), pa.int64()),
        "parts": (parts, pa.list_(_PART_TYPE)),
        "planes": (planes, pa.list_(pa.binary())),
    }
    return pa.record_batch(
        {name: pa.array([value], dtype) for name, (value, dtype) in row.items()}
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _filter_chunk_range(
    chunks: DataFrame, first: tuple[int, int], last: tuple[int, int]
) -> DataFrame:
    """Filter on a (shard, offset) range in a form that supports Parquet predicate pushdown."""
    shard, offset = col("shard"), col("offset")
    return chunks.filter(
        (shard > first[0]) | (shard == first[0]) & (offset >= first[1])
    ).filter((shard < last[0]) | (shard == last[0]) & (offset <= last[1]))


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Build the index without reading planes. The window and broadcast use one row per shard."""
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    return (
        chunks.withColumn("file", col("_metadata.file_name"))
        .join(broadcast(shards.select("shard", shard_start.alias("before"))), "shard")
        .withColumn("start", col("before") + col("offset"))
        .select(*(column.split()[0] for column in _INDEX_SCHEMA.split(",")))
    )


def _decode_parts(
    batches: Iterator[pa.RecordBatch], split: bool
) -> Iterator[pa.RecordBatch]:
    """Decode each chunk's partial documents if ``split`` is true, otherwise its complete ones."""
    for batch in batches:
        for chunk in batch.to_struct_array():
            document_ids, offsets, n_tokens, part_sizes = chunk[
                "parts"
            ].values.flatten()
            keep_mask = (part_sizes.to_numpy() < n_tokens.to_numpy()) == split
            if not keep_mask.any():
                continue
            ids = decompress_planes(chunk["planes"].as_py())
            if zlib.crc32(ids) != chunk["ids_crc32"].as_py():
                raise ValueError(
                    f"damaged chunk at {chunk['offset']} of shard {chunk['shard']}"
                )
            parts = {
                "doc_id": document_ids,
                "offset": offsets,
                "n_tokens": n_tokens,
                "shard": pa.repeat(chunk["shard"], len(part_sizes)),
                "chunk": pa.repeat(chunk["offset"], len(part_sizes)),
                "ids": to_binary_column(ids, sizes_to_offsets(part_sizes.to_numpy())),
            }
            yield pa.record_batch(parts).filter(keep_mask)
