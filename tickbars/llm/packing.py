"""Pack documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each task encodes and packs its own partition in one pass, so there is no shuffle and no key skew.
A task's memory holds the open sequences and a look-ahead buffer of half that size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline

from tickbars.llm.arrays import ID_TYPE, slice_by_bytes
from tickbars.llm.documents import doc_id, unicode_text
from tickbars.llm.token_ids import TextEncoder, broadcast_encoder

_SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id long, piece int, start long, length long, offset long>>"
)
_PACKED_PIECE_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32())]
    + [(name, pa.int64()) for name in ("start", "length", "offset")]
)
# A task's last sequence is rarely full, so partitions with fewer documents than this are coalesced.
_MIN_DOCUMENTS_PER_TASK = 2048
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_NUMBER_BITS = 32


class Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 2048,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id``, ``ids`` (binary) and ``pieces``. Each document is encoded as its token
    ids followed by ``end_id``. Only documents longer than ``capacity`` are split, into full-length
    pieces and a remainder. Each task keeps at most ``open_bins`` sequences open.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are placed in id order. Empty input produces empty
    output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _sort_longest_first(
            _tokenize_into_pieces(batches, get_encoder(), capacity),
            capacity * open_bins // 2,
        )
        sequences = pack_best_fit(pieces, capacity, open_bins)
        indexed_sequences = enumerate(
            sequences, TaskContext.get().partitionId() << _SEQUENCE_NUMBER_BITS
        )
        while chunk := dict(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(chunk)

    # Sort so that packing is deterministic across task retries, regardless of input row order.
    return (
        docs.select(doc_id(), unicode_text().alias("text"))
        .coalesce(max(1, math.ceil(docs.count() / _MIN_DOCUMENTS_PER_TASK)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` and its position in its document and sequence."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = col("ids").substr(
        col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Assign each piece to the best-fitting open bin, and yield bins as they close.

    If no bin has room and ``open_bins`` are already open, close the fullest to open a new one.
    """
    bins = OpenBins()
    for piece in pieces:
        free_space, bin_pieces = bins.take_tightest(piece.length) or (capacity, [])
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
            continue
        if len(bins) == open_bins:
            yield bins.take_fullest()
        bins.put(free_space - piece.length, bin_pieces)
    while bins:
        yield bins.take_fullest()


class OpenBins:
    """Bins indexed by free space. Bit f of a bitmap is set while any bin has f tokens free."""

    def __init__(self):
        self._bits = 0
        self._count = 0
        self._by_free_space: dict[int, list[list[Piece]]] = defaultdict(list)

    def __len__(self) -> int:
        return self._count

    def put(self, free_space: int, pieces: list[Piece]) -> None:
        self._by_free_space[free_space].append(pieces)
        self._bits |= 1 << free_space
        self._count += 1

    def take_tightest(self, required_space: int) -> tuple[int, list[Piece]] | None:
        """Pop the best-fitting bin, given by the lowest set bit at or above ``required_space``."""
        candidates = self._bits >> required_space
        if not candidates:
            return None
        free_space = required_space + (candidates & -candidates).bit_length() - 1
        pieces = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bits ^= 1 << free_space
        self._count -= 1
        return free_space, pieces

    def take_fullest(self) -> list[Piece]:
        return self.take_tightest(0)[1]


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encode: TextEncoder, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            all_ids, offsets = encode(batch["text"][row_slice])
            for document_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), np.split(all_ids, offsets[1:])
            ):
                for piece_idx, start in enumerate(range(0, len(ids), capacity)):
                    piece_ids = ids[start : start + capacity]
                    yield Piece(
                        document_id,
                        piece_idx,
                        start,
                        len(piece_ids),
                        piece_ids.tobytes(),
                    )


def _sort_longest_first(pieces: Iterable[Piece], look_ahead: int) -> Iterator[Piece]:
    """Sort each buffer of ``look_ahead`` tokens longest first, so short pieces can fill gaps."""
    buffer, n_tokens = [], 0
    for piece in pieces:
        buffer.append(piece)
        n_tokens += piece.length
        if n_tokens >= look_ahead:
            yield from sorted(buffer, key=lambda p: -p.length)
            buffer, n_tokens = [], 0
    yield from sorted(buffer, key=lambda p: -p.length)


def _build_sequence_batch(sequences: dict[int, list[Piece]]) -> pa.RecordBatch:
    ids, layouts = [], []
    for pieces in sequences.values():
        layout, offset = [], 0
        for piece in pieces:
            layout.append(
                (piece.doc_id, piece.piece, piece.start, piece.length, offset)
            )
            offset += piece.length
        ids.append(b"".join(piece.ids for piece in pieces))
        layouts.append(layout)
    return pa.record_batch(
        {
            "sequence_id": pa.array(list(sequences), pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "pieces": pa.array(layouts, pa.list_(_PACKED_PIECE_TYPE)),
        }
    )
