"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word is split into characters. Adjacent pairs go into a priority queue, and the highest-scoring
pair is merged until no pair is in the vocabulary. Results are cached per word in each Python worker.

Every Arrow batch is validated against the ``sentencepiece`` library: each newly merged word, plus
the full encoding and decoding of every ``check_every``-th text. A mismatch fails the job. No
shuffle is required.
"""

import struct
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tickbars.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_bytes,
    flatten_values,
    cache_per_worker,
    slice_by_bytes,
)
from tickbars.llm.documents import doc_id, unicode_text
from tickbars.llm.piece_model import (
    CONTROL,
    MERGES,
    NORMAL,
    PieceModel,
    load_processor_without_normalisation,
)
from tickbars.llm.vocabularies import read_vocabulary
from tickbars.llm.word_cache import WordCache


def encode_documents(
    docs: DataFrame, model_path: str, decode_again: bool = False, check_every: int = 100
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (binary) per row, wrapped in the model's BOS and EOS ids.

    ``decode_again`` adds the round-tripped text as a ``decoded`` column. ``check_every=1``
    validates every text against the library.

    A null or empty text encodes to just BOS and EOS, and long texts are not truncated. Pairs with
    equal scores merge left to right. Every input row produces an output row, regardless of null or
    duplicate ids. Empty input produces empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_vocabulary(model_path), check_every
    )

    def encode_partition(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                ids = get_codec().encode(batch["text"][row_slice])
                decoded = {"decoded": get_codec().decode(ids)} if decode_again else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids binary" + (", decoded string" if decode_again else "")
    return docs.select(doc_id(), unicode_text().alias("text")).mapInArrow(
        encode_partition, schema
    )


def decode_token_ids(
    spark: SparkSession, ids: Column, model_path: str, check_every: int = 100
) -> Column:
    """Decode any of the model's token ids, such as generated ones. Null gives an empty string."""
    get_codec = cache_per_worker(
        spark, PieceCodec, read_vocabulary(model_path), check_every
    )

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        texts = [
            get_codec().decode(column[row_slice])
            for row_slice in slice_by_bytes(column)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode(coalesce(ids, lit(b"")))


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges until no adjacent pair forms a piece. A piece's cost is its negated score.

    ``end[i]`` is the end of the symbol starting at i, or 0 once it is merged into its predecessor.
    ``start[j]`` is the start of the symbol ending at j. Stale heap entries, which no longer
    describe two adjacent symbols, are skipped when popped.
    """
    size, get_cost = len(word), costs.get
    end = list(range(1, size + 2))
    start = list(range(-1, size))
    heap = [
        (cost, left, left + 1, left + 2)
        for left in range(size - 1)
        if (cost := get_cost(word[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, middle, right = heappop(heap)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle], start[right] = right, 0, left
        if left and (cost := get_cost(word[start[left] : right])) is not None:
            heappush(heap, (cost, start[left], left, right))
        if right < size and (cost := get_cost(word[left : end[right]])) is not None:
            heappush(heap, (cost, left, right, end[right]))
    return [word[left:right] for left, right in zip(range(size), end) if right]


class PieceCodec:
    """Encodes and decodes Arrow columns inside a task."""

    def __init__(self, content: bytes, check_every: int):
        self._model = model = PieceModel(content)
        if model.model_type != MERGES:
            raise ValueError("the model's vocabulary is not of the merge type")
        self._check_every = check_every
        self._costs = {
            piece: -model.scores[token_id] for piece, token_id in model.ids.items()
        }
        self._words = WordCache(self._encode_words, model.cuts)
        self._word_library = load_processor_without_normalisation(content)
        self._is_control = np.array(model.kinds) == CONTROL
        self._surfaces = _surfaces(model)

    def encode(self, texts: pa.Array) -> pa.Array:
        processor = self._model.library
        ids, offsets = flatten_values(self._words(self._model.prepare(texts)), ID_TYPE)
        bos_eos_ids = np.tile([processor.bos_id(), processor.eos_id()], len(texts))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        offsets = offsets + 2 * np.arange(len(offsets))
        for row in range(0, len(texts), self._check_every):
            expected = processor.encode(texts[row].as_py(), add_bos=True, add_eos=True)
            _check_matches_library(
                "encodes a text",
                ids[offsets[row] : offsets[row + 1]].tolist(),
                expected,
            )
        return to_binary_column(ids, offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = flatten_values(encoded, ID_TYPE)
        # Each text's first non-control piece uses the surface form without a leading space.
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        surface_idx = ids.copy()
        surface_idx[first_idx[first_idx < offsets[1:]]] += len(self._model.pieces)
        data, byte_offsets = flatten_bytes(self._surfaces.take(surface_idx))
        decoded_bytes = to_binary_column(data, byte_offsets[offsets])

        def decode_with_library(row: int) -> str:
            return (
                self._model.library.decode(
                    ids[offsets[row] : offsets[row + 1]].tolist()
                )
                or ""
            )

        try:
            texts = decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            # Generated ids may contain byte pieces that form invalid UTF-8; encoded text never does.
            return pa.array(map(decode_with_library, range(len(encoded))), pa.string())
        for row in range(0, len(encoded), self._check_every):
            _check_matches_library(
                "decodes a text", texts[row].as_py(), decode_with_library(row)
            )
        return texts

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = [self._ids_of(merge_symbols(word, self._costs)) for word in words]
        if words:
            _check_matches_library(
                "encodes a word",
                encoded,
                self._word_library.encode(words, num_threads=1),
            )
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]

    def _ids_of(self, symbols: list[str]) -> list[int]:
        model = self._model
        vocab_ids = list(map(model.ids.get, symbols))
        if None not in vocab_ids:
            return vocab_ids
        ids, unk_id = [], model.library.unk_id()
        for symbol, token_id in zip(symbols, vocab_ids):
            if token_id is not None:
                ids.append(token_id)
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids


def _surfaces(model: PieceModel) -> pa.Array:
    """Return each id's surface form as bytes, followed by the forms used at the start of a text."""
    surfaces = [
        (piece if piece_type == NORMAL else model.library.decode([token_id])).encode()
        for token_id, (piece, piece_type) in enumerate(zip(model.pieces, model.kinds))
    ]
    for byte, token_id in model.byte_ids.items():
        surfaces[token_id] = bytes([byte])
    prefix = b" " if model.adds_space or model.squeezes_spaces else b""
    initial_surfaces = [
        surface.removeprefix(prefix) if piece_type == NORMAL else surface
        for surface, piece_type in zip(surfaces, model.kinds)
    ]
    return pa.array(surfaces + initial_surfaces, pa.binary())


def _check_matches_library(operation: str, actual, expected) -> None:
    if actual != expected:
        raise RuntimeError(
            f"the sentencepiece library {operation} differently with this model"
        )
