"""Parse a SentencePiece model file into its pieces, scores and normalisation settings."""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tickbars.llm.arrays import to_binary_column, flatten_bytes, sizes_to_offsets
from tickbars.llm.word_cache import SEPARATORS, SPACE, between

SPACE_MARK = "▁"
# Enum values, field numbers and wire types of the model's protobuf format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, MERGES = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5


class PieceModel:
    """A parsed model. Pieces and normalised texts use a plain space in place of U+2581."""

    def __init__(self, content: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        fields = list(_iter_proto_fields(content))
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.pieces = [
            entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        self.scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self.kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        if {USER_DEFINED, UNUSED} & set(self.kinds):
            raise ValueError("user-defined and unused pieces are not supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )

        self.model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        self.adds_space = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        self.squeezes_spaces = bool(normalizer_spec.get(_SQUEEZE_SPACES, True))
        self._maps_characters = bool(normalizer_spec.get(_CHARACTER_MAP))
        self.ids = {
            self.pieces[i]: i
            for i, piece_type in enumerate(self.kinds)
            if piece_type == NORMAL
        }
        # Maps each byte value to its token id, if the model uses byte fallback.
        self.byte_ids = {
            int(self.pieces[i][1:-1], 16): i
            for i, piece_type in enumerate(self.kinds)
            if piece_type == BYTE
        }
        self.cuts = between(self._pre_token_bounds())

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Normalise texts as the library does before tokenization."""
        if self._maps_characters or self.squeezes_spaces:
            normalised = pa.array(
                map(self.library.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalised, SPACE_MARK, " ")
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        needs_prefix = (np.diff(offsets) > 0) & self.adds_space
        return to_binary_column(
            np.insert(data, offsets[:-1][needs_prefix], SPACE),
            offsets + sizes_to_offsets(needs_prefix),
        )

    def _pre_token_bounds(self) -> np.ndarray:
        """Flag byte pairs with a separator that cannot occur in a piece or a run of unknowns."""
        is_known_separator = SEPARATORS & [
            bool(self.byte_ids) or chr(byte) in self.ids for byte in range(256)
        ]
        is_boundary = is_known_separator[:, None] | is_known_separator
        vocab_pairs = {
            pair for piece in self.ids for pair in itertools.pairwise(piece.encode())
        }
        for pair in vocab_pairs:
            is_boundary[pair] = False
        return is_boundary


def load_processor_without_normalisation(
    content: bytes,
) -> sentencepiece.SentencePieceProcessor:
    """Load a processor with normalisation off. Appended protobuf fields override earlier ones."""
    disabled_fields = [
        (_CHARACTER_MAP, _SIZED),
        (_DUMMY_PREFIX, _VARINT),
        (_SQUEEZE_SPACES, _VARINT),
    ]
    settings = b"".join(
        bytes([8 * field_number + wire_type, 0])
        for field_number, wire_type in disabled_fields
    )
    overrides = bytes([8 * _NORMALIZER + _SIZED, len(settings)]) + settings
    return sentencepiece.SentencePieceProcessor(model_proto=content + overrides)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            fixed_size = {_FIXED_64: 8, _FIXED_32: 4, _SIZED: None}[wire_type]
            size, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
