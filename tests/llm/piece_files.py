"""Build serialized SentencePiece models with synthetic vocabularies for tests."""

import struct

from tickbars.llm.piece_model import CONTROL, NORMAL, UNKNOWN


def build_model_proto(scores, model_type, remove_extra_whitespaces=False):
    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = struct.pack("<BfBB", 8 * 2 + 5, score, 8 * 3, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    special_pieces = (
        encode_piece("<unk>", 0, UNKNOWN)
        + encode_piece("<s>", 0, CONTROL)
        + encode_piece("</s>", 0, CONTROL)
    )
    normal_pieces = b"".join(
        encode_piece(text, score, NORMAL) for text, score in scores.items()
    )
    trainer_spec = encode_field(2, bytes([8 * 3, model_type]))
    return (
        special_pieces
        + normal_pieces
        + trainer_spec
        + encode_field(3, bytes([8 * 4, remove_extra_whitespaces]))
    )
