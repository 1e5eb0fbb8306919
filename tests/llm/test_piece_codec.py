from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.piece_files import build_model_proto
from tests.llm.plain import as_bytes
from tickbars.llm import piece_codec, queries
from tickbars.llm.piece_codec import PieceCodec, decode_token_ids, encode_documents
from tickbars.llm.piece_model import MERGES, UNIGRAM
from tickbars.llm.vocabularies import read_vocabulary, vocabulary_path


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(read_vocabulary(path), check_every=100)


def round_trip(library, text):
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return as_bytes(ids), library.decode(ids)


def assert_matches_library(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [round_trip(library, text) for text in texts]


def test_query_matches_sentencepiece(spark, data_dir, recorded, library):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, text in recorded
        for ids, decoded in [round_trip(library, text)]
    ]
    assert to_multiset(queries.piece_round_trips(spark, data_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows(spark, path, library):
    encoded = encode_documents(
        with_conflicting_columns(frame(spark, make_edge_case_rows())), path
    )
    actual = encoded.withColumn("decoded", decode_token_ids(spark, col("ids"), path))
    assert to_multiset(actual) == to_multiset(
        (doc_id, *round_trip(library, text)) for doc_id, text in make_edge_case_rows()
    )


def test_empty_input(spark, path):
    assert encode_documents(frame(spark, []), path, decode_again=True).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("  ▁\n\tthea.,-=é🙂\x00") | st.text()))
def test_round_trip_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, id_lists):
    actual = codec.decode(pa.array(map(as_bytes, id_lists), pa.binary()))
    assert actual.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_tied_scores_unknown_characters_and_cross_word_pieces(squeezes_spaces):
    scores = {"aa": -1, "ab": -1, "ba": -1, "b▁": -2, "▁a": -3, "aab": -3}
    model_proto = build_model_proto(
        scores | dict.fromkeys("ab▁", -9), MERGES, squeezes_spaces
    )
    codec = PieceCodec(model_proto, 100)
    library = SentencePieceProcessor(model_proto=model_proto)

    @given(st.lists(st.text("ab x.")))
    def check(texts):
        assert_matches_library(codec, library, texts)

    check()


def test_mismatch_with_sentencepiece_raises(path, monkeypatch):
    monkeypatch.setattr(piece_codec, "merge_symbols", lambda word, costs: list(word))
    with pytest.raises(RuntimeError, match="encodes a word differently"):
        PieceCodec(read_vocabulary(path), 100).encode(pa.array(["the cat"]))


def test_rejects_unigram_model():
    with pytest.raises(ValueError, match="merge type"):
        PieceCodec(build_model_proto({"a": -1}, UNIGRAM), 100)
