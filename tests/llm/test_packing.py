import math
import zlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.packing import Piece, pack_best_fit, pack_documents, explode_pieces
from tickbars.llm.vocabularies import vocabulary_path


def pack(docs, **options):
    return pack_documents(
        docs, vocabulary_path(queries.PACKING_TOKENIZER), 1, **options
    )


def validate_sequence_lengths(pieces, rows, capacity):
    """Assert that pieces match the input rows and are contiguous; return the sequence lengths."""
    expected = [
        (doc_id, piece_index, start // 4, len(chunk) // 4, zlib.crc32(chunk))
        for doc_id, ids in plain.encode_token_ids(rows, queries.PACKING_TOKENIZER, 1)
        for piece_index, start in enumerate(range(0, len(ids), 4 * capacity))
        for chunk in [ids[start : start + 4 * capacity]]
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, recorded
):
    sequence_lengths = validate_sequence_lengths(
        queries.packed_pieces(spark, data_dir).collect(), recorded, 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


def test_edge_case_rows_with_few_open_bins(spark):
    sequences = pack(
        with_conflicting_columns(frame(spark, make_edge_case_rows())),
        capacity=64,
        open_bins=2,
    )
    validate_sequence_lengths(
        explode_pieces(sequences).collect(), make_edge_case_rows(), 64
    )


def test_packing_is_independent_of_row_order(spark, recorded):
    forward, backward = (
        pack(frame(spark, rows)).collect() for rows in (recorded, recorded[::-1])
    )
    assert forward == backward


def test_empty_input(spark):
    assert explode_pieces(pack(frame(spark, []))).collect() == []


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_best_fit_matches_list_based_reference(lengths, max_open_bins):
    open_bins, closed_bins = [], []
    for length in lengths:
        load = max((load for load in open_bins if load + length <= 20), default=0)
        if load:
            open_bins.remove(load)
        if load + length < 20 and len(open_bins) == max_open_bins:
            closed_bins.append(max(open_bins))
            open_bins.remove(max(open_bins))
        (closed_bins if load + length == 20 else open_bins).append(load + length)
    packed = pack_best_fit(
        [Piece(0, 0, 0, length, b"") for length in lengths], 20, max_open_bins
    )
    loads = [sum(piece.length for piece in pieces) for pieces in packed]
    assert loads == closed_bins + sorted(open_bins, reverse=True)
