import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.token_files import (
    compress_planes,
    read_chunk_index,
    read_token_files,
    decompress_planes,
    write_token_files,
)
from tickbars.llm.vocabularies import vocabulary_path

CHUNK_IDS = 500


def write(docs, path):
    write_token_files(
        docs, str(path), vocabulary_path(queries.FILE_TOKENIZER), 2, CHUNK_IDS
    )
    return str(path)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    docs = with_conflicting_columns(frame(spark, make_edge_case_rows()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return write(docs, tmp_path_factory.mktemp("tokens") / "odd")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_query_matches_reference_tokenizer(spark, data_dir, recorded):
    expected, start = [], 0
    for doc_id, ids in sorted(
        plain.encode_token_ids(recorded, queries.FILE_TOKENIZER, 2)
    ):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert to_multiset(queries.token_file_contents(spark, data_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_contiguously_in_doc_id_order(spark, odd_folder):
    actual = read_token_files(spark, odd_folder).orderBy("start").collect()
    expected = plain.encode_token_ids(make_edge_case_rows(), queries.FILE_TOKENIZER, 2)
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        expected
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


def test_index_lists_fixed_size_chunks(spark, odd_folder):
    index = read_chunk_index(spark, odd_folder).orderBy("start").collect()
    assert (
        len({chunk.shard for chunk in index})
        == len({chunk.file for chunk in index})
        > 1
    )
    for chunk, next_chunk in zip(index, index[1:]):
        assert next_chunk.start == chunk.start + chunk.n_ids
        assert chunk.n_ids == CHUNK_IDS or next_chunk.shard != chunk.shard


@pytest.mark.parametrize("id_range", [(105, 200), (201, 201), (300, 400)])
def test_read_filters_by_doc_id_range(spark, odd_folder, id_range):
    unfiltered_df = read_token_files(spark, odd_folder)
    expected = unfiltered_df.filter(unfiltered_df.doc_id.between(*id_range))
    assert to_multiset(read_token_files(spark, odd_folder, id_range)) == to_multiset(
        expected
    )


def test_empty_input(spark, tmp_path):
    assert (
        read_token_files(spark, write(frame(spark, []), tmp_path / "none")).collect()
        == []
    )


def test_existing_directory_is_not_overwritten(spark, odd_folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write(frame(spark, [(1, "text")]), odd_folder)


def test_read_fails_on_corrupt_chunk(spark, tmp_path):
    valid_path = write(frame(spark, [(1, "some text")]), tmp_path / "sound")
    # Simulate corruption by replacing the chunk's byte planes with those of other token IDs.
    chunks = pq.read_table(f"{valid_path}/chunks").drop_columns("planes")
    chunks = chunks.append_column("planes", pa.array([compress_planes(np.arange(3))]))
    pq.write_to_dataset(chunks, tmp_path / "damaged/chunks")
    pq.write_to_dataset(
        pq.read_table(f"{valid_path}/index"), tmp_path / "damaged/index"
    )
    with pytest.raises(PythonException, match="damaged chunk"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_byte_planes_round_trip(ids):
    assert decompress_planes(compress_planes(np.array(ids, np.uint32))).tolist() == ids


def test_byte_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(0).zipf(1.2, 2**16).astype("<u4") % 50_000
    assert sum(map(len, compress_planes(ids))) < 0.9 * len(
        zstandard.compress(ids.tobytes(), 1)
    )
