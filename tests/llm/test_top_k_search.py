import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpora import to_multiset, frame
from tickbars.llm import queries
from tickbars.llm.top_k_search import (
    PostingLists,
    choose_block_count,
    quantize,
    top_k_search,
)

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert to_multiset(queries.nearest_vectors(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("largest", [1, 10**5, 10**9])
def test_handles_ties_and_large_weights_across_shards_and_blocks(spark, largest):
    rng = random.Random(largest)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(5)] for n in range(-50, 3000)
    }
    vectors.update(dict.fromkeys(range(0, 3000, 3), vectors[0]))
    candidates_df = frame(spark, list(vectors.items()), WEIGHTS_SCHEMA)
    queries_df = candidates_df.filter("vec_id % 100 = 0")
    actual = top_k_search(
        queries_df, candidates_df, k=7, shard_rows=1600, block_rows=20
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(vectors, range(0, 3000, 100), 7)
    )


@pytest.mark.parametrize(
    ("n_queries", "wanted", "expected"),
    [(0, 8, 1), (100, 400, 1), (50_000, 8, 8), (50_000, 400, 98), (2**24, 1, 2**10)],
)
def test_block_count_avoids_unnecessary_candidate_replication(
    n_queries, wanted, expected
):
    assert choose_block_count(n_queries, 2**14, wanted) == expected


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.01]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *valid_rows,
        *valid_rows,
        (4, [2.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = frame(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS weights", "2 AS shard"
    )
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid_rows
    }
    actual = top_k_search(quantize(embeddings), quantize(embeddings))
    assert to_multiset(actual) == to_multiset(brute_force_top_k(vectors, vectors, 20))


def test_empty_queries_or_candidates(spark):
    empty_df = frame(spark, [], WEIGHTS_SCHEMA)
    nonempty_df = frame(spark, [(1, [1])], WEIGHTS_SCHEMA)
    assert (
        top_k_search(empty_df, nonempty_df).collect()
        == top_k_search(nonempty_df, empty_df).collect()
        == []
    )


@given(arrays(np.int64, (13, 6), elements=st.integers(-4, 4)), st.integers(-30, 60))
def test_pruning_retains_all_candidates_above_threshold(matrix, threshold):
    query, vectors = matrix[0], matrix[1:]
    ids, scores = PostingLists(np.arange(len(vectors)), vectors).above(query, threshold)
    expected = [
        (n, score) for n, score in enumerate(vectors @ query) if score > threshold
    ]
    assert list(zip(ids, scores)) == expected
