"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is treated as a term. Candidates are hash-partitioned into shards and queries
into blocks, both of bounded size, so neither input has to fit in memory. Each task searches one
(block, shard) pair, and a window function merges the per-shard results. Candidates are replicated
once per block, so queries are split only as far as memory limits and parallelism require.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tickbars.llm.arrays import flatten_lists, parent_indices
from tickbars.workspace import checkpoint_with_metrics

# Initial size and growth factor of a shard's segments. The pruning threshold is updated after each.
_FIRST_STRETCH, _STRETCH_GROWTH = 1024, 6
# Smaller query blocks do not justify the cost of replicating a shard.
_MIN_BLOCK_ROWS = 2**9


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``weights``, quantizing each x in ``embedding`` to floor(scale * x).

    Drops null vectors, vectors with a null or non-finite component, and vectors whose squared
    norm would overflow a long.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return embeddings.filter(squared_norm_bound < 2.0**63).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 2**15,
    block_rows: int = 2**14,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs use the output schema of ``quantize``. A candidate with the query's id is excluded.
    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Shorter or empty vectors are zero-padded, and rows with a null id are dropped. Inputs are
    deduplicated by id, keeping the lexicographically smallest vector when they conflict. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, n_queries), (candidates, n_candidates) = _deduplicate_vectors(
        queries
    ), _deduplicate_vectors(candidates)
    n_shards = max(1, math.ceil(n_candidates / shard_rows))
    n_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = choose_block_count(
        n_queries, block_rows, wanted=math.ceil(2 * n_tasks / n_shards)
    )
    blocks = _assign_hash_partition(queries, "block", n_blocks)
    shards = _assign_hash_partition(candidates, "shard", n_shards)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    shard_results = (
        _replicate_rows(blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(_replicate_rows(shards, "block", n_blocks).groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def choose_block_count(n_queries: int, block_rows: int, wanted: int) -> int:
    """Choose a block count near ``wanted``, avoiding tiny blocks and blocks over ``block_rows``."""
    capped_count = min(wanted, math.ceil(n_queries / _MIN_BLOCK_ROWS))
    return max(1, capped_count, math.ceil(n_queries / block_rows))


class PostingLists:
    """Per-term weights and their bounds for a segment of candidates sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.postings = np.ascontiguousarray(vectors.T)
        self._highest = self.postings.max(axis=1, initial=0)
        self._lowest = self.postings.min(axis=1, initial=0)

    def above(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of candidates that score above ``threshold``."""
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        # cumulative_bounds[n] is the maximum contribution of the n lowest-bound terms. Terms whose
        # combined bound does not exceed the threshold are non-essential.
        cumulative_bounds = np.cumulative_sum(upper_bounds[terms], include_initial=True)
        n_nonessential = np.count_nonzero(cumulative_bounds[1:] <= threshold)

        essential_terms = terms[n_nonessential:]
        scores = query[essential_terms] @ self.postings[essential_terms]
        indices = np.flatnonzero(scores > threshold - cumulative_bounds[n_nonessential])
        scores = scores[indices]
        for i in reversed(range(n_nonessential)):
            if not len(indices):
                break
            scores += query[terms[i]] * self.postings[terms[i]].take(indices)
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            indices = indices.take(competitive)
            scores = scores.take(competitive)
        return self.ids[indices], scores


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    queries, vectors = _to_matrices(block["weights"], shard["weights"])
    ids = shard["vec_id"].to_numpy()
    segments, start, size = [], 0, _FIRST_STRETCH
    while start < len(ids):
        segments.append(
            PostingLists(ids[start : start + size], vectors[start : start + size])
        )
        start, size = start + size, size * _STRETCH_GROWTH

    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["vec_id"].to_numpy(), queries):
        best_ids, best_scores = ids[:0], query[:0]
        for segment in segments:
            # Later segments have larger ids and lose ties, so they must exceed the k-th score.
            threshold = best_scores[-1] if len(best_ids) == k else -math.inf
            new_ids, new_scores = segment.above(query, threshold)
            non_self_mask = new_ids != query_id
            best_ids = np.concatenate([best_ids, new_ids[non_self_mask]])
            best_scores = np.concatenate([best_scores, new_scores[non_self_mask]])
            order = np.argsort(-best_scores, kind="stable")[:k]
            best_ids = best_ids[order]
            best_scores = best_scores[order]
        results.append(
            [np.full_like(best_ids, query_id), best_ids, best_scores.astype(np.int64)]
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices, using the fastest dtype that keeps sums exact."""
    flattened = [flatten_lists(column) for column in columns]
    width = max(int(np.diff(offsets).max(initial=0)) for _, offsets in flattened)
    max_magnitude = (
        2
        * width
        * math.prod(int(np.abs(weights).max(initial=1)) for weights, _ in flattened)
    )
    dtype = (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )
    matrices = []
    for weights, offsets in flattened:
        row_indices = parent_indices(offsets)
        matrices.append(np.zeros((len(offsets) - 1, width), dtype))
        matrices[-1][row_indices, np.arange(len(weights)) - offsets[row_indices]] = (
            weights.astype(dtype)
        )
    return matrices


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and return the checkpointed result with its row count."""
    deduplicated = (
        vectors.groupBy("vec_id").agg(F.min("weights").alias("weights")).dropna()
    )
    checkpointed, metrics = checkpoint_with_metrics(deduplicated, rows=count("*"))
    return checkpointed, metrics["rows"]


def _assign_hash_partition(
    vectors: DataFrame, col_name: str, n_partitions: int
) -> DataFrame:
    return vectors.withColumn(
        col_name, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    )


def _replicate_rows(df: DataFrame, col_name: str, n_copies: int) -> DataFrame:
    return df.withColumn(col_name, explode(sequence(lit(0), lit(n_copies - 1))))
