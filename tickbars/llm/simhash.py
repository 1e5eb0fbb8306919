"""Near-duplicate document detection with SimHash (Charikar, 2002) and BK-tree search.

1. Fingerprints are deduplicated, so each distinct value enters the search once.
2. Fingerprints are assigned to buckets of bounded size, such that near duplicates share at least
   one bucket (see ``bit_buckets``). Singleton buckets are dropped.
3. Each bucket is split into a few shards, and a BK-tree is built per shard. Trees that fit the
   measured broadcast budget are broadcast to the bucket's fingerprints. The remaining trees are
   shuffle-joined to their probes.
4. The resulting links are merged into connected components.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tickbars.llm.bit_buckets import FINGERPRINT_BITS, build_candidate_buckets
from tickbars.llm.bk_trees import build_edges, search
from tickbars.llm.components import LINK_SCHEMA, connected_components, contract_links
from tickbars.llm.documents import doc_id, to_keyed_documents, row_key, text_or_empty
from tickbars.llm.salting import SaltedGroups
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint

_HASH_SEED = 42
# Maximum number of trees that a fingerprint probes in one bucket.
_SHARDS_PER_BUCKET = 8
_SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the connected component's smallest id, ``root`` is its smallest fingerprint, and ``row_key``
    is the join key back to the input row.

    Null or blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Duplicate rows each get a result. Rows with a null id are linked too, but do not
    determine ``component_id``, which is null if no member has an id. Empty input yields empty
    output.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint(docs.select(doc_id(), row_key(), fingerprint_col))
    distinct = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_links(distinct, max_distance, shard_size)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_rows")
    )
    membership = (
        SaltedGroups.of(component_ids, ["root"])
        .join_to(with_roots, ["fingerprint"])
        .select("fingerprint", "component_id", "root", col("n_copies").alias("n_rows"))
    )
    grouped = SaltedGroups.of(membership, ["fingerprint"]).join_to(
        doc_fingerprints, ["row_key"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id", "root", "row_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all its original columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    keys_to_keep = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(F.min("row_key").alias("row_key"))
    )
    copy_number = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        to_keyed_documents(docs)
        .join(keys_to_keep, "row_key", "left_semi")
        .withColumn("copy_number", copy_number)
        .filter(col("copy_number") == 1)
        .select("document.*")
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash as a long: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle is counted, and a text shorter than one shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Link distinct ``fingerprint`` values, preserving the connectivity of all matching pairs."""
    trees = GroupSummary.of(
        _build_shard_trees(fingerprints, max_distance, shard_size),
        ["bucket", "shard"],
        weight="n_nodes",
    )
    # Distance is symmetric, so a shard probes only its own tree and earlier trees in its bucket.
    probes = trees.frame.select(
        "bucket",
        explode(sequence(lit(0), "shard")).alias("shard"),
        col("nodes").alias("probes"),
    ).repartition("bucket", "shard", col("probes")[0])

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (search(*batch.columns, max_distance) for batch in batches)
        return contract_links(itertools.chain.from_iterable(matches))

    # The links a task emits depend on its row order. Checkpoint them before any shuffle so that
    # outputs from different task attempts are never mixed.
    search_inputs = trees.join_to(probes).select("nodes", "edges", "probes")
    return checkpoint(search_inputs.mapInArrow(find_links, LINK_SCHEMA))


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    fingerprint_col = col("fingerprint")
    shard = pmod(xxhash64(fingerprint_col), ceil(col("n_rows") / shard_size))
    return (
        build_candidate_buckets(
            fingerprints, max_distance, _SHARDS_PER_BUCKET * shard_size
        )
        .groupBy("bucket", shard.alias("shard"))
        .agg(sort_array(collect_list(fingerprint_col)).alias("nodes"))
        .withColumn("edges", arrow_udf(build_edges, "array<int>")("nodes"))
        .withColumn("n_nodes", size("nodes"))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        votes += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)
