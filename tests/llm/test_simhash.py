import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickbars.llm import bk_trees, queries
from tickbars.llm.bit_buckets import build_candidate_buckets
from tickbars.llm.components import LINK_SCHEMA, connected_components
from tickbars.llm.salting import SaltedGroups
from tickbars.llm.simhash import find_near_duplicate_groups, find_near_duplicate_links
from tickbars.session import default_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_query_matches_brute_force(spark, data_dir, recorded):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id, _ in plain.simhash_groups(recorded)
    ]
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)


def test_edge_case_rows_and_near_duplicates(spark):
    base_text = generate_text(1, 1500)
    rows = make_edge_case_rows() + [
        (n, f"{base_text} {generate_text(n, n)}") for n in range(1, 30)
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(frame(spark, rows))
    ).collect()
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_multiset(row[:3] for row in plain.simhash_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 1}) > 1


def test_empty_input(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [2, 5])
def test_sharding_skewed_bucket_preserves_components(spark, radius):
    rng = random.Random(radius)
    flipped_bits = [rng.sample(range(63), radius + 1) for _ in range(400)]
    fingerprints = {-1 ^ sum(1 << bit for bit in bits) for bits in flipped_bits}
    fingerprints_df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_near_duplicate_links(fingerprints_df, radius, shard_size=8).collect()
    assert plain.find_components(
        fingerprints, edges
    ) == plain.find_near_duplicate_components(fingerprints, radius)


def test_dense_cluster_splits_into_small_buckets_without_losing_pairs(spark):
    rng = random.Random(0)
    varying_bits = [-(2**63), *(1 << position for position in range(1, 24, 2))]
    fingerprints = {
        sum(bit for bit in varying_bits if rng.random() < 0.4) for _ in range(1500)
    }
    fingerprints_df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    members = build_candidate_buckets(
        fingerprints_df, max_distance=2, most_rows=40
    ).collect()

    bucket_sizes = Counter(row.bucket for row in members)
    buckets_by_fp = defaultdict(set)
    for fp, bucket, n_rows in members:
        assert 1 < n_rows == bucket_sizes[bucket] <= 40
        buckets_by_fp[fp].add(bucket)
    for left, right in itertools.combinations(fingerprints, 2):
        assert ((left ^ right) % 2**64).bit_count() > 2 or buckets_by_fp[
            left
        ] & buckets_by_fp[right]


@given(
    st.lists(
        st.lists(st.integers(-200, 200), min_size=1, unique=True),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.integers(-200, 200), unique=True),
    st.integers(0, 4),
)
def test_bk_tree_search_matches_brute_force(trees, probes, radius):
    nodes = pa.array(trees, pa.list_(pa.int64()))
    probes_per_tree = pa.array([probes] * len(trees), nodes.type)
    actual = bk_trees.search(
        nodes, bk_trees.build_edges(nodes), probes_per_tree, radius
    )
    assert to_multiset(
        pair for pairs in actual for pair in pairs.T.tolist()
    ) == to_multiset(
        (probe, node)
        for tree in trees
        for node in tree
        for probe in probes
        if 0 < ((probe ^ node) % 2**64).bit_count() <= radius
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 4000)
    nodes = pa.array([values])
    edges = bk_trees.build_edges(nodes)
    visit_counts = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    list(bk_trees.search(nodes, edges, pa.array([values[:100]]), 2))
    assert sum(visit_counts) < 0.1 * 100 * len(values)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4800, 5200) if leaf != 5000),
    ]
    edges_df = frame(spark, [(max(edge), min(edge)) for edge in edges * 2], LINK_SCHEMA)
    with default_settings(spark, NO_COALESCE_CONF):
        actual = dict(connected_components(edges_df).collect())
    assert actual == plain.find_components(
        {node for edge in edges for node in edge}, edges
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 8000, -1, id) AS key")
    group_sizes = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    with default_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = SaltedGroups.of(group_sizes, ["key"]).join_to(skewed_df, ["id"])
        partition_sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000
