"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the link count, and both use salted joins, so nodes may have any degree.
Between steps, each task also contracts its partition's links locally, which saves iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, when

from tickbars.llm.salting import SaltedGroups
from tickbars.workspace import checkpoint

LINK_SCHEMA = "larger long, smaller long"
_LINKS_PER_BATCH = 2**19


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest node in its component.

    Each link gives its endpoints as ``larger`` and ``smaller``. Duplicate links are allowed.
    """
    larger = col("larger")
    smaller = col("smaller")
    min_node = col("least")
    while True:
        links = checkpoint(links.distinct().mapInArrow(_contract_batches, LINK_SCHEMA))
        nodes = _aggregate_neighbourhoods(links)
        if not nodes.measures["unsettled"]:
            return nodes.frame.select("node", min_node.alias("root"))
        # Large-star: link each node's larger neighbours to the minimum of its neighbourhood.
        joined = nodes.join_to(links.withColumn("node", smaller), ["larger"])
        links = checkpoint(joined.select(larger, min_node.alias("smaller")))
        # Small-star: link each node and its other smaller neighbours to its smallest neighbour.
        joined = _aggregate_neighbourhoods(links).join_to(
            links.withColumn("node", larger), ["smaller"]
        )
        relinked_node = when(smaller == min_node, larger).otherwise(smaller)
        links = joined.select(relinked_node.alias("larger"), min_node.alias("smaller"))


def contract_links(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract link arrays of shape (2, n) in bounded memory, preserving connectivity."""
    buffer, count = [], 0
    for chunk in links:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= _LINKS_PER_BATCH:
            yield _link_to_roots(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _link_to_roots(np.hstack(buffer))


def _aggregate_neighbourhoods(links: DataFrame) -> SaltedGroups:
    """Find the minimum of each node and its neighbours. Star centres and leaves are ``settled``."""
    endpoints = links.select(
        explode(array("larger", "smaller")).alias("node"), "smaller"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("least"),
        (F.min("smaller") == F.max("smaller")).alias("settled"),
        F.count("*").alias("n_rows"),
    )
    return SaltedGroups.of(nodes, ["node"], unsettled=count_if(~col("settled")))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_links(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _link_to_roots(links: np.ndarray) -> pa.RecordBatch:
    """Link every non-root node directly to the smallest node reachable through ``links``."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestor := root[root], root):
            root = ancestor
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"larger": nodes[is_leaf], "smaller": nodes[root[is_leaf]]})
