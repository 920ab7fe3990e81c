"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of a bounded chunk of edges and labels each
with its minimum-hash node. Labels assigned to the same node are connected by edges, which form the
next, smaller graph. The hash seed changes every iteration, so a constant fraction of the nodes is
eliminated regardless of topology, and even a long chain converges in a logarithmic number of
iterations. A node's full adjacency list is never collected in one place.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.operators.hot_keys import get_shuffle_partitions
from quayline.operators.joins import lookup_join
from quayline.operators.reuse import materialize


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Compute ``(node, component)`` from non-null integer edges ``(a, b)``, excluding isolated nodes.

    ``component`` is the id of a representative node in the component.
    """
    label_dfs: list[DataFrame] = []
    num_partitions = get_shuffle_partitions(edges_df)
    while True:
        local_labels_df = materialize(
            _local_components(
                edges_df, len(label_dfs), edges_per_chunk, num_partitions
            ),
            "components",
        )
        if not (max_edges := local_labels_df.count()):
            break
        # Use as few partitions as possible, since fuller chunks contract more of the graph.
        num_partitions = math.ceil(max_edges / edges_per_chunk)
        label_dfs.append(
            local_labels_df.groupBy("node").agg(F.min("component").alias("component"))
        )
        edges_df = lookup_join(
            local_labels_df.toDF("node", "a"), label_dfs[-1].toDF("node", "b"), ["node"]
        )

    # Later iterations are smaller, so resolving labels in reverse order keeps the joins small.
    components_df = label_dfs.pop() if label_dfs else local_labels_df
    for previous_labels_df in reversed(label_dfs):
        resolved_df = lookup_join(
            previous_labels_df,
            components_df.toDF("component", "final"),
            ["component"],
            "left",
        )
        components_df = resolved_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def _local_components(
    edges_df: DataFrame, seed: int, edges_per_chunk: int, num_partitions: int
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _compute_chunk_components(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _compute_chunk_components(pa.concat_batches(chunk))

    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .coalesce(num_partitions)
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(process_partition, "node BIGINT, component BIGINT")
    )


def _compute_chunk_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    nodes = nodes[hash_order]
    a, b = np.split(np.argsort(hash_order)[inverse_indices], 2)

    # Union-find: link each root to its smallest adjacent root and compress paths until no edges remain.
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch({"node": nodes, "component": nodes[root]})
