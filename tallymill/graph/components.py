"""Connected components of the payment graph, computed by randomized contraction.

In each iteration, every task contracts each component in its edge partition into the node with the
smallest hash. Nodes that span partitions connect their local roots, and those edges form the next,
smaller graph. Even a long path shrinks by a constant factor per iteration (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020), and no task needs all edges of a hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.metrics import filter_payments
from tallymill.sources.scratch import Scratch, materialize


def account_components(transactions: DataFrame) -> DataFrame:
    """Return each account with its component's ID (the smallest account number) and size."""
    edges = filter_payments(transactions).select(
        "account_number_from", "account_number_to"
    )
    return connected_components(edges).withColumnRenamed("node", "account_number")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's ID (the smallest node) and size.

    The aggregates are materialized before the join so that Spark can split a skewed component across tasks.
    """
    labels = label_components(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return labels.join(materialize(components), "label").select(
        "node", "component_id", "component_size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of a two-column edge list."""
    node_window = Window.partitionBy("node")
    label_stack = []
    with Scratch(edges.sparkSession) as scratch:
        while not label_stack or not edges.isEmpty():
            local_roots = _find_local_roots(edges.toDF("a", "b"), seed=len(label_stack))
            local_roots = scratch.save(
                local_roots.withColumn(
                    "label", F.min("leader").over(node_window)
                ).distinct()
            )
            is_min_root = F.col("leader") == F.col("label")
            label_stack.append(local_roots.filter(is_min_root).select("node", "label"))
            edges = local_roots.filter(~is_min_root).select("leader", "label")

        labels = label_stack.pop()
        while label_stack:
            joined = label_stack.pop().join(
                labels.toDF("label", "onward"), "label", "left"
            )
            labels = joined.select("node", F.coalesce("onward", "label").alias("label"))
        return materialize(labels)


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union ``a[i]`` with ``b[i]`` in place, so ``roots`` maps each index to the smallest in its set."""
    a, b = roots[a], roots[b]
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
        a, b = roots[a], roots[b]


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find per partition, returning each ``node`` with its local root as ``leader``.

    Edges are partitioned by the endpoint with the larger hash. Spark splits oversized partitions.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        endpoints, hashes = (
            np.concatenate([partition[f"a{suffix}"], partition[f"b{suffix}"]])
            for suffix in ["", "_lot"]
        )
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        union_edges(roots, *np.split(ranks, 2))
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})

    def hash_node(column: str) -> Column:
        """Return a seeded hash that is collision-free for 64-bit node IDs."""
        return F.xxhash64(F.lit(seed), column)

    return (
        edges.distinct()
        .withColumn(
            "owner",
            F.when(hash_node("a") > hash_node("b"), F.col("a")).otherwise(F.col("b")),
        )
        .hint("rebalance", "owner")
        .select("a", "b", hash_node("a").alias("a_lot"), hash_node("b").alias("b_lot"))
        .mapInArrow(contract_partition, "node bigint, leader bigint")
    )
